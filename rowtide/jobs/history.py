"""Jobs that reconstruct historical row states from the values in the change logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.jobs.ledger import ACCOUNTS, STOCK, SYNC_VERSION, read_table
from rowtide.operators import audit, closing, history
from rowtide.sinks.tables import PartitionedTable
from rowtide.workspace import new_scratch_path


def table_as_of(
    spark: SparkSession, data_dir: str, version: int = 75_000_000
) -> DataFrame:
    """Return the stock table as of a past version, indicating how reliably each row could be reconstructed."""
    return history.table_as_of(
        STOCK.log(spark, data_dir), STOCK.table(spark, data_dir), version
    )


def row_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 account history: every account state with the version range in which it was valid."""
    out = out or new_scratch_path(spark, "account-history")
    history_df = history.row_history(ACCOUNTS.log(spark, data_dir))
    history_df.write.parquet(out)
    return spark.read.schema(history_df.schema).parquet(out)


def before_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock change with before and after images, for consumers that retract aggregated values."""
    return audit.with_before_after_images(STOCK.log(spark, data_dir))


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the columns changed by each account update, with old and new values."""
    return audit.column_changes(ACCOUNTS.log(spark, data_dir))


def changed_columns_feed(
    spark: SparkSession, data_dir: str, start: int = SYNC_VERSION
) -> DataFrame:
    """Return each account's net change with the columns whose values differ, so consumers can skip the rest."""
    return audit.net_column_changes(ACCOUNTS.log(spark, data_dir), start)


def commit_rollback(
    spark: SparkSession, data_dir: str, version: int = 82_000_000
) -> DataFrame:
    """Return the changes that roll back one accounts commit, such as an accidental purge, flagging which are safe."""
    return audit.undo_commit(ACCOUNTS.log(spark, data_dir), version)


def as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stock insert and update to its owner's tier and balance as of that commit."""
    stock_log = STOCK.log(spark, data_dir)
    accounts_log = ACCOUNTS.log(spark, data_dir)
    return history.join_as_of(
        stock_log, accounts_log, ["owner_id"], ["tier", "balance"], prefix="owner_"
    )


def joined_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the temporal join of stock quantity and owner tier, with the valid version range of each combination."""
    out = out or new_scratch_path(spark, "joined-history")
    stock_log = STOCK.log(spark, data_dir).with_values("owner_id", "on_hand")
    accounts_log = ACCOUNTS.log(spark, data_dir).with_values("tier")
    history.join_histories(
        stock_log, accounts_log, ["owner_id"], prefix="owner_"
    ).write.parquet(out)
    return spark.read.parquet(out)


def daily_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each depot's end-of-day SKU count, units and stock value for every past day."""
    log = STOCK.log(spark, data_dir)
    stock_df = STOCK.table(spark, data_dir)
    measures = {
        "units": col("on_hand"),
        "stock_value": col("on_hand") * col("unit_cost"),
    }
    totals_df = closing.closing_totals(
        log,
        stock_df,
        read_table(spark, data_dir, "commit_log"),
        ["depot_code"],
        measures,
    )
    return totals_df.withColumnsRenamed(
        {"known_rows": "known_skus", "unknown_rows": "unknown_skus"}
    )


def daily_net_deltas(
    spark: SparkSession, data_dir: str, day: str | None = None, out: str | None = None
) -> DataFrame:
    """Write daily net stock changes, partitioned by day. If `day` (yyyy-MM-dd) is set, rebuild only that partition."""
    days = None if day is None else [date.fromisoformat(day)]
    deltas_df = history.daily_deltas(
        STOCK.log(spark, data_dir), read_table(spark, data_dir, "commit_log"), days
    )
    target_table = PartitionedTable(
        spark, out or new_scratch_path(spark, "daily-deltas")
    )
    if target_table.exists:
        target_table.replace(deltas_df, days or [])
    else:
        target_table.create(deltas_df, history.CHANGE_DAY)
    return target_table.read()
