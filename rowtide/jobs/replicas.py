"""Jobs that keep replicas, aggregates and views in sync with the change feed.

A job that maintains a table under `out` seeds it from `account_replica` on the first run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc

from rowtide.files import HadoopDirectory
from rowtide.functions.columns import union_all
from rowtide.jobs.ledger import ACCOUNTS, STOCK, SYNC_VERSION, read_table, table_path
from rowtide.model import ROW_VERSION, SEQ, ChangeLog, parse_keys
from rowtide.operators import erasure, key_filter, replica, views
from rowtide.operators.messages import BODY, MESSAGE_ID
from rowtide.sinks.tables import KeyedTable, PartitionedTable
from rowtide.workspace import new_scratch_path

_EDITED_AT = "edited_at"


def replica_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the account feed into a stored replica, and return the replica."""
    replica_df, log, source_df = _load_inputs(spark, data_dir)
    target = _get_or_create_replica(
        spark, out, replica_df.drop(_EDITED_AT), ACCOUNTS.keys
    )
    replica.merge_feed(target, log, source_df)
    return target.read()


def replica_soft_delete(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the account changes into a stored replica using soft deletes."""
    replica_df = read_table(spark, data_dir, "account_replica").drop(
        ROW_VERSION, _EDITED_AT
    )
    target = _get_or_create_replica(
        spark, out, replica.with_delete_flags(replica_df), ACCOUNTS.keys
    )
    replica.merge_keeping_deleted(target, ACCOUNTS.log(spark, data_dir))
    return target.read()


def replica_resync(
    spark: SparkSession,
    data_dir: str,
    retention: int = 30_000_000,
    out: str | None = None,
) -> DataFrame:
    """Sync a stored replica from the feed, or by a full diff if its version has expired; return the applied changes."""
    replica_df, log, source_df = _load_inputs(spark, data_dir)
    log = log.with_retention(retention)
    return replica.resync(
        _get_or_create_replica(
            spark, out, replica_df.drop(ROW_VERSION, _EDITED_AT), ACCOUNTS.keys
        ),
        log,
        source_df,
    )


def partition_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh a replica partitioned by opening month, rewriting only affected partitions; return their counts."""
    replica_df, log, source_df = _load_inputs(spark, data_dir)
    partition_col = trunc("opened_on", "month")
    target = PartitionedTable(spark, out or new_scratch_path(spark, "replica"))
    if not target.exists:
        seed_df = replica_df.select(
            *source_df.columns, partition_col.alias("opened_month")
        )
        target.create(seed_df, "opened_month", sync_version=SYNC_VERSION)
    return replica.refresh_partitions(target, log, source_df, partition_col)


def replica_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the replica with the accounts table, flagging differences explained by pending changes."""
    return replica.reconcile(*_load_inputs(spark, data_dir), SYNC_VERSION)


def sync_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local edits to the replica that the next merge would overwrite or delete."""
    return replica.find_edit_conflicts(
        *_load_inputs(spark, data_dir), SYNC_VERSION, _EDITED_AT
    )


def filtered_feed(spark: SparkSession, data_dir: str, tier: str = "gold") -> DataFrame:
    """Build the feed for a consumer that replicates only the names and balances of one tier's accounts."""
    predicate = col("tier") == tier
    return replica.filter_feed(
        *_load_inputs(spark, data_dir),
        SYNC_VERSION,
        predicate,
        ["holder_name", "balance"],
    )


def changed_key_prefilter(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a compact filter of changed account keys and use it to flag replica rows that may be stale."""
    out = out or new_scratch_path(spark, "changed-keys")
    key_filter.write_key_filter(ACCOUNTS.log(spark, data_dir), SYNC_VERSION, out)
    replica_keys_df = read_table(spark, data_dir, "account_replica").select(
        *ACCOUNTS.keys
    )
    return key_filter.mark_maybe_changed(replica_keys_df, ACCOUNTS.keys, out)


def incremental_aggregate(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the replica's per-tier totals from the feed, and return the before and after values."""
    replica_df, log, source_df = _load_inputs(spark, data_dir)
    out = out or new_scratch_path(spark, "totals")
    totals_spec = views.TotalsSpec(
        ["tier"], count="accounts", sums={"balance": col("balance")}
    )
    state_table = _get_or_create_replica(
        spark,
        f"{out}/counted",
        replica_df.select(*ACCOUNTS.keys, "tier", "balance"),
        ACCOUNTS.keys,
    )
    totals_table = _get_or_create_replica(
        spark, f"{out}/totals", totals_spec.of(replica_df), totals_spec.groups
    )
    before_df = totals_table.read()
    views.update_totals(totals_table, totals_spec, state_table, log, source_df)
    combined_df = union_all(
        df.toDF("tier", f"accounts_{suffix}", f"balance_{suffix}")
        for suffix, df in [("before", before_df), ("after", totals_table.read())]
    )
    metric_cols = [
        "accounts_before",
        "accounts_after",
        "balance_before",
        "balance_after",
    ]
    return combined_df.groupBy("tier").agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols]
    )


def incremental_join_view(
    spark: SparkSession, data_dir: str, since: int = 90_000_000
) -> DataFrame:
    """Compute the upserts and deletes that refresh the view joining stock levels to owner names and tiers."""
    return views.join_view_changes(
        STOCK.log(spark, data_dir),
        STOCK.table(spark, data_dir).select(*STOCK.keys, "owner_id", "on_hand"),
        ACCOUNTS.log(spark, data_dir),
        ACCOUNTS.table(spark, data_dir).select(*ACCOUNTS.keys, "holder_name", "tier"),
        foreign_key=["owner_id"],
        since=since,
        causes=("stock", "owner"),
    )


def erase_deleted_accounts(
    spark: SparkSession,
    data_dir: str,
    columns: str = "holder_name,remarks",
    out: str | None = None,
) -> DataFrame:
    """Copy the log, replica and messages with deleted accounts' PII `columns` erased, and return the copies' rows.

    Erased values are never written under `out`. The data owner must replace the originals with these copies.
    """
    out, pii_cols = out or new_scratch_path(spark, "erased"), parse_keys(columns)
    deleted_keys_df = erasure.find_erased_keys(
        ACCOUNTS.log(spark, data_dir), ACCOUNTS.table(spark, data_dir)
    )

    def get_or_create_redacted(
        name: str, erase_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        path = table_path(out, name)
        output_exists = HadoopDirectory(spark, path).exists()
        df = read_table(spark, out if output_exists else data_dir, name)
        redacted_df = erase_fn(df).select(*df.columns)
        if not output_exists:
            with HadoopDirectory(spark, out).temporary() as staging_dir:
                redacted_df.write.parquet(f"{staging_dir.path}/{name}")
                (staging_dir / name).publish_as(HadoopDirectory(spark, path))
        elif not df.subtract(redacted_df).isEmpty():
            raise FileExistsError(
                f"{path} holds accounts that were deleted since; erase into a new folder"
            )
        return read_table(spark, out, name)

    log_df = get_or_create_redacted(
        ACCOUNTS.log_name,
        lambda df: erasure.erase_in_log(df, deleted_keys_df, pii_cols),
    )
    replica_df = get_or_create_redacted(
        "account_replica",
        lambda df: df.join(deleted_keys_df, ACCOUNTS.keys, "left_anti"),
    )
    messages_df = get_or_create_redacted(
        "feed_messages", lambda df: erasure.erase_in_messages(df, deleted_keys_df)
    )
    stores = [
        ("log", log_df, SEQ),
        ("replica", replica_df, "account_id"),
        ("messages", messages_df, MESSAGE_ID),
    ]
    combined_df = union_all(
        df.withColumns({"store": lit(store), "row_id": col(key)})
        for store, df, key in stores
    )
    return combined_df.select("store", "row_id", *ACCOUNTS.keys, *pii_cols, BODY)


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ChangeLog, DataFrame]:
    replica_df = read_table(spark, data_dir, "account_replica")
    return replica_df, ACCOUNTS.log(spark, data_dir), ACCOUNTS.table(spark, data_dir)


def _get_or_create_replica(
    spark: SparkSession, out: str | None, rows: DataFrame, keys: list[str]
) -> KeyedTable:
    table = KeyedTable(spark, out or new_scratch_path(spark, "replica"))
    return (
        table if table.exists else table.create(rows, keys, sync_version=SYNC_VERSION)
    )
