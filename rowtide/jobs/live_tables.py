"""Streaming jobs that incrementally maintain tables from the change logs.

Each job processes all available data and stops; rerunning with the same `out` resumes from the checkpoint.
`files_per_batch` limits the number of files read from a log in each micro-batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, concat_ws, inline, lit
from pyspark.sql.types import StructType

from rowtide.functions.columns import union_all
from rowtide.jobs.ledger import (
    ACCOUNTS,
    STOCK,
    TRACKED_TABLES,
    TrackedTable,
    read_stream,
    read_table,
)
from rowtide.model import ROW_VERSION, TABLE_NAME
from rowtide.operators.views import TotalsSpec
from rowtide.sinks.stored_log import StoredLog
from rowtide.sinks.tables import KeyedTable
from rowtide.streaming import evolving, monitors, tables
from rowtide.workspace import new_scratch_path


def stream_replica_upsert(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Maintain a stock level replica from the change log values, tolerating late and duplicate changes."""
    out = out or new_scratch_path(spark, "stock-replica")
    log = STOCK.log_stream(spark, data_dir, files_per_batch)
    tables.start_replica(log, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return KeyedTable(spark, f"{out}/table").read()


def stream_aggregate_view(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Maintain SKU count, units and stock value per depot, retracting old values on updates and deletes."""
    out = out or new_scratch_path(spark, "depot-totals")
    log = STOCK.log_stream(spark, data_dir, files_per_batch)
    sum_exprs = {
        "units": col("on_hand"),
        "stock_value": col("on_hand") * col("unit_cost"),
    }
    totals_spec = TotalsSpec(["depot_code"], count="live_skus", sums=sum_exprs)
    tables.start_totals(
        log, totals_spec, f"{out}/table", f"{out}/checkpoint"
    ).awaitTermination()
    return KeyedTable(spark, f"{out}/table").read()


def stream_row_history(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of stock rows, splitting version ranges when changes arrive late."""
    out = out or new_scratch_path(spark, "stock-history")
    log = STOCK.log_stream(spark, data_dir, files_per_batch)
    tables.start_history(log, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return tables.read_history(spark, f"{out}/table")


def stream_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Replicate each table from the message queue with schema evolution, and return the added columns unpivoted."""
    out = out or new_scratch_path(spark, "evolving-replicas")
    messages_df = read_stream(spark, data_dir, "feed_messages", files_per_batch)
    key_schemas = {
        tracked.name: StructType([tracked.feed_schema[key] for key in tracked.keys])
        for tracked in TRACKED_TABLES
    }
    catalog_df = read_table(spark, data_dir, "tracked_columns")
    evolving.start_evolving_replicas(
        messages_df, catalog_df, key_schemas, f"{out}/tables", f"{out}/checkpoint"
    ).awaitTermination()

    def unpivot_added_columns(tracked: TrackedTable) -> DataFrame:
        replica_df = evolving.read_replica(spark, f"{out}/tables", tracked.name)
        added_fields = [
            field
            for field in replica_df.schema
            if field.metadata.get(evolving.IS_ADDED)
        ]
        json_names = lit([field.metadata[evolving.MEMBER] for field in added_fields])
        name_value_pairs = arrays_zip(
            json_names, array(*[field.name for field in added_fields])
        )
        return replica_df.select(
            lit(tracked.name).alias(TABLE_NAME),
            concat_ws(",", *tracked.keys).alias("row_key"),
            ROW_VERSION,
            inline(
                name_value_pairs.cast(
                    "array<struct<field_name: string, field_value: string>>"
                )
            ),
        )

    return union_all(map(unpivot_added_columns, TRACKED_TABLES))


def stream_land_log(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Ingest deduplicated stock changes into a log partitioned for version range scans."""
    out = out or new_scratch_path(spark, "stock-log")
    log = STOCK.log_stream(spark, data_dir, files_per_batch)
    tables.start_landing(log.rows, f"{out}/log", f"{out}/checkpoint").awaitTermination()
    return StoredLog(spark, f"{out}/log").read()


def stream_change_rate(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Maintain hourly insert, update and delete counts per table."""
    out = out or new_scratch_path(spark, "change-rates")
    logs = {
        tracked.name: tracked.log_stream(spark, data_dir, files_per_batch)
        for tracked in TRACKED_TABLES
    }
    monitors.start_change_rates(
        logs, f"{out}/table", f"{out}/checkpoint"
    ).awaitTermination()
    return KeyedTable(spark, f"{out}/table").read()


def stream_change_bursts(
    spark: SparkSession,
    data_dir: str,
    gap_minutes: int = 10,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Sessionize each account's changes into one row per burst, so that a burst triggers a single notification."""
    out = out or new_scratch_path(spark, "bursts")
    log = ACCOUNTS.log_stream(spark, data_dir, files_per_batch)
    session_gap = timedelta(minutes=gap_minutes)
    monitors.start_bursts(
        log, session_gap, f"{out}/table", f"{out}/checkpoint"
    ).awaitTermination()
    return monitors.read_bursts(spark, f"{out}/table")


def stream_commit_lag(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int | None = None,
    out: str | None = None,
) -> DataFrame:
    """Track each transaction's changed row count per table and its ingestion lag."""
    out = out or new_scratch_path(spark, "transactions")
    logs = {
        "account_rows": ACCOUNTS.log_stream(spark, data_dir, files_per_batch),
        "stock_rows": STOCK.log_stream(spark, data_dir, files_per_batch),
    }
    commits_df = read_stream(spark, data_dir, "commit_log", files_per_batch)
    monitors.start_transactions(
        logs, commits_df, f"{out}/table", f"{out}/checkpoint"
    ).awaitTermination()
    return monitors.read_transactions(spark, f"{out}/table")
