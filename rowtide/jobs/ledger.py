"""The source database for the jobs: a directory with each table stored as `<name>.parquet`.

- `accounts` and `stock_levels` are tracked tables; `account_changes` and `stock_changes` are their change logs.
- `commit_log` records the commit time and writer of each version.
- `account_replica` is a consumer's replica of `accounts`, last synced at SYNC_VERSION.
- `stream_offsets` holds the checkpoint entries of the streams that consume the `accounts` feed.
- `device_changes` is a raw change log ingested as strings, and `feed_messages` holds feed rows delivered as JSON.
- `tracked_columns` is the column catalog, and `feed_options` holds the user-supplied feed configurations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rowtide.functions.columns import union_all
from rowtide.model import LANDED_AT, OP, SEQ, TABLE_NAME, VERSION, ChangeLog
from rowtide.operators.feed import feed_schema
from rowtide.sources.parquet import read_log, stream_log, stream_table
from rowtide.streaming.feed import FeedSettings

SYNC_VERSION = 60_000_000
RETENTION_VERSIONS = 50_000_000

_CHANGE_SCHEMA_TEMPLATE = "change_seq bigint, change_version bigint, change_op string, {row}, landed_at timestamp_ntz"
_ACCOUNT_SCHEMA = (
    "account_id bigint, holder_name string, tier string, parent_id bigint, balance decimal(14,2), "
    "opened_on date, remarks string"
)
_STOCK_SCHEMA = "depot_code string, sku_id bigint, owner_id bigint, on_hand int, unit_cost decimal(10,4), is_blocked boolean"

# Schemas of the append-only tables. An explicit schema lets a stream start before the first file arrives.
SCHEMAS = {
    "account_changes": _CHANGE_SCHEMA_TEMPLATE.format(row=_ACCOUNT_SCHEMA),
    "stock_changes": _CHANGE_SCHEMA_TEMPLATE.format(row=_STOCK_SCHEMA),
    "commit_log": "change_version bigint, committed_at timestamp_ntz, writer_app string",
    "feed_messages": "message_id bigint, dbtable string, received_at timestamp_ntz, body_json string",
    "stream_offsets": (
        "stream_id bigint, batch_no bigint, offset_json string, planned_at timestamp_ntz, "
        "finished_at timestamp_ntz, rows_read bigint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema in SCHEMAS, falling back to schema inference."""
    return spark.read.load(table_path(data_dir, name), "parquet", SCHEMAS.get(name))


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read one of the tables in SCHEMAS as a streaming DataFrame."""
    return stream_table(
        spark, table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )


@dataclass(frozen=True)
class TrackedTable:
    """A tracked table, its change log and its key columns."""

    name: str
    log_name: str
    keys: list[str]

    def table(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.name)

    @property
    def feed_schema(self) -> StructType:
        """The schema of the table's change feed, derived from its change log schema."""
        log_schema = StructType.fromDDL(SCHEMAS[self.log_name])
        return feed_schema(
            StructType(
                [f for f in log_schema if f.name not in (SEQ, VERSION, OP, LANDED_AT)]
            ),
            self.keys,
        )

    def log(self, spark: SparkSession, data_dir: str) -> ChangeLog:
        return read_log(
            spark,
            table_path(data_dir, self.log_name),
            self.keys,
            SCHEMAS[self.log_name],
        )

    def log_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> ChangeLog:
        path = table_path(data_dir, self.log_name)
        return stream_log(
            spark, path, self.keys, SCHEMAS[self.log_name], files_per_batch
        )

    def feed_settings(self, data_dir: str, out: str, **options) -> FeedSettings:
        """Build the table's feed settings, with the sink and checkpoint under `out`."""
        return FeedSettings(
            log=table_path(data_dir, self.log_name),
            table=table_path(data_dir, self.name),
            keys=",".join(self.keys),
            sink=f"{out}/feed",
            checkpoint=f"{out}/checkpoint",
            log_schema=SCHEMAS[self.log_name],
            **options,
        )


ACCOUNTS = TrackedTable("accounts", "account_changes", ["account_id"])
STOCK = TrackedTable("stock_levels", "stock_changes", ["depot_code", "sku_id"])
TRACKED_TABLES = (ACCOUNTS, STOCK)


def union_log_reports(
    spark: SparkSession, data_dir: str, report_fn: Callable[[ChangeLog], DataFrame]
) -> DataFrame:
    """Apply `report_fn` to each tracked table's log and union the results, with the table name as the first column."""
    return union_all(
        report_fn(tracked.log(spark, data_dir)).select(
            lit(tracked.name).alias(TABLE_NAME), "*"
        )
        for tracked in TRACKED_TABLES
    )
