"""Batch jobs for reading change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.columns import empty_dataframe
from rowtide.jobs.ledger import ACCOUNTS, STOCK, SYNC_VERSION, read_table
from rowtide.model import ALL_HISTORY
from rowtide.operators import catalog, export, feed
from rowtide.workspace import new_scratch_path


def enriched_feed(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Return each changed account with its latest operation and current column values.

    The full log covers nearly every account, so the table is filtered by changed keys only when `start` > 0.
    """
    return feed.change_feed(
        ACCOUNTS.log(spark, data_dir),
        ACCOUNTS.table(spark, data_dir),
        start,
        key_filter=start > 0,
    )


def enriched_feed_composite(
    spark: SparkSession, data_dir: str, start: int = SYNC_VERSION
) -> DataFrame:
    """Return the change feed for the stock table, which has a two-column composite key."""
    return feed.change_feed(
        STOCK.log(spark, data_dir), STOCK.table(spark, data_dir), start
    )


def change_batch(
    spark: SparkSession, data_dir: str, start: int = SYNC_VERSION, end: int = 90_000_000
) -> DataFrame:
    """Return the account feed for a version range. Accounts that change again after it are deferred to a later range."""
    return feed.change_feed(
        ACCOUNTS.log(spark, data_dir), ACCOUNTS.table(spark, data_dir), start, end
    )


def changes_since(
    spark: SparkSession,
    data_dir: str,
    start: int = SYNC_VERSION,
    retention: int | None = None,
) -> DataFrame:
    """Return the net change per stock key for a consumer at version `start`.

    If `retention` (in versions) is set, a `start` outside the retention window is rejected.
    """
    log = STOCK.log(spark, data_dir)
    return feed.changes_since(
        log if retention is None else log.with_retention(retention), start
    )


def changes_since_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net change per account over all retained history."""
    return feed.changes_since(ACCOUNTS.log(spark, data_dir), ALL_HISTORY)


def deleted_rows(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Return feed rows for the stock keys that downstream systems must delete."""
    return feed.deleted_rows(
        STOCK.log(spark, data_dir), STOCK.table(spark, data_dir), start
    )


def ordered_feed_export(
    spark: SparkSession,
    data_dir: str,
    start: int = SYNC_VERSION,
    out: str | None = None,
) -> DataFrame:
    """Export the stock feed as numbered files in commit order, for a consumer that applies it row by row."""
    out = out or new_scratch_path(spark, "ordered-feed")
    ordered_df = export.with_feed_position(
        enriched_feed_composite(spark, data_dir, start), STOCK.keys
    )
    ordered_df.write.parquet(out)
    return spark.read.schema(ordered_df.schema).parquet(out)


def publish_feed_json(
    spark: SparkSession,
    data_dir: str,
    start: int = SYNC_VERSION,
    out: str | None = None,
) -> DataFrame:
    """Write the account feed as keyed messages and tombstones in JSON Lines format, for queues and caches."""
    out = out or new_scratch_path(spark, "feed-messages")
    messages_df = export.feed_messages(
        ACCOUNTS.log(spark, data_dir), ACCOUNTS.table(spark, data_dir), start
    )
    messages_df.write.json(out, ignoreNullFields=False)
    return spark.read.schema(messages_df.schema).json(out)


def feed_schema_empty(
    spark: SparkSession,
    data_dir: str,
    keys: str = "depot_code,sku_id",
    out: str | None = None,
) -> DataFrame:
    """Create an empty table with the stock feed's schema, so consumers can be set up before any changes arrive."""
    out = out or new_scratch_path(spark, "empty-feed")
    empty_dataframe(
        spark, feed.feed_schema(STOCK.table(spark, data_dir).schema, keys)
    ).write.parquet(out)
    return spark.read.parquet(out)


def feed_options_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate each configured feed's options, reporting the first error for each invalid feed."""
    options_df, columns_df = (
        read_table(spark, data_dir, name)
        for name in ("feed_options", "tracked_columns")
    )
    return catalog.check_feed_options(options_df, columns_df)


def feed_schema_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each configured feed's output columns from the catalog."""
    options_df, columns_df = (
        read_table(spark, data_dir, name)
        for name in ("feed_options", "tracked_columns")
    )
    return catalog.feed_columns(options_df, columns_df)


def column_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which catalog columns and tables are supported in a feed, and how each column is decoded."""
    return catalog.check_column_types(read_table(spark, data_dir, "tracked_columns"))
