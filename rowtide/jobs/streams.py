"""Streaming change feed jobs. Each processes all available data and stops; rerun with the same `out` to resume."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, transform, when, xxhash64
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.files import HadoopDirectory
from rowtide.functions.columns import union_all
from rowtide.functions.parsing import full_match, parse_as
from rowtide.jobs.ledger import (
    ACCOUNTS,
    STOCK,
    TRACKED_TABLES,
    TrackedTable,
    read_stream,
    read_table,
)
from rowtide.model import (
    BATCH_NO,
    DEFAULT_MAX_CHANGES,
    FEED_OP,
    FEED_VERSION,
    HAS_ROW,
    OP,
    TABLE_NAME,
    VERSION,
)
from rowtide.operators.export import serialize_message_bodies
from rowtide.operators.feed import get_latest_versions
from rowtide.operators.messages import BODY, MESSAGE_ID, OK, STATUS
from rowtide.sinks.batch_folder import BatchFolder
from rowtide.streaming.feed import (
    FeedSettings,
    get_latest_rows,
    start_feed,
    start_feeds,
)
from rowtide.streaming.messages import start_ingest
from rowtide.streaming.runner import await_all
from rowtide.workspace import new_scratch_path


def stream_feed(
    spark: SparkSession,
    data_dir: str,
    max_changes: int = DEFAULT_MAX_CHANGES,
    out: str | None = None,
) -> DataFrame:
    """Append the account feed to a sink, and return the latest row for each account."""
    feed_df = _run_feed(spark, ACCOUNTS, data_dir, out, max_changes=max_changes)
    return get_latest_rows(feed_df, ACCOUNTS.keys).drop(BATCH_NO)


def stream_feed_composite(
    spark: SparkSession,
    data_dir: str,
    max_changes: int = DEFAULT_MAX_CHANGES,
    out: str | None = None,
) -> DataFrame:
    """Append the stock feed to a sink, and return the latest row for each composite key."""
    return get_latest_rows(
        _run_feed(spark, STOCK, data_dir, out, max_changes=max_changes), STOCK.keys
    ).drop(BATCH_NO)


def stream_feed_capped(
    spark: SparkSession, data_dir: str, batches: int = 5, out: str | None = None
) -> DataFrame:
    """Process the account backlog in about `batches` batches, in version order and without splitting commits."""
    max_changes = math.ceil(
        get_latest_versions(ACCOUNTS.log(spark, data_dir), 0).count() / batches
    )
    return get_latest_rows(
        _run_feed(spark, ACCOUNTS, data_dir, out, max_changes=max_changes),
        ACCOUNTS.keys,
    )


def stream_feed_many_tables(
    spark: SparkSession,
    data_dir: str,
    max_changes: int = DEFAULT_MAX_CHANGES,
    out: str | None = None,
) -> DataFrame:
    """Run all tracked tables' feeds concurrently, and return each key's latest change and whether its row exists."""
    out = out or new_scratch_path(spark, "feeds")
    feeds = [
        t.feed_settings(
            data_dir, f"{out}/{t.name}", max_changes=max_changes, flag_rows=True
        )
        for t in TRACKED_TABLES
    ]
    await_all(start_feeds(spark, feeds))

    def summarize_feed(tracked: TrackedTable, settings: FeedSettings) -> DataFrame:
        metadata_cols = [FEED_VERSION, FEED_OP, HAS_ROW]
        feed_df = (
            BatchFolder(spark, settings.sink)
            .read()
            .select(*tracked.keys, *metadata_cols, BATCH_NO)
        )
        row_key = concat_ws(",", *tracked.keys).alias("row_key")
        return get_latest_rows(feed_df, tracked.keys).select(
            lit(tracked.name).alias(TABLE_NAME), row_key, *metadata_cols
        )

    return union_all(map(summarize_feed, TRACKED_TABLES, feeds))


def snapshot_bootstrap(
    spark: SparkSession, data_dir: str, start: int = 90_000_000, out: str | None = None
) -> DataFrame:
    """Bootstrap a new stock level consumer from a full snapshot, then switch to the feed without missing changes."""
    sink_df = _run_feed(
        spark, STOCK, data_dir, out, start_version=start, snapshot_first=True
    )
    in_snapshot = col(BATCH_NO) == 0
    phases = {
        "snapshot": sink_df.filter(in_snapshot),
        "feed": get_latest_rows(sink_df.filter(~in_snapshot), STOCK.keys),
    }
    return union_all(
        df.drop(BATCH_NO).withColumn("phase", lit(phase))
        for phase, df in phases.items()
    )


def ingest_feed_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse JSON account messages into a typed feed table, and quarantine those that fail validation."""
    out = out or new_scratch_path(spark, "ingested-messages")
    schema = ACCOUNTS.feed_schema
    messages_df = read_stream(spark, data_dir, "feed_messages").filter(
        col(TABLE_NAME) == ACCOUNTS.name
    )
    feed_path = f"{out}/feed"
    quarantine_path = f"{out}/quarantine"
    start_ingest(
        messages_df,
        schema,
        ACCOUNTS.keys,
        feed_path,
        quarantine_path,
        f"{out}/checkpoint",
    ).awaitTermination()
    valid_df = (
        BatchFolder(spark, feed_path)
        .read()
        .select(MESSAGE_ID, lit(OK).alias(STATUS), *schema.names)
    )
    return union_all(
        [
            valid_df,
            BatchFolder(spark, quarantine_path).read().select(MESSAGE_ID, STATUS),
        ]
    )


def typed_message_relay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Round-trip the device feed, with its binary, array and timestamp columns, via JSON Lines to a typed table."""
    out = out or new_scratch_path(spark, "relay")
    feed_df = _build_device_feed(read_table(spark, data_dir, "device_changes"))
    queue_dir = HadoopDirectory(spark, f"{out}/messages")
    if not queue_dir.exists():
        with queue_dir.parent.temporary() as staging_dir:
            serialize_message_bodies(feed_df).write.text(f"{staging_dir.path}/messages")
            (staging_dir / "messages").publish_as(queue_dir)
    messages_df = (
        spark.readStream.text(queue_dir.path)
        .toDF(BODY)
        .withColumn(MESSAGE_ID, xxhash64(BODY))
    )
    output_paths = f"{out}/feed", f"{out}/quarantine", f"{out}/checkpoint"
    start_ingest(
        messages_df, feed_df.schema, ["device_id"], *output_paths
    ).awaitTermination()
    return BatchFolder(spark, output_paths[0]).read().select(*feed_df.columns)


def _build_device_feed(raw_df: DataFrame) -> DataFrame:
    """Convert records with a valid version, operation and key to feed rows. Non-canonical values become null."""
    integer_pattern = "[0-9]{1,18}"
    timestamp_pattern = r"[0-9-]{10} [0-9:]{8}(?:\.[0-9]{1,6})?"

    def parse_value(text: Column, pattern: str, data_type: DataType) -> Column:
        return when(full_match(text, pattern), parse_as(text, data_type))

    def parse_array(name: str, pattern: str, data_type: DataType) -> Column:
        return transform(
            name, lambda text: parse_value(text, pattern, data_type)
        ).alias(name)

    return raw_df.select(
        parse_value(col(VERSION), integer_pattern, LongType()).alias(FEED_VERSION),
        parse_value(col(OP), "[IUD]", StringType()).alias(FEED_OP),
        parse_value(col("device_id"), integer_pattern, LongType()).alias("device_id"),
        "record_id",
        parse_value(col("seen_at"), timestamp_pattern, TimestampNTZType()).alias(
            "seen_at"
        ),
        "flag_bits",
        "firmware",
        "tag_list",
        parse_array("tariffs", r"-?[0-9]{1,10}\.[0-9]{2}", DecimalType(12, 2)),
        parse_array("service_dates", "[0-9-]{10}", DateType()),
        parse_array("alarm_times", timestamp_pattern, TimestampType()),
    ).dropna(subset=[FEED_VERSION, FEED_OP, "device_id"])


def _run_feed(
    spark: SparkSession,
    tracked: TrackedTable,
    data_dir: str,
    out: str | None,
    **options,
) -> DataFrame:
    settings = tracked.feed_settings(
        data_dir, out or new_scratch_path(spark, "feed"), **options
    )
    start_feed(spark, settings).awaitTermination()
    return BatchFolder(spark, settings.sink).read()
