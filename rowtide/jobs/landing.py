"""Jobs that ingest raw changes as typed change logs and apply compaction and retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import trim
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

from rowtide.functions.parsing import decimal_status
from rowtide.jobs.ledger import (
    ACCOUNTS,
    SYNC_VERSION,
    TRACKED_TABLES,
    union_log_reports,
    read_table,
)
from rowtide.operators import messages, normalize, upkeep
from rowtide.operators.normalize import BINARY_LONG, RECORD_ID, ROW_ID, TIME_OF_DAY
from rowtide.sinks.stored_log import VERSION_BUCKET
from rowtide.workspace import new_scratch_path

DEVICES = (
    StructType()
    .add("device_id", LongType())
    .add("device_label", StringType())
    .add("is_online", BooleanType())
    .add("signal_db", ByteType())
    .add("channel_no", ShortType())
    .add("boot_count", IntegerType())
    .add("bytes_sent", LongType())
    .add("temperature", FloatType())
    .add("latitude", DoubleType())
    .add("price", DecimalType(12, 2))
    .add("installed_on", DateType())
    .add("seen_at", TimestampType())
    .add("wake_time", TimestampType(), metadata={TIME_OF_DAY: True})
    .add("flag_bits", LongType(), metadata={BINARY_LONG: True})
    .add("row_ref", StringType(), metadata={ROW_ID: True})
    .add("firmware", BinaryType())
    .add("tag_list", ArrayType(StringType()))
    .add("tariffs", ArrayType(DecimalType(12, 2)))
    .add("service_dates", ArrayType(DateType()))
    .add("alarm_times", ArrayType(TimestampType()))
)


def land_typed_changes(
    spark: SparkSession,
    data_dir: str,
    schema: StructType = DEVICES,
    out: str | None = None,
) -> DataFrame:
    """Ingest raw device changes into a typed table, dropping duplicates and quarantining invalid records."""
    normalize.require_supported(schema)
    out = out or new_scratch_path(spark, "device-log")
    raw_df = read_table(spark, data_dir, "device_changes")
    return normalize.ingest_records(
        raw_df, schema, ["device_id"], f"{out}/table", f"{out}/quarantine"
    )


def normalize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the boolean, integer and floating-point device columns and count invalid values per record."""
    declared = _device_schema(
        "device_label",
        "is_online",
        "signal_db",
        "channel_no",
        "boot_count",
        "bytes_sent",
        "temperature",
        "latitude",
    )
    return _typed(
        spark,
        data_dir,
        declared,
        normalize.count_invalid_values(declared).alias("bad_values"),
    )


def normalize_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast device prices to their declared precision and scale and report any precision loss."""
    price_type = DEVICES["price"].dataType
    status = decimal_status(trim("price"), price_type.precision, price_type.scale)
    return _typed(spark, data_dir, _device_schema("price"), status.alias("status"))


def normalize_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse device dates and timestamps and count invalid values per record."""
    declared = _device_schema("installed_on", "seen_at")
    return _typed(
        spark,
        data_dir,
        declared,
        normalize.count_invalid_values(declared).alias("bad_values"),
    )


def normalize_time_of_day(
    spark: SparkSession, data_dir: str, zone: str = "-03:00"
) -> DataFrame:
    """Parse device wake times as timestamps on 1970-01-01, once in UTC and once in `zone`."""
    declared = _device_schema("wake_time")
    zoned_col = normalize.convert_column(DEVICES["wake_time"], zone).alias(
        "wake_time_zoned"
    )
    return _typed(
        spark,
        data_dir,
        declared,
        zoned_col,
        (normalize.count_invalid_values(declared) > 0).alias("is_bad"),
    )


def normalize_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the big-endian integer and row ID device columns, passing raw binary through unchanged."""
    return _typed(spark, data_dir, _device_schema("flag_bits", "row_ref", "firmware"))


def normalize_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the device array columns element-wise, replacing invalid elements with null."""
    return _typed(
        spark,
        data_dir,
        _device_schema("tag_list", "tariffs", "service_dates", "alarm_times"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message fields missing from the catalog, which a fixed schema drops, and when each first appeared."""
    messages_df, catalog_df = (
        read_table(spark, data_dir, name)
        for name in ("feed_messages", "tracked_columns")
    )
    return messages.find_unknown_fields(messages_df, catalog_df)


def log_compaction(
    spark: SparkSession,
    data_dir: str,
    horizon: int = SYNC_VERSION,
    out: str | None = None,
) -> DataFrame:
    """Write the account log compacted up to version `horizon`, keeping each account's latest change in that range."""
    compacted = upkeep.compact_log(
        ACCOUNTS.log(spark, data_dir),
        horizon,
        out or new_scratch_path(spark, "compacted-log"),
    )
    return compacted.read().drop(VERSION_BUCKET)


def log_retention(
    spark: SparkSession, data_dir: str, days: int = 14, out: str | None = None
) -> DataFrame:
    """Write each log with only the commits within `days` of the latest commit, and summarize what expired."""
    out = out or new_scratch_path(spark, "retained-logs")
    cutoff_version = upkeep.expiry_version(
        read_table(spark, data_dir, "commit_log"), timedelta(days=days)
    )
    for tracked in TRACKED_TABLES:
        upkeep.expire_log(
            tracked.log(spark, data_dir), cutoff_version, f"{out}/{tracked.log_name}"
        )
    return union_log_reports(
        spark, data_dir, lambda log: upkeep.expiry_summary(log, cutoff_version)
    )


def _device_schema(*column_names: str) -> StructType:
    return StructType([DEVICES[name] for name in column_names])


def _typed(
    spark: SparkSession, data_dir: str, declared: StructType, *extra: Column
) -> DataFrame:
    return read_table(spark, data_dir, "device_changes").select(
        RECORD_ID, *normalize.convert_columns(declared), *extra
    )
