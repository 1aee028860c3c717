"""Convert a raw change log of string and binary columns to a declared schema.

The declared schema is a StructType. As in schemas inferred by Spark's JDBC source, a field's metadata may
contain an encoding hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    transform,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rowtide.files import HadoopDirectory
from rowtide.functions import parsing
from rowtide.functions.columns import all_of, empty_dataframe, quoted
from rowtide.model import (
    DELETE,
    INSERT,
    OP,
    UPDATE,
    VERSION,
    FeedConfigError,
    require_columns,
)

# Encoding hints: a bigint as big-endian bytes, a string as a binary row ID, a timestamp as a time of day.
BINARY_LONG = "binarylong"
ROW_ID = "rowid"
TIME_OF_DAY = "logical_time_type"

RECORD_ID = "record_id"
STATUS = "status"

_FINGERPRINT = "_fingerprint"
_SCALAR_TYPES = (
    BooleanType,
    NumericType,
    StringType,
    BinaryType,
    DateType,
    TimestampType,
)


class UnsupportedTypeError(FeedConfigError):
    """Raised when a declared column type is not supported in a raw change log."""


def require_supported(schema: StructType) -> None:
    """Raise UnsupportedTypeError unless every field is a supported scalar or a flat array of them."""
    for field in schema:
        is_array = isinstance(field.dataType, ArrayType)
        scalar_type = field.dataType.elementType if is_array else field.dataType
        if isinstance(scalar_type, ArrayType):
            raise UnsupportedTypeError(f"{field.name}: nested arrays aren't supported")
        if (
            is_array
            and isinstance(scalar_type, LongType)
            and BINARY_LONG in field.metadata
        ):
            raise UnsupportedTypeError(
                f"{field.name}: arrays of binary-coded longs aren't supported"
            )
        if not isinstance(scalar_type, _SCALAR_TYPES):
            raise UnsupportedTypeError(
                f"{field.name}: the type {field.dataType.simpleString()} isn't supported"
            )


def convert_column(field: StructField, zone: str = "UTC") -> Column:
    """Convert the raw column named by `field` to its declared type. Invalid values become null.

    Strings are trimmed of surrounding spaces unless the target type is string. Arrays are converted
    element-wise. Time-of-day values are interpreted in the time zone `zone`.
    """
    require_supported(StructType([field]))
    raw_col = col(quoted(field.name))
    if isinstance(field.dataType, ArrayType):
        return transform(
            raw_col,
            lambda item: _convert_scalar(item, field.dataType.elementType, {}, zone),
        )
    return _convert_scalar(raw_col, field.dataType, field.metadata, zone)


def convert_columns(schema: StructType, zone: str = "UTC") -> list[Column]:
    """Apply `convert_column` to every field in the schema, preserving field names."""
    return [convert_column(field, zone).alias(field.name) for field in schema]


def count_invalid_values(schema: StructType) -> Column:
    """Count the non-null values in each raw row that convert to null."""
    failures = (
        col(quoted(field.name)).isNotNull() & convert_column(field).isNull()
        for field in schema
    )
    return sum((failed.cast("int") for failed in failures), lit(0))


def ingest_records(
    records: DataFrame,
    schema: StructType,
    keys: Sequence[str],
    table_path: str,
    quarantine_path: str,
    zone: str = "UTC",
) -> DataFrame:
    """Append raw change records to a typed table, and return each record's typed header and STATUS.

    `records` must have a unique RECORD_ID, a version, an operation and the columns of `schema`. Records with an
    invalid version, operation or key are written unconverted to `quarantine_path` ('bad_version', 'bad_op',
    'bad_key'). Records that differ only by ID are deduplicated: the first is 'landed' and the rest are 'repeat'.
    Both writes are idempotent because they skip records stored by earlier runs.
    """
    require_supported(schema)
    require_columns(schema.names, keys, "the declared schema")
    require_columns(
        records.columns, [RECORD_ID, VERSION, OP, *schema.names], "the landed log"
    )

    version = parsing.parse_integer(trim(VERSION))
    op = when(trim(OP).isin(INSERT, UPDATE, DELETE), trim(OP))
    error = (
        when(version.isNull(), "bad_version")
        .when(op.isNull(), "bad_op")
        .when(
            ~all_of(convert_column(schema[key], zone).isNotNull() for key in keys),
            "bad_key",
        )
    )
    header = [RECORD_ID, version.alias(VERSION), op.alias(OP)]

    deduplicated = _deduplicate_records(records.filter(error.isNull()))
    _append_missing(
        deduplicated.select(*header, *convert_columns(schema, zone), _FINGERPRINT),
        _FINGERPRINT,
        table_path,
    )
    _append_missing(
        records.filter(error.isNotNull()).withColumn(STATUS, error),
        RECORD_ID,
        quarantine_path,
    )

    ingested_ids = _read_stored_column(
        records.sparkSession, table_path, records.schema[RECORD_ID]
    ).withColumn("_landed", lit("landed"))
    return (
        records.select(
            *header,
            *[convert_column(schema[key], zone).alias(key) for key in keys],
            error.alias(STATUS),
        )
        .join(ingested_ids, RECORD_ID, "left")
        .withColumn(STATUS, coalesce(STATUS, "_landed", lit("repeat")))
        .drop("_landed")
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Add a hash of all columns except RECORD_ID and keep the record with the lowest ID for each hash.

    Spark applies the rank filter within each task before the shuffle, so heavy duplication does not cause skew.
    """
    content = struct(
        *[quoted(name) for name in sorted(records.columns) if name != RECORD_ID]
    )
    return (
        records.withColumn(_FINGERPRINT, unhex(sha2(to_json(content), 256)))
        .withColumn(
            "_copy",
            row_number().over(Window.partitionBy(_FINGERPRINT).orderBy(RECORD_ID)),
        )
        .filter("_copy = 1")
        .drop("_copy")
    )


def _append_missing(df: DataFrame, key_col: str, path: str) -> None:
    existing_keys = _read_stored_column(df.sparkSession, path, df.schema[key_col])
    df.join(existing_keys, key_col, "left_anti").select(
        *map(quoted, df.columns)
    ).write.parquet(path, mode="append")


def _read_stored_column(
    spark: SparkSession, path: str, field: StructField
) -> DataFrame:
    """Read one column of a Parquet table, or return an empty DataFrame if the table does not exist yet."""
    if not HadoopDirectory(spark, path).exists():
        return empty_dataframe(spark, [field])
    return spark.read.schema(StructType([field])).parquet(path)


def _convert_scalar(
    raw_col: Column, data_type: DataType, hints: dict, zone: str
) -> Column:
    match data_type:
        case LongType() if BINARY_LONG in hints:
            return parsing.big_endian_long(raw_col)
        case StringType() if ROW_ID in hints:
            return parsing.utf8_text(raw_col)
        case TimestampType() if TIME_OF_DAY in hints:
            return parsing.parse_time_of_day(trim(raw_col), zone)
        case StringType() | BinaryType():
            return raw_col
        case _:
            return parsing.parse_as(trim(raw_col), data_type)
