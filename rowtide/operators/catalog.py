"""Validate feed configurations in bulk against the database's column catalog before the feeds start.

The catalog has one row per column: `dbtable`, `field_name`, `field_no`, `field_type` and `type_hint`. The
options have one row per `feed_id`, with the raw strings for `jdbc_url`, `dbtable`, `primary_key_columns` and
`suggested_max_changes`. Names must match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    nullif,
    row_number,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from rowtide.functions.columns import union_all
from rowtide.functions.parsing import full_match, parse_integer
from rowtide.model import DEFAULT_MAX_CHANGES, FEED_OP, FEED_VERSION, NO_CAP, TABLE_NAME
from rowtide.operators.normalize import BINARY_LONG, ROW_ID, TIME_OF_DAY

# Matches the scalar type names that feeds support.
_SCALAR_TYPE_PATTERN = r"boolean|tinyint|smallint|int|bigint|float|double|string|binary|date|timestamp|decimal\([0-9]+,[0-9]+\)"


def check_column_types(catalog: DataFrame) -> DataFrame:
    """Report whether each column's type is supported, how it is decoded, and whether its whole table is supported."""
    field_type = col("field_type")

    def has_type_and_hint(type_name: str, hint: str) -> Column:
        return (field_type == type_name) & (col("type_hint") == hint)

    verdict = (
        when(field_type.startswith("array<array<"), "nested_array")
        .when(has_type_and_hint("array<bigint>", BINARY_LONG), "binary_array")
        .when(
            full_match(
                field_type, f"{_SCALAR_TYPE_PATTERN}|array<(?:{_SCALAR_TYPE_PATTERN})>"
            ),
            "ok",
        )
        .otherwise("unsupported")
    )
    decoding = (
        when(has_type_and_hint("bigint", BINARY_LONG), "binary_long")
        .when(has_type_and_hint("string", ROW_ID), "row_id")
        .when(has_type_and_hint("timestamp", TIME_OF_DAY), "time_of_day")
        .otherwise("plain")
    )
    is_supported = col("verdict") == "ok"
    return catalog.withColumn("verdict", verdict).select(
        TABLE_NAME,
        "field_name",
        "verdict",
        when(is_supported, decoding).alias("decode_as"),
        bool_and(is_supported).over(Window.partitionBy(TABLE_NAME)).alias("table_ok"),
    )


def check_feed_options(options: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each feed's parsed table, keys and batch size limit, or its first validation error in `problem`."""
    raw_limit = col("suggested_max_changes")
    limit = when(raw_limit.isNull(), DEFAULT_MAX_CHANGES).otherwise(
        parse_integer(raw_limit, "int")
    )
    validation_error = coalesce(
        when(coalesce("jdbc_url", lit("")) == "", "no_url"),
        "_key_problem",
        when(limit.isNull(), "bad_cap"),
    )
    is_valid = col("problem").isNull()
    return (
        _with_validated_keys(options, catalog)
        .withColumn("problem", validation_error)
        .select(
            "feed_id",
            when(is_valid, col(TABLE_NAME)).alias(TABLE_NAME),
            when(is_valid, col("_keys")).alias("key_columns"),
            when(is_valid, greatest(limit, lit(NO_CAP))).alias("max_changes"),
            "problem",
        )
    )


def feed_columns(options: DataFrame, catalog: DataFrame) -> DataFrame:
    """List the output columns of each feed with a valid table and key, in `feed_schema` order."""
    valid_feeds = _with_validated_keys(options, catalog).filter(
        col("_key_problem").isNull()
    )
    system_fields = [
        struct(
            lit(index).alias("_place"),
            lit(name).alias("field_name"),
            lit(type_name).alias("field_type"),
        )
        for index, name, type_name in [
            (-2, FEED_VERSION, "bigint"),
            (-1, FEED_OP, "string"),
        ]
    ]
    key_position = nullif(array_position("_keys", col("field_name")), lit(0))
    columns = union_all(
        [
            valid_feeds.select("feed_id", inline(array(*system_fields))),
            valid_feeds.select("feed_id", "_keys", inline("_fields")).withColumn(
                "_place", key_position
            ),
        ]
    )
    position = col("_place")
    feed_window = Window.partitionBy("feed_id").orderBy(
        position.asc_nulls_last(), "field_no", "field_name"
    )
    return columns.select(
        "feed_id",
        row_number().over(feed_window).alias("feed_position"),
        "field_name",
        "field_type",
        when(position < 0, "system")
        .when(position > 0, "key")
        .otherwise("other")
        .alias("field_role"),
        lit(True).alias("is_nullable"),
    )


def _with_validated_keys(options: DataFrame, catalog: DataFrame) -> DataFrame:
    """Trim the table name and add the parsed `_keys`, the table's `_fields` and any `_key_problem`."""
    # Databases limit tables to a few thousand columns, which bounds the size of the collected lists.
    fields = collect_list(struct("field_name", "field_no", "field_type"))
    table_fields = catalog.groupBy(TABLE_NAME).agg(fields.alias("_fields"))
    key_names = transform(
        split(coalesce("primary_key_columns", lit("")), ","), lambda name: trim(name)
    )
    keys = col("_keys")
    validation_error = (
        when(col("_fields").isNull(), "unknown_table")
        .when(array_contains(keys, ""), "empty_key")
        .when(size(array_distinct(keys)) < size(keys), "repeated_key")
        .when(size(array_except(keys, col("_fields.field_name"))) > 0, "unknown_key")
    )
    parsed_options = options.withColumns(
        {TABLE_NAME: trim(TABLE_NAME), "_keys": key_names}
    )
    return parsed_options.join(table_fields, TABLE_NAME, "left").withColumn(
        "_key_problem", validation_error
    )
