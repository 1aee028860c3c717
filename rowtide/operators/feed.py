"""The change feed: each key's net change, joined to its current row in the tracked table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BooleanType, LongType, StringType, StructType

from rowtide.functions.changes import (
    first_change,
    first_change_of_last_commit,
    last_change,
    net_operation,
)
from rowtide.functions.columns import all_of, null_columns, quoted
from rowtide.model import (
    DELETE,
    FEED_OP,
    FEED_VERSION,
    HAS_ROW,
    INSERT,
    VERSION,
    ChangeLog,
    FeedConfigError,
    parse_keys,
    require_columns,
)
from rowtide.scaling.sizing import KeyPrefilter


def value_columns(table: DataFrame | StructType, keys: Sequence[str]) -> list[str]:
    """Return the tracked table's non-key columns, in table order."""
    column_names = table.columns if isinstance(table, DataFrame) else table.names
    require_columns(column_names, keys, "the tracked table")
    return [name for name in column_names if name not in keys]


def feed_schema(
    table_schema: StructType, keys: str | Sequence[str], flag_rows: bool = False
) -> StructType:
    """Build the feed schema: version, operation, keys in the given order, then non-key columns, all nullable."""
    keys = parse_keys(keys)
    schema = StructType().add(FEED_VERSION, LongType()).add(FEED_OP, StringType())
    for name in [*keys, *value_columns(table_schema, keys)]:
        schema.add(
            name, table_schema[name].dataType, metadata=table_schema[name].metadata
        )
    if flag_rows:
        schema.add(HAS_ROW, BooleanType())
    if len(set(schema.names)) < len(schema):
        raise FeedConfigError(
            f"the tracked table has a column named like one that the feed adds: {table_schema.names}"
        )
    return schema


def changes_since(log: ChangeLog, start: int) -> DataFrame:
    """Return the net change (version, operation and key) relative to `start` for each key changed after it.

    An insert followed by an update yields I; a delete followed by a reinsert yields U.
    """
    return _aggregate_net_changes(
        log.after(start) if start >= 0 else log.history(), log.keys, first_change()
    )


def get_latest_changes(
    log: ChangeLog, start: int = 0, end: int | None = None
) -> DataFrame:
    """Return the version, operation and key for each key whose latest change is in (`start`, `end`].

    The operation comes from the key's latest commit only, so it is independent of batch boundaries:
    a row inserted in one commit and updated in a later one is U, and consumers upsert on both I and U.

    The `end` filter is applied after aggregation. A key that changes again after `end` appears only in the
    later range, so adjacent ranges are disjoint.
    """
    changes = _aggregate_net_changes(
        log.after(start), log.keys, first_change_of_last_commit()
    )
    return changes if end is None else changes.filter(col(FEED_VERSION) <= end)


def get_latest_versions(log: ChangeLog, start: int) -> DataFrame:
    """Return the latest version of each key changed after `start`. Cheaper than computing net operations."""
    return (
        log.after(start)
        .groupBy(*map(quoted, log.keys))
        .agg(F.max(VERSION).alias(FEED_VERSION))
    )


def build_changed_keys_prefilter(
    log: ChangeLog, start: int, end: int | None = None
) -> KeyPrefilter:
    """Build a prefilter from the keys changed in a version range."""
    changes = (
        log.after(start)
        if end is None
        else log.after(start).filter(col(VERSION) <= end)
    )
    return KeyPrefilter(changes.select(*map(quoted, log.keys)))


def prefilter_lookup_table(
    table: DataFrame, log: ChangeLog, start: int, end: int | None = None
) -> DataFrame:
    """Prefilter `table` to the keys changed in a version range. The result may also include other rows."""
    return build_changed_keys_prefilter(log, start, end).narrow(table)


def join_table_values(
    changes: DataFrame, table: DataFrame, keys: Sequence[str], flag_rows: bool = False
) -> DataFrame:
    """Left join the table's non-key columns onto net changes. They are null for deletes and missing rows.

    `flag_rows` adds HAS_ROW, which distinguishes these cases from an existing row whose values are all null.
    """
    key_aliases = {name: f"_key{index}" for index, name in enumerate(keys)}
    value_cols = value_columns(table, keys)
    current = table.select(
        *[col(quoted(name)).alias(key_aliases[name]) for name in keys],
        *map(quoted, value_cols),
    )
    keys_match = all_of(
        col(quoted(name)) == col(alias) for name, alias in key_aliases.items()
    )
    feed = changes.join(current, keys_match & (col(FEED_OP) != DELETE), "left")
    if flag_rows:
        feed = feed.withColumn(HAS_ROW, col(key_aliases[keys[0]]).isNotNull())
    return feed.drop(*key_aliases.values())


def change_feed(
    log: ChangeLog,
    table: DataFrame,
    start: int = 0,
    end: int | None = None,
    flag_rows: bool = False,
    key_filter: bool = True,
) -> DataFrame:
    """Build the feed for a version range by applying `join_table_values` to `get_latest_changes`.

    Values come from `table`, never from the log, so they may be newer than the row's version. A streaming
    log produces a streaming result, which must be written in update mode.

    `key_filter` keeps a large table's unchanged rows out of the shuffle, at the cost of two extra passes over
    the range's keys. Disable it when most rows have changed. It does not affect the result.
    """
    require_columns(table.columns, log.keys, "the tracked table")
    lookup_table = (
        prefilter_lookup_table(table, log, start, end) if key_filter else table
    )
    return join_table_values(
        get_latest_changes(log, start, end), lookup_table, log.keys, flag_rows
    )


def deleted_rows(log: ChangeLog, table: DataFrame, start: int = 0) -> DataFrame:
    """Return the feed's deletes. Their value columns are always null, so only the table's schema is used."""
    value_fields = [table.schema[name] for name in value_columns(table, log.keys)]
    return (
        get_latest_changes(log, start)
        .filter(col(FEED_OP) == DELETE)
        .select("*", *null_columns(value_fields))
    )


def snapshot_rows(
    table: DataFrame, keys: Sequence[str], version: int, flag_rows: bool = False
) -> DataFrame:
    """Return a full table snapshot in the feed schema, with every row as an insert at `version`."""
    snapshot = table.select(
        lit(version).cast("bigint").alias(FEED_VERSION),
        lit(INSERT).alias(FEED_OP),
        *map(quoted, [*keys, *value_columns(table, keys)]),
    )
    return snapshot.withColumn(HAS_ROW, lit(True)) if flag_rows else snapshot


def net_change_columns(
    first: Column, last: Column, keys: Sequence[str]
) -> list[Column | str]:
    """Build the feed's nullable version, operation and key columns from a key's first and last change."""
    operation = when(last.isNotNull(), net_operation(first, last))
    return [
        last[VERSION].cast("bigint").alias(FEED_VERSION),
        operation.alias(FEED_OP),
        *map(quoted, keys),
    ]


def _aggregate_net_changes(
    changes: DataFrame, keys: Sequence[str], first: Column
) -> DataFrame:
    first_and_last = changes.groupBy(*map(quoted, keys)).agg(
        first.alias("_first"), last_change().alias("_last")
    )
    return first_and_last.select(*net_change_columns(col("_first"), col("_last"), keys))
