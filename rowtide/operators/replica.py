"""Synchronize and audit a consumer's replica of a tracked table.

A stored replica is created with `sync_version` in its metadata (`notes`), set to the version of its initial snapshot.
The operators then track its sync position, including late-arriving changes (see `rowtide.operators.sync`).
Passing an earlier `since` replays changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, lit, struct, when

from rowtide.functions.changes import IS_DELETE, last_change, last_row
from rowtide.functions.columns import (
    differing_fields,
    digest_if_long,
    null_columns,
    rows_differ,
    union_all,
    unpack_struct,
)
from rowtide.model import (
    ALL_HISTORY,
    DELETE,
    FEED_OP,
    FEED_VERSION,
    HAS_ROW,
    INSERT,
    OP,
    ROW_VERSION,
    UPDATE,
    VERSION,
    ChangeLog,
)
from rowtide.operators.feed import (
    join_table_values,
    change_feed,
    build_changed_keys_prefilter,
    prefilter_lookup_table,
    get_latest_changes,
    get_latest_versions,
    value_columns,
)
from rowtide.operators.sync import (
    SYNC_VERSION,
    build_sync_metadata,
    get_pending_changes,
)
from rowtide.scaling.sizing import prefilter_by_keys, split_by_keys, repartition_fully
from rowtide.sinks.tables import REMOVE, KeyedTable, PartitionedTable
from rowtide.workspace import materialize

IS_DELETED = "is_deleted"
DELETED_VERSION = "deleted_version"


def merge_feed(
    replica: KeyedTable, log: ChangeLog, table: DataFrame, since: int | None = None
) -> None:
    """Upsert feed rows into the replica and remove those that are deleted or missing from the source table.

    The merge is idempotent: an upsert never overwrites a row with an equal or higher ROW_VERSION.
    Replica-only columns are set to null in overwritten rows.
    """
    pending = get_pending_changes(replica.notes, log, since)
    replica_only_fields = [
        field
        for field in replica.schema
        if field.name not in [*table.columns, ROW_VERSION]
    ]
    # The rest of a partially merged commit can arrive late and delete a row written by that same commit.
    was_merged = (col(FEED_VERSION) == col(ROW_VERSION)) & (
        col(FEED_VERSION) <= replica.notes[SYNC_VERSION]
    )
    prefilter = build_changed_keys_prefilter(pending, ALL_HISTORY)
    edits = (
        join_table_values(
            get_latest_changes(pending, ALL_HISTORY),
            prefilter.narrow(table),
            log.keys,
            flag_rows=True,
        )
        .join(
            prefilter.narrow(replica.read()).select(*log.keys, ROW_VERSION),
            log.keys,
            "left",
        )
        .filter(_is_newer_than_row() | was_merged & (col(FEED_OP) == DELETE))
        .select(
            *table.columns,
            *null_columns(replica_only_fields),
            col(FEED_VERSION).alias(ROW_VERSION),
            (~col(HAS_ROW)).alias(REMOVE),
        )
    )
    replica.apply(edits, **build_sync_metadata(replica.notes, log))


def with_delete_flags(df: DataFrame) -> DataFrame:
    """Add the soft-delete columns used by `merge_keeping_deleted`, marking every row as active."""
    return df.withColumns(
        {IS_DELETED: lit(False), DELETED_VERSION: lit(None).cast("bigint")}
    )


def merge_keeping_deleted(
    replica: KeyedTable, log: ChangeLog, since: int | None = None
) -> None:
    """Merge logged values into a replica using soft deletes. Deleted rows are flagged and keep their last values."""
    pending = get_pending_changes(replica.notes, log, since)
    value_cols = [
        name
        for name in replica.schema.names
        if name not in [*log.keys, IS_DELETED, DELETED_VERSION]
    ]
    latest_changes = pending.rows.groupBy(*log.keys).agg(
        last_change().alias("_last"),
        last_row(*value_cols, where=col(OP) != DELETE).alias("_logged"),
    )
    latest_change = col("_last")
    logged_row = col("_logged")
    existing_row = col("_held")
    replica_df = _pack_values(
        prefilter_lookup_table(replica.read(), pending, ALL_HISTORY),
        log.keys,
        value_cols,
        "_held",
    )
    edits = latest_changes.join(replica_df, log.keys, "left").select(
        *log.keys,
        *[
            when(logged_row.isNull(), existing_row[name])
            .otherwise(logged_row[name])
            .alias(name)
            for name in value_cols
        ],
        latest_change[IS_DELETE].alias(IS_DELETED),
        when(latest_change[IS_DELETE], latest_change[VERSION].cast("bigint")).alias(
            DELETED_VERSION
        ),
        lit(False).alias(REMOVE),
    )
    replica.apply(edits, **build_sync_metadata(replica.notes, log))


def resync(replica: KeyedTable, log: ChangeLog, table: DataFrame) -> DataFrame:
    """Update the replica to match the source table and return the fixes applied.

    If the replica's version is within the log's retention, only changed keys are compared (`sync_mode`
    'incremental'). Otherwise changes may have expired from the log, so every row is compared ('full').
    """
    value_cols = value_columns(table, log.keys)
    source_df, replica_df = table, replica.read()
    is_expired = replica.notes[SYNC_VERSION] < (log.min_valid_version or 0)
    if not is_expired:
        changed_keys = (
            get_pending_changes(replica.notes, log).rows.select(*log.keys).distinct()
        )
        source_df, replica_df = (
            prefilter_by_keys(df, changed_keys).join(
                changed_keys, log.keys, "left_semi"
            )
            for df in (source_df, replica_df)
        )
    fixes = _diff_rows(source_df, replica_df, log.keys, value_cols).select(
        lit("full" if is_expired else "incremental").alias("sync_mode"),
        _when_join_side(only_source=INSERT, only_copy=DELETE, both=UPDATE).alias(
            "fix_op"
        ),
        *log.keys,
        *unpack_struct(col("_source"), value_cols),
    )
    replica_only_fields = [
        field for field in replica.schema if field.name not in table.columns
    ]
    remove_flag = (col("fix_op") == DELETE).alias(REMOVE)
    replica.apply(
        fixes.select("*", *null_columns(replica_only_fields), remove_flag),
        **build_sync_metadata(replica.notes, log),
    )
    return replica.last_edits().select(*fixes.columns)


def refresh_partitions(
    replica: PartitionedTable,
    log: ChangeLog,
    table: DataFrame,
    partition_expr: Column,
    since: int | None = None,
) -> DataFrame:
    """Apply the feed by overwriting only the affected partitions, and return their row counts.

    `partition_expr` computes a source row's partition value. Locating changed rows scans only the replica's key
    columns; full rows are read only from the affected partitions.
    """
    pending = get_pending_changes(replica.notes, log, since)
    partition_col = replica.partition_column
    feed = materialize(change_feed(pending, table, ALL_HISTORY, flag_rows=True))
    changed_keys = feed.select(*log.keys)
    added = (
        feed.filter(HAS_ROW)
        .withColumn(partition_col, partition_expr)
        .select(*table.columns, partition_col)
    )

    replica_df = replica.read()
    removed = prefilter_by_keys(replica_df, changed_keys).join(
        changed_keys, log.keys, "left_semi"
    )
    dfs_by_metric = {
        "rows_before": replica_df,
        "rows_removed": removed,
        "rows_added": added,
    }
    report = materialize(
        union_all(
            df.select(partition_col, lit(1).alias(name))
            for name, df in dfs_by_metric.items()
        )
        .groupBy(partition_col)
        .agg(*[count(name).alias(name) for name in dfs_by_metric])
        .filter("rows_removed + rows_added > 0")
        .withColumn("rows_after", expr("rows_before - rows_removed + rows_added"))
    )
    affected_partitions = [row[0] for row in report.select(partition_col).collect()]
    maybe_changed, unchanged = split_by_keys(
        replica.read(affected_partitions), changed_keys
    )
    rewritten = union_all(
        [unchanged, maybe_changed.join(changed_keys, log.keys, "left_anti"), added]
    )
    replica.replace(
        rewritten, affected_partitions, **build_sync_metadata(replica.notes, log)
    )
    return report


def reconcile(
    replica: DataFrame, log: ChangeLog, table: DataFrame, sync_version: int
) -> DataFrame:
    """Return the keys where the replica and source table differ, flagging those explained by a pending change.

    Long strings are shuffled and compared as SHA-256 digests, unless their equality depends on a collation or cast.
    """
    value_cols = value_columns(table, log.keys)
    common_dtypes = set(table.dtypes) & set(replica.dtypes)
    digest_cols = {
        name: digest_if_long(name)
        for name in value_cols
        if (name, "string") in common_dtypes
    }
    # Repartition before building the comparison structs, since flat columns produce less shuffle data.
    table, replica = (
        repartition_fully(df.withColumns(digest_cols), *log.keys)
        for df in (table, replica)
    )
    source_row = col("_source")
    replica_row = col("_copy")
    in_both = source_row.isNotNull() & replica_row.isNotNull()
    # The full outer join's output is reshuffled for the next join, so reduce each row pair to its finding first.
    findings = _diff_rows(table, replica, log.keys, value_cols, ROW_VERSION).select(
        *log.keys,
        _when_join_side(
            only_source="missing", only_copy="extra", both="different"
        ).alias("finding"),
        when(in_both, differing_fields(source_row, replica_row, value_cols))
        .otherwise(array())
        .alias("differing_columns"),
        ROW_VERSION,
    )
    return (
        repartition_fully(findings, *log.keys)
        .join(get_latest_versions(log, sync_version), log.keys, "left")
        .withColumn("is_pending", col(FEED_VERSION).isNotNull() & _is_newer_than_row())
        .drop(ROW_VERSION, FEED_VERSION)
    )


def find_edit_conflicts(
    replica: DataFrame,
    log: ChangeLog,
    table: DataFrame,
    sync_version: int,
    edit_column: str,
) -> DataFrame:
    """Return locally edited replica rows (`edit_column` is not null) that a merge would overwrite or delete."""
    value_cols = value_columns(table, log.keys)
    edited = _pack_values(
        replica.filter(col(edit_column).isNotNull()),
        log.keys,
        value_cols,
        "_copy",
        ROW_VERSION,
        edit_column,
    )
    incoming = (
        get_latest_changes(log, sync_version)
        .join(edited, log.keys)
        .filter(_is_newer_than_row())
    )
    return (
        join_table_values(
            incoming,
            prefilter_lookup_table(table, log, sync_version),
            log.keys,
            flag_rows=True,
        )
        .filter(
            ~col(HAS_ROW) | rows_differ(col("_copy"), struct(*value_cols), value_cols)
        )
        .select(
            *log.keys,
            when(col(HAS_ROW), "edit_update")
            .otherwise("edit_delete")
            .alias("conflict_kind"),
            FEED_VERSION,
            ROW_VERSION,
            edit_column,
        )
    )


def filter_feed(
    replica: DataFrame,
    log: ChangeLog,
    table: DataFrame,
    sync_version: int,
    predicate: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Return the feed for a consumer that replicates only the given `columns` of rows matching `predicate`.

    A row that starts matching is emitted as an insert, and a row that stops matching as a delete.
    """
    existing_keys = prefilter_lookup_table(
        replica.filter(predicate), log, sync_version
    ).select(*log.keys, lit(True).alias("_held"))
    matched_before = col("_held").isNotNull()
    matches_now = col(HAS_ROW)
    return (
        change_feed(
            log,
            table.filter(predicate).select(*log.keys, *columns),
            sync_version,
            flag_rows=True,
        )
        .join(existing_keys, log.keys, "left")
        .filter(matched_before | matches_now)
        .withColumn(
            FEED_OP,
            when(matched_before & matches_now, UPDATE)
            .when(matches_now, INSERT)
            .otherwise(DELETE),
        )
        .select(FEED_VERSION, FEED_OP, *log.keys, *columns)
    )


def _is_newer_than_row() -> Column:
    return col(ROW_VERSION).isNull() | (col(FEED_VERSION) > col(ROW_VERSION))


def _pack_values(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    name: str,
    *extra_cols: str,
) -> DataFrame:
    """Pack the value columns into a struct, which is null after an outer join only if the row is missing."""
    return df.select(*keys, struct(*value_cols).alias(name), *extra_cols)


def _diff_rows(
    source_df: DataFrame,
    replica_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    *extra_cols: str,
) -> DataFrame:
    left, right = col("_source"), col("_copy")
    return (
        _pack_values(source_df, keys, value_cols, "_source")
        .join(
            _pack_values(replica_df, keys, value_cols, "_copy", *extra_cols),
            list(keys),
            "full",
        )
        .filter(left.isNull() | right.isNull() | rows_differ(left, right, value_cols))
    )


def _when_join_side(only_source: str, only_copy: str, both: str) -> Column:
    return (
        when(col("_copy").isNull(), only_source)
        .when(col("_source").isNull(), only_copy)
        .otherwise(both)
    )
