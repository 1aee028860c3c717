"""Audit and rollback operators that compare the row values recorded in a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from rowtide.functions.changes import (
    IS_DELETE,
    IS_INSERT,
    first_change,
    last_row,
    null_if_deleted,
)
from rowtide.functions.columns import differing_fields, rows_differ, unpack_struct
from rowtide.model import (
    DELETE,
    INSERT,
    OP,
    SEQ,
    UPDATE,
    VERSION,
    ChangeLog,
    require_retained,
)
from rowtide.operators.feed import prefilter_lookup_table, net_change_columns
from rowtide.scaling.joins import salted_log_join
from rowtide.scaling.sizing import prefilter_by_keys
from rowtide.scaling.windows import (
    SlicedOrdering,
    apply_to_ordered_groups,
    nearest_non_null,
)

PREVIOUS = "previous"


def with_previous_change(log: ChangeLog, value_columns: Sequence[str]) -> DataFrame:
    """Deduplicate changes and add a PREVIOUS struct with the operation and values of the key's previous change."""

    def add_previous(changes: DataFrame, ordering: SlicedOrdering) -> DataFrame:
        return ordering.preceding(
            ordering.distinct(changes),
            **{PREVIOUS: nearest_non_null(struct(OP, *value_columns))},
        )

    return apply_to_ordered_groups(
        log.history().select(SEQ, VERSION, OP, *log.keys, *value_columns),
        log.keys,
        [VERSION, SEQ],
        add_previous,
    )


def with_before_after_images(log: ChangeLog) -> DataFrame:
    """Return each change with its before image (`old_` columns) and after image (`new_` columns)."""
    old = null_if_deleted(col(PREVIOUS))
    new = null_if_deleted(struct(OP, *log.values))
    return with_previous_change(log, log.values).select(
        SEQ,
        VERSION,
        OP,
        *log.keys,
        old.isNotNull().alias("has_before"),
        *unpack_struct(old, log.values, "old_"),
        *unpack_struct(new, log.values, "new_"),
    )


def column_changes(log: ChangeLog) -> DataFrame:
    """Return one row per update and changed column, with the old and new values cast to strings."""

    def diff_column(name: str) -> Column:
        old, new = col(PREVIOUS)[name], col(name)
        string_values = old.cast("string").alias("old_value"), new.cast("string").alias(
            "new_value"
        )
        return when(
            ~old.eqNullSafe(new), struct(lit(name).alias("field_name"), *string_values)
        )

    return (
        with_previous_change(log, log.values)
        .filter((col(OP) == UPDATE) & (col(PREVIOUS)[OP] != DELETE))
        .select(
            SEQ,
            VERSION,
            *log.keys,
            explode(array(*map(diff_column, log.values))).alias("_changed"),
        )
        .filter(col("_changed").isNotNull())
        .select(SEQ, VERSION, *log.keys, "_changed.*")
    )


def net_column_changes(log: ChangeLog, start_version: int) -> DataFrame:
    """Return the `changes_since` result plus `changed_columns`, which a consumer at `start_version` must refetch.

    Each key's latest logged row is compared with its row as of `start_version`, so updates that cancel out yield
    no columns. Deletes also yield none. Otherwise, if the log has no row as of `start_version`, all are listed.
    """
    require_retained(start_version, log.min_valid_version)
    is_pending = col(VERSION) > start_version if start_version >= 0 else lit(True)
    by_key = prefilter_lookup_table(log.rows, log, start_version).groupBy(*log.keys)
    key_states = by_key.agg(
        last_row(*log.values, where=~is_pending).alias("_held"),
        first_change(where=is_pending).alias("_first"),
        last_row(*log.values, where=is_pending).alias("_last"),
    )
    before, after = col("_held"), col("_last")
    changed_columns = (
        when(after[IS_DELETE], array())
        .when(~before[IS_DELETE], differing_fields(before, after, log.values))
        .otherwise(lit(log.values))
    )
    return key_states.filter(after.isNotNull()).select(
        *net_change_columns(col("_first"), after, log.keys),
        changed_columns.alias("changed_columns"),
    )


def undo_commit(log: ChangeLog, version: int) -> DataFrame:
    """Return the operation and values needed to roll back each row modified by commit `version`.

    `status` is 'superseded' if a later commit changed the row again, 'values_lost' if the values to
    restore predate the log, and 'ready' otherwise.
    """
    in_commit = col(VERSION) == version
    affected_keys = log.after(version - 1).filter(in_commit).select(*log.keys)
    changes = salted_log_join(
        prefilter_by_keys(log.rows, affected_keys),
        affected_keys.distinct(),
        log.keys,
        "left_semi",
    )
    key_states = changes.groupBy(*log.keys).agg(
        last_row(*log.values, where=col(VERSION) < version).alias("_before"),
        first_change(where=in_commit).alias("_first"),
        last_row(*log.values, where=in_commit).alias("_after"),
        F.max(VERSION).alias("newest_version"),
    )
    before, after = col("_before"), col("_after")
    existed_before = coalesce(~before[IS_DELETE], ~col("_first")[IS_INSERT])
    exists_after = ~after[IS_DELETE]
    undo_op = (
        when(existed_before & ~exists_after, INSERT)
        .when(exists_after & ~existed_before, DELETE)
        .when(
            exists_after & (before.isNull() | rows_differ(before, after, log.values)),
            UPDATE,
        )
    )
    status = (
        when(col("newest_version") > version, "superseded")
        .when(existed_before & before.isNull(), "values_lost")
        .otherwise("ready")
    )
    old_values = unpack_struct(when(existed_before, before), log.values)
    return key_states.filter(undo_op.isNotNull()).select(
        undo_op.alias("undo_op"),
        status.alias("status"),
        "newest_version",
        *log.keys,
        *old_values,
    )
