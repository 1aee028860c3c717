"""Row history and point-in-time operators, based on the values logged with each change."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from rowtide.functions.changes import (
    IS_DELETE,
    IS_INSERT,
    first_change,
    last_row,
    null_if_deleted,
)
from rowtide.functions.columns import union_all, unpack_struct
from rowtide.model import (
    COMMITTED_AT,
    DELETE,
    LANDED_AT,
    OP,
    ROW_VERSION,
    SEQ,
    UPDATE,
    VERSION,
    ChangeLog,
    require_retained,
)
from rowtide.operators.feed import net_change_columns, value_columns
from rowtide.scaling.joins import spread_join, salted_log_join
from rowtide.scaling.windows import (
    SlicedOrdering,
    apply_to_ordered_groups,
    nearest_non_null,
    total,
    with_preceding_aggregates,
)
from rowtide.workspace import materialize

VALID_FROM = "valid_from_version"
VALID_TO = "valid_to_version"
CHANGE_DAY = "change_day"


def row_history(log: ChangeLog) -> DataFrame:
    """Return every state of each row with its validity range in versions (a type 2 slowly changing dimension).

    Only a key's last change in a commit defines a state. A commit that leaves the row unchanged doesn't close
    a range. VALID_TO is exclusive, and null for the current state.
    """
    state = col("_state")

    def build_validity_ranges(
        changes: DataFrame, ordering: SlicedOrdering
    ) -> DataFrame:
        after_image = when(col(OP) != DELETE, struct(*log.values))
        states = changes.groupBy(*log.keys, VERSION).agg(
            max_by(after_image, SEQ).alias("_state")
        )
        transitions = ordering.preceding(
            states, _before=nearest_non_null(struct(state))
        )
        transitions = transitions.filter(~state.eqNullSafe(col("_before._state"))).drop(
            "_before"
        )
        return ordering.following(
            transitions, **{VALID_TO: nearest_non_null(col(VERSION))}
        ).filter(state.isNotNull())

    changes = log.history().select(SEQ, VERSION, OP, *log.keys, *log.values)
    return apply_to_ordered_groups(
        changes, log.keys, [VERSION], build_validity_ranges
    ).select(
        *log.keys,
        col(VERSION).alias(VALID_FROM),
        VALID_TO,
        col(VALID_TO).isNull().alias("is_current"),
        *unpack_struct(state, log.values),
    )


def table_as_of(log: ChangeLog, table: DataFrame, version: int) -> DataFrame:
    """Reconstruct the tracked table as of `version`, inclusive.

    `origin` gives the source of a row's values: 'log' (its latest change up to that version), 'table' (it never
    changed), or 'unknown' (it existed, but only later changes are logged, so its values can't be recovered).
    """
    require_retained(version, log.min_valid_version)
    value_cols = value_columns(table, log.keys)
    logged = log.rows.groupBy(*log.keys).agg(
        last_row(*value_cols, where=col(VERSION) <= version).alias("_then"),
        first_change().alias("_first"),
    )
    current = table.select(*log.keys, struct(*value_cols).alias("_now"))
    as_of_row, first = col("_then"), col("_first")
    return (
        logged.join(current, log.keys, "full")
        .filter(coalesce(~as_of_row[IS_DELETE], ~first[IS_INSERT], lit(True)))
        .select(
            *log.keys,
            *[
                when(first.isNull(), col("_now")[name])
                .otherwise(as_of_row[name])
                .alias(name)
                for name in value_cols
            ],
            when(first.isNull(), "table")
            .when(as_of_row.isNull(), "unknown")
            .otherwise("log")
            .alias("origin"),
            as_of_row[VERSION].alias(ROW_VERSION),
        )
    )


def join_as_of(
    log: ChangeLog,
    related: ChangeLog,
    foreign_key: Sequence[str],
    value_cols: Sequence[str],
    prefix: str,
) -> DataFrame:
    """Join each insert and update in `log` to the related row as of the end of the same commit.

    Adds `state` ('live', 'deleted' or 'unknown'), `version` and `value_cols`, each prefixed with `prefix`.
    Both logs are unioned into one timeline per related row, which avoids a many-to-many join of changes.
    """
    join_keys = [f"_link{index}" for index in range(len(related.keys))]

    def to_events(
        changes: DataFrame, keys: Sequence[str], tiebreaker: int, payload: Column
    ) -> DataFrame:
        aliased_keys = [
            col(name).alias(join_key)
            for name, join_key in zip(keys, join_keys, strict=True)
        ]
        return changes.select(
            *aliased_keys, VERSION, lit(tiebreaker).alias("_turn"), SEQ, payload
        )

    def forward_fill_related(events: DataFrame, ordering: SlicedOrdering) -> DataFrame:
        return ordering.preceding(
            ordering.distinct(events), _related=nearest_non_null(col("_related"))
        ).filter("_turn = 1")

    left_cols = list(dict.fromkeys([*log.keys, *foreign_key]))
    events = union_all(
        [
            to_events(
                related.history(),
                related.keys,
                0,
                struct(VERSION, OP, *value_cols).alias("_related"),
            ),
            to_events(
                log.history().filter(col(OP) != DELETE),
                foreign_key,
                1,
                struct(*left_cols).alias("_own"),
            ),
        ]
    )
    related_row = col("_related")
    state = (
        when(related_row.isNull(), "unknown")
        .when(related_row[OP] == DELETE, "deleted")
        .otherwise("live")
    )
    return apply_to_ordered_groups(
        events, join_keys, [VERSION, "_turn", SEQ], forward_fill_related
    ).select(
        SEQ,
        VERSION,
        *unpack_struct(col("_own"), left_cols),
        state.alias(f"{prefix}state"),
        related_row[VERSION].alias(f"{prefix}version"),
        *unpack_struct(null_if_deleted(related_row), value_cols, prefix),
    )


def join_histories(
    log: ChangeLog, related: ChangeLog, foreign_key: Sequence[str], prefix: str
) -> DataFrame:
    """Return the maximal version ranges in which a row of `log` and its related row were both unchanged.

    Adds the related row's `state` ('live', 'deleted' or 'unknown') and value columns, each prefixed with `prefix`.
    Its states are numbered on a timeline shared with the endpoints of the ranges that reference it. Each range is
    then equi-joined on the state numbers between its endpoints, so the join produces only overlapping pairs.
    """
    is_live = col(OP) != DELETE
    added_cols = {f"{prefix}state": when(is_live, "live").otherwise("deleted")}
    added_cols |= {prefix + name: when(is_live, col(name)) for name in related.values}
    join_keys = [
        col(key).alias(name)
        for key, name in zip(related.keys, foreign_key, strict=True)
    ]
    # Treat deletes as updates so that they get their own validity ranges.
    changes = (
        related.history()
        .withColumns(added_cols)
        .select(SEQ, VERSION, lit(UPDATE).alias(OP), *join_keys, *added_cols)
    )
    states = row_history(ChangeLog(changes, foreign_key)).select(
        *foreign_key,
        col(VALID_FROM).alias("_at"),
        struct(VALID_FROM, VALID_TO, *added_cols).alias("_state"),
    )
    endpoint_version = explode(
        array(VALID_FROM, coalesce(col(VALID_TO) - 1, lit(2**63 - 1)))
    )
    range_struct = struct(*log.keys, VALID_FROM, VALID_TO, *log.values)
    endpoints = row_history(log).select(
        *foreign_key, endpoint_version.alias("_at"), range_struct.alias("_range")
    )

    # States sort first within a version. Hashing lets many ranges at the same version be split across slices.
    left_range = col("_range")
    tiebreaker = when(left_range.isNull(), -1).otherwise(
        shiftrightunsigned(xxhash64(left_range), 1)
    )
    timeline = materialize(
        union_all([states, endpoints]).withColumn("_turn", tiebreaker)
    )
    numbered = with_preceding_aggregates(
        timeline,
        foreign_key,
        ["_at", "_turn"],
        _number=total(left_range.isNull().cast("int")),
    )
    numbered = materialize(numbered.fillna({"_number": 0}))
    known_states = numbered.filter(left_range.isNull()).select(
        *foreign_key, (col("_number") + 1).alias("_number"), "_state.*"
    )
    unknown_states = known_states.filter("_number = 1").select(
        *foreign_key, lit(0).alias("_number"), col(VALID_FROM).alias(VALID_TO)
    )
    state_numbers = explode(sequence(F.min("_number"), F.max("_number"))).alias(
        "_number"
    )
    overlaps = materialize(
        numbered.filter(left_range.isNotNull())
        .groupBy(*foreign_key, left_range)
        .agg(state_numbers)
    )
    return (
        spread_join(
            overlaps,
            union_all([unknown_states, known_states]),
            [*foreign_key, "_number"],
            spread_by=["_range"],
        )
        .select(
            *unpack_struct(left_range, log.keys),
            greatest(left_range[VALID_FROM], VALID_FROM).alias(VALID_FROM),
            least(left_range[VALID_TO], VALID_TO).alias(VALID_TO),
            *unpack_struct(left_range, log.values),
            *added_cols,
        )
        .fillna({f"{prefix}state": "unknown"})
    )


def daily_deltas(
    log: ChangeLog, commits: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Return each key's daily net change with its end-of-day values, optionally limited to `days`.

    A change is assigned to its commit date, or to its landing date if the commit isn't recorded.
    """
    commit_days = commits.select(
        VERSION, col(COMMITTED_AT).cast("date").alias(CHANGE_DAY)
    )
    changes = log.history()
    landed_day = col(LANDED_AT).cast("date")
    if days is not None:
        # Before joining, filter to the changes that could fall on the requested days.
        min_version, max_version = (
            commit_days.filter(col(CHANGE_DAY).isin(*days))
            .agg(F.min(VERSION), F.max(VERSION))
            .first()
        )
        changes = changes.filter(
            col(VERSION).between(min_version, max_version) | landed_day.isin(*days)
        )
    dated_changes = salted_log_join(changes, commit_days, [VERSION]).withColumn(
        CHANGE_DAY, coalesce(CHANGE_DAY, landed_day)
    )
    if days is not None:
        dated_changes = dated_changes.filter(col(CHANGE_DAY).isin(*days))
    last = col("_last")
    return (
        dated_changes.groupBy(CHANGE_DAY, *log.keys)
        .agg(first_change().alias("_first"), last_row(*log.values).alias("_last"))
        .select(
            *net_change_columns(col("_first"), last, log.keys),
            *unpack_struct(when(~last[IS_DELETE], last), log.values),
            CHANGE_DAY,
        )
    )
