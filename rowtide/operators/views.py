"""Incremental view maintenance for aggregates and joins, avoiding full recomputation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when
from pyspark.sql.types import DecimalType, IntegralType

from rowtide.functions.columns import union_all
from rowtide.model import ALL_HISTORY, HAS_ROW, ChangeLog
from rowtide.operators.feed import change_feed, prefilter_lookup_table, value_columns
from rowtide.operators.sync import build_sync_metadata, get_pending_changes
from rowtide.scaling.joins import SaltingPlan
from rowtide.scaling.sizing import prefilter_by_keys, split_by_keys
from rowtide.sinks.tables import REMOVE, KeyedTable
from rowtide.workspace import materialize

_STEP = "step"


@dataclass(frozen=True)
class TotalsSpec:
    """A grouped aggregation consisting of a row count (in the column named by `count`) and sums of expressions.

    Sums ignore nulls and default to 0. Decimals are summed exactly, with precision 38.
    """

    groups: Sequence[str]
    count: str
    sums: Mapping[str, Column] = field(default_factory=dict)

    def of(self, df: DataFrame, take_back: Column | None = None) -> DataFrame:
        """Aggregate `df` by group. Rows matching `take_back` are retractions and are subtracted from the totals."""
        measures = {self.count: lit(1), **self.sums}
        is_retraction = (lit(False) if take_back is None else take_back).alias(
            "_negative"
        )
        df = df.select(
            *self.groups,
            is_retraction,
            *[measure.alias(name) for name, measure in measures.items()],
        )

        def signed_sum(name: str) -> Column:
            measure = col(name)
            data_type = df.schema[name].dataType
            if isinstance(data_type, DecimalType):
                measure = measure.cast(DecimalType(38, data_type.scale))
            elif isinstance(data_type, IntegralType):
                measure = measure.cast("bigint")
            return coalesce(
                F.sum(when(col("_negative"), -measure).otherwise(measure)), lit(0)
            ).alias(name)

        return df.groupBy(*self.groups).agg(*map(signed_sum, measures))

    def of_replacements(
        self, replacements: DataFrame, old_row: Column, new_row: Column
    ) -> DataFrame:
        """Compute the aggregate deltas from replacing `old_row` with `new_row`. A null struct means no row."""
        row_images = array(
            struct(old_row.alias("_row"), lit(True).alias("_old")),
            struct(new_row.alias("_row"), lit(False).alias("_old")),
        )
        df = (
            replacements.select(inline(row_images))
            .filter(col("_row").isNotNull())
            .select("_row.*", "_old")
        )
        return self.of(df, take_back=col("_old"))

    def add_to(self, target: KeyedTable, deltas: DataFrame, **notes) -> None:
        """Add `deltas` to the totals in `target`, deleting groups whose row count drops to zero."""
        agg_funcs = dict.fromkeys([self.count, *self.sums], F.sum)
        merge_increments(
            target, deltas, agg_funcs, remove=col(self.count) == 0, **notes
        )


def merge_increments(
    target: KeyedTable,
    increments: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
    remove: Column | None = None,
    **notes,
) -> None:
    """Merge `increments` into `target` by key, combining each column with its aggregate function."""
    increments = materialize(increments)
    unioned = union_all(
        [target.read(matching=increments.select(*target.keys)), increments]
    )
    merged = unioned.groupBy(*target.keys).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
    target.apply(
        merged.withColumn(REMOVE, lit(False) if remove is None else remove), **notes
    )


def update_totals(
    target: KeyedTable,
    spec: TotalsSpec,
    replica: KeyedTable,
    log: ChangeLog,
    table: DataFrame,
) -> None:
    """Incrementally update the totals in `target` and the `replica` of the rows they aggregate.

    For each changed key, the replica row is retracted and the feed row is added, which also handles rows that
    move between groups. The replica is committed first and records the rows it replaced, so if a crash leaves
    the totals stale, the next call catches them up.
    """

    def apply_pending_deltas() -> None:
        if target.notes.get(_STEP, 0) != replica.notes.get(_STEP, 0):
            new_row = when(~col(REMOVE), row_struct)
            deltas = spec.of_replacements(replica.last_edits(), col("_held"), new_row)
            spec.add_to(target, deltas, **replica.notes)

    columns = replica.schema.names
    row_struct = struct(*columns)
    apply_pending_deltas()
    pending = get_pending_changes(replica.notes, log)
    replica_df = prefilter_lookup_table(replica.read(), pending, ALL_HISTORY).select(
        *log.keys, row_struct.alias("_held")
    )
    feed = change_feed(pending, table.select(*columns), ALL_HISTORY, flag_rows=True)
    edits = feed.join(replica_df, log.keys, "left").select(
        *columns, "_held", (~col(HAS_ROW)).alias(REMOVE)
    )
    replica.apply(
        edits,
        **build_sync_metadata(replica.notes, log),
        **{_STEP: replica.notes.get(_STEP, 0) + 1},
    )
    apply_pending_deltas()


def join_view_changes(
    log: ChangeLog,
    table: DataFrame,
    parent_log: ChangeLog,
    parent_table: DataFrame,
    foreign_key: Sequence[str],
    since: int,
    causes: tuple[str, str] = ("row", "parent"),
) -> DataFrame:
    """Return the upserts and deletes that refresh the view `table LEFT JOIN parent_table` from version `since`.

    A row is upserted if it or its parent changed, and deleted if it changed and no longer exists. `cause` is one
    of `causes` or 'both'. The view has all columns of `table` and the non-key columns of `parent_table`.
    """
    row_cause, parent_cause = causes
    parent_key_cols = [
        col(key).alias(name)
        for key, name in zip(parent_log.keys, foreign_key, strict=True)
    ]
    changed_keys = log.after(since).select(*log.keys)
    changed_parent_keys = parent_log.after(since).select(*parent_key_cols)
    parent_value_cols = value_columns(parent_table, parent_log.keys)

    maybe_changed, unchanged = split_by_keys(table, changed_keys)
    candidates = maybe_changed.unionByName(
        prefilter_by_keys(unchanged, changed_parent_keys)
    )
    parents = prefilter_by_keys(
        parent_table.select(*parent_key_cols, *parent_value_cols),
        candidates.select(*foreign_key),
    )

    # Filter to the affected rows by key first, so that only those rows are joined to the parent columns.
    salting = SaltingPlan.of(candidates, foreign_key, spread_by=log.keys)
    flagged = candidates.join(
        changed_keys.distinct().withColumn("_changed", lit(True)), log.keys, "left"
    )
    flagged = salting.join(
        flagged, changed_parent_keys.distinct().withColumn("_parent_changed", lit(True))
    )
    row_changed = col("_changed").isNotNull()
    parent_changed = col("_parent_changed").isNotNull()
    upserts = salting.join(
        flagged.filter(row_changed | parent_changed), parents
    ).select(
        lit("upsert").alias("view_op"),
        when(row_changed & parent_changed, "both")
        .when(row_changed, row_cause)
        .otherwise(parent_cause)
        .alias("cause"),
        *log.keys,
        *value_columns(table, log.keys),
        *parent_value_cols,
    )
    deleted_keys = changed_keys.distinct().join(maybe_changed, log.keys, "left_anti")
    return union_all(
        [
            upserts,
            deleted_keys.withColumns(
                {"view_op": lit("delete"), "cause": lit(row_cause)}
            ),
        ]
    )
