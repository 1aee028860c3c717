"""Running totals, lag/lead and row numbers that never send a whole skewed group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    desc,
    get,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from rowtide.functions.columns import all_of, count_below, long_array, quoted, union_all
from rowtide.scaling.sampling import (
    SAMPLES_PER_SLICE,
    group_hash,
    find_skewed_groups,
    is_in_groups,
)
from rowtide.workspace import checkpoint_partitions, materialize

_SLICE = "_slice"
_CARRIED = "_carried"


@dataclass(frozen=True)
class WindowAggregate:
    """An associative aggregate over ordered rows, so partial results of adjacent slices can be merged."""

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column, Column], Column]


def total(value: Column) -> WindowAggregate:
    """Return an aggregate for the sum of `value`."""
    return WindowAggregate(value, F.sum, lambda values, _: F.sum(values))


def greatest(value: Column) -> WindowAggregate:
    """Return an aggregate for the maximum of `value`."""
    return WindowAggregate(value, F.max, lambda values, _: F.max(values))


def nearest_non_null(value: Column) -> WindowAggregate:
    """Return an aggregate for the nearest non-null value. Wrap `value` in a struct to emulate `lag` or `lead`."""
    return WindowAggregate(
        value,
        lambda values: last(values, ignorenulls=True),
        lambda values, sort_key: max_by(values, when(values.isNotNull(), sort_key)),
    )


@dataclass(frozen=True)
class SlicedOrdering:
    """A window partitioned by `keys`, ordered by the integer columns `order` and sliced at the boundaries `cuts`."""

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple[int, ...]] = ()

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate `rows`, assuming that rows with the same group and sort key are duplicates.

        Non-skewed groups reuse the downstream sort, which makes duplicates adjacent. A skewed group may consist
        of duplicates of one row, which slicing can't separate, so those are deduplicated before the shuffle.
        """
        if self.cuts:
            return rows.distinct()
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        is_duplicate = all_of(
            lag(name).over(window).eqNullSafe(col(name)) for name in self.order
        )
        return (
            rows.withColumn("_repeats", is_duplicate)
            .filter(~col("_repeats"))
            .drop("_repeats")
        )

    def preceding(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add each aggregate over the preceding rows in the group, or null if there are none."""
        return self._fold(rows, aggregates, lambda column: column)

    def following(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add each aggregate over the following rows in the group, or null if there are none."""
        return self._fold(rows, aggregates, bitwise_not)

    def _fold(
        self,
        rows: DataFrame,
        aggregates: dict[str, WindowAggregate],
        to_sort_key: Callable[[Column], Column],
    ) -> DataFrame:
        def build_running_aggregates(
            partition_by: Sequence[str], order_by: Sequence[Column]
        ) -> dict[str, Column]:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(*order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return {
                name: agg.over_window(col(name)).over(window)
                for name, agg in aggregates.items()
            }

        sort_cols = [to_sort_key(col(name)) for name in self.order]
        rows = rows.withColumns({name: agg.value for name, agg in aggregates.items()})
        if not self.cuts:
            return rows.withColumns(build_running_aggregates(self.keys, sort_cols))

        # Prepend a carry-in row to each slice with the aggregate of all earlier slices. The window that computes
        # these sees one row per slice, so it stays small even without partition keys, despite Spark's warning.
        rows = rows.withColumn(_SLICE, self._slice_number())
        partial_aggs = [
            agg.over_slice(col(name), struct(*sort_cols)).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_in_rows = (
            rows.groupBy(*self.keys, _SLICE)
            .agg(*partial_aggs)
            .withColumns(
                {
                    **build_running_aggregates(self.keys, [to_sort_key(col(_SLICE))]),
                    _CARRIED: lit(True),
                }
            )
        )
        return (
            union_all([rows.withColumn(_CARRIED, lit(False)), carry_in_rows])
            .withColumns(
                build_running_aggregates(
                    [*self.keys, _SLICE], [desc(_CARRIED), *sort_cols]
                )
            )
            .filter(~col(_CARRIED))
            .drop(_SLICE, _CARRIED)
        )

    def _slice_number(self) -> Column:
        sort_key = array(
            group_hash(self.keys), *[col(name).cast("bigint") for name in self.order]
        )
        return count_below(long_array(self.cuts, nested=True), len(self.cuts), sort_key)


def apply_to_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    transform: Callable[[DataFrame, SlicedOrdering], DataFrame],
) -> DataFrame:
    """Apply an ordered, per-group `transform` without sending a whole skewed group to one task.

    `transform` is called once for the non-skewed groups, whose aggregates and windows then share one
    shuffle, and once for the skewed groups, which are materialized and sliced. With no `keys`, all rows
    form one group. The `order_by` columns must be non-null integers.
    """
    skewed_groups = find_skewed_groups(rows, keys, order_by)
    boundaries = [
        (key_hash, *sort_key)
        for key_hash, samples in sorted(skewed_groups.items())
        for sort_key in sorted(samples)[SAMPLES_PER_SLICE - 1 :: SAMPLES_PER_SLICE]
    ]
    if not keys:
        return transform(rows, SlicedOrdering(keys, order_by, boundaries))
    is_skewed = is_in_groups(keys, skewed_groups)
    non_skewed = transform(
        rows.filter(~is_skewed).repartition(*keys), SlicedOrdering(keys, order_by)
    )
    if not skewed_groups:
        return non_skewed
    return non_skewed.unionByName(
        transform(
            materialize(rows.filter(is_skewed)),
            SlicedOrdering(keys, order_by, boundaries),
        )
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add each aggregate over the preceding rows in the group. See `apply_to_ordered_groups`."""
    return apply_to_ordered_groups(
        rows,
        keys,
        order_by,
        lambda subset, ordering: ordering.preceding(subset, **aggregates),
    )


def probe_tiebreaker(probes: DataFrame) -> Column:
    """Return a non-negative hash that sorts probes after events (-1) at the same position and lets ties be sliced."""
    return shiftrightunsigned(xxhash64(*probes.columns), 1)


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    position_col: str,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add to each row of `probes` the aggregates over all `events` at or before its integer `position_col`.

    This replaces an inequality join with a union and sort, so cost scales with the sum of the sizes, not the product.
    """
    tiebreaker = probe_tiebreaker(probes).alias("_turn")
    values = [agg.value.alias(name) for name, agg in aggregates.items()]
    combined = union_all(
        [
            probes.select("*", tiebreaker),
            events.select(position_col, lit(-1).alias("_turn"), *values),
        ]
    )
    aggregates = {
        name: replace(agg, value=col(name)) for name, agg in aggregates.items()
    }
    return (
        with_preceding_aggregates(
            materialize(combined), [], [position_col, "_turn"], **aggregates
        )
        .filter("_turn >= 0")
        .drop("_turn")
    )


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort `rows` by columns of any type and add consecutive row numbers starting at 1.

    The result is range-partitioned and sorted. Only one count per partition is collected to the driver.
    """
    # The ID stores the partition ID in its upper bits and the row's offset within the partition in the lower 33.
    sorted_rows = checkpoint_partitions(
        rows.orderBy(*map(quoted, order_by)).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    partition_id = shiftright(output_col, 33).cast("int")
    row_offset = col(output_col).bitwiseAND((1 << 33) - 1)
    partition_sizes = dict(sorted_rows.groupBy(partition_id).count().collect())
    partition_starts = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
    )
    return sorted_rows.withColumn(
        output_col, get(long_array(partition_starts), partition_id) + row_offset
    )
