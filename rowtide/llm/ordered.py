"""Overlapping range partitions for accessing adjacent rows in sort order, with one shuffle and no global window."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, get, lit, posexplode, when
from pyspark.sql.types import ArrayType

from rowtide.functions.columns import count_below
from rowtide.scaling.sampling import SAMPLES_PER_SLICE, collect_bounded_sample


def overlapping_slices(df: DataFrame, key: str, circular: bool = False) -> DataFrame:
    """Split `df` into ranges of `key`, a non-null integer or string column, and add `slice` and `side` columns.

    Every row appears once in its own slice, with side 0. The boundary rows of a slice are replicated to the
    adjacent slice, with side -1 if they precede it and 1 if they follow it. Sorting a slice by side and key thus
    puts each of its own rows between both neighbours. If `circular`, the first rows also follow the last slice.

    Range boundaries are computed from a bounded sample, and scanning `key` alone should be cheap.
    """

    def array_literal(values: Sequence) -> Column:
        return from_json(lit(json.dumps(values)), ArrayType(df.schema[key].dataType))

    keys = df.select(key)
    sample = sorted(value for (value,) in collect_bounded_sample(keys))
    boundaries = sorted(set(sample[SAMPLES_PER_SLICE - 1 :: SAMPLES_PER_SLICE]))
    slice_expr = count_below(array_literal(boundaries), len(boundaries), col(key))
    key_ranges = sorted(
        keys.groupBy(slice_expr)
        .agg(F.min(key).alias("least"), F.max(key).alias("greatest"))
        .collect()
    )

    slice_id = col("slice")
    is_first = col(key) == get(
        array_literal([key_range.least for key_range in key_ranges]), slice_id
    )
    is_last = col(key) == get(
        array_literal([key_range.greatest for key_range in key_ranges]), slice_id
    )
    prev_slice_id = when(slice_id > 0, slice_id - 1).otherwise(
        len(key_ranges) - 1 if circular else None
    )
    target_slices = array(
        when(is_last & (slice_id < len(key_ranges) - 1), slice_id + 1),
        slice_id,
        when(is_first, prev_slice_id),
    )
    return (
        df.withColumn("slice", slice_expr)
        .select(*df.columns, posexplode(target_slices).alias("side", "slice"))
        .filter(slice_id.isNotNull())
        .withColumn("side", col("side") - 1)
    )
