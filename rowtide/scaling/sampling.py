"""Sample-based detection of groups that are too large for one task. Groups are identified by their key hash."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit

from rowtide.functions.columns import quoted

# Regardless of input size, the sample is capped at about SAMPLES_PER_SLICE * MAX_SLICES rows of a few integers.
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
MAX_SLICES = 32_768


def collect_bounded_sample(rows: DataFrame) -> list[Row]:
    """Collect a sample of about SAMPLES_PER_SLICE rows per target slice."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES) * SAMPLES_PER_SLICE
    )
    return rows.sample(sample_size / max(rows.count(), sample_size), seed=0).collect()


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> dict[int, list[tuple]]:
    """Map the key hash of each group larger than one slice to the `order_by` values of its sampled rows."""
    samples_by_hash = defaultdict(list)
    for key_hash, *sort_key in collect_bounded_sample(
        rows.select(group_hash(keys), *order_by)
    ):
        samples_by_hash[key_hash].append(tuple(sort_key))
    return {
        key_hash: samples
        for key_hash, samples in samples_by_hash.items()
        if len(samples) > SAMPLES_PER_SLICE
    }


def group_hash(keys: Sequence[str]) -> Column:
    """Hash a row's grouping key. Groups whose hashes collide are sliced the same way but never merged."""
    return expr(_hash_sql(keys))


def is_in_groups(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Check whether a row's `group_hash` is in `hashes`. Faster to build than `isin` for thousands of values."""
    literals = ", ".join(f"{value}L" for value in hashes)
    return expr(f"{_hash_sql(keys)} IN ({literals})") if literals else lit(False)


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})" if keys else "0L"
