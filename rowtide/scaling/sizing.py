"""Size-based query optimizations that Spark doesn't apply automatically."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col
from pyspark.sql.types import DateType, IntegralType

from rowtide.functions.columns import all_of, quoted
from rowtide.scaling.bloom import BloomLayout

# Below this size, shuffling a table costs about as much as checking whether the shuffle can be avoided.
LARGE_TABLE_BYTES = 512 << 20
# Maximum size of a broadcast Bloom filter. Fits about 75 million keys of any width.
MAX_FILTER_BYTES = 128 << 20
# A filter larger than this fraction of its table isn't selective enough to justify its cost.
MAX_FILTER_SHARE = 0.005
# Typical size of a Parquet row group, which can't be split across tasks.
ROW_GROUP_BYTES = 128 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` without running a job. Very large if the size is unknown."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


class KeyPrefilter:
    """Splits tables into rows that may match `keys` and rows that definitely don't.

    When the keys are too large to broadcast, a join shuffles the whole table even if few rows match. A Bloom
    filter on the keys separates out non-matching rows during the scan. The filter is sized once for all
    tables, and tables in the same query reuse its broadcast.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys

    def sift(
        self, table: DataFrame, max_bytes: float = MAX_FILTER_BYTES
    ) -> tuple[DataFrame, DataFrame]:
        """Return (candidate, unmatched) rows. A filter over `max_bytes` is skipped, making all rows candidates."""
        if (
            self._keys.isStreaming
            or not _are_hash_compatible(table, self._keys)
            or self._layout.size > max_bytes
        ):
            return table, table.limit(0)
        probed = self._layout.probe(
            table,
            self._keys.columns,
            broadcast(self._layout.build(self._keys)),
            "_passes",
        )
        return probed.filter("_passes").drop("_passes"), probed.filter(
            "NOT _passes"
        ).drop("_passes")

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Apply `sift` if the table is large enough to benefit. Otherwise all rows are candidates."""
        table_bytes = estimate_size_bytes(table)
        if table_bytes < LARGE_TABLE_BYTES:
            return table, table.limit(0)
        return self.sift(table, min(MAX_FILTER_BYTES, MAX_FILTER_SHARE * table_bytes))

    def narrow(self, table: DataFrame) -> DataFrame:
        """Return the candidate rows for a lookup: a superset of the rows in `table` that match a key."""
        return self.split(table)[0]

    @cached_property
    def _layout(self) -> BloomLayout:
        return BloomLayout.fitting(self._keys)


def sift(table: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply `KeyPrefilter.sift` to a single table."""
    return KeyPrefilter(keys).sift(table)


def split_by_keys(table: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply `KeyPrefilter.split` to a single table."""
    return KeyPrefilter(keys).split(table)


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `KeyPrefilter.narrow` to a single table."""
    return KeyPrefilter(keys).narrow(table)


def prune_by_key_bounds(table: DataFrame, keys: DataFrame) -> DataFrame:
    """If `table` is large, drop rows outside the min/max bounds of any integer or date column in `keys`.

    Unlike a join, this predicate is pushed down to the scan, which skips row groups for other versions or dates.
    """
    range_cols = [
        col(quoted(field.name))
        for field in keys.schema
        if isinstance(field.dataType, (IntegralType, DateType))
    ]
    if not range_cols or estimate_size_bytes(table) < LARGE_TABLE_BYTES:
        return table
    bounds = keys.agg(*[array(F.min(key), F.max(key)) for key in range_cols]).first()
    return table.filter(
        all_of(
            key.isNull() | key.between(*min_max)
            for key, min_max in zip(range_cols, bounds, strict=True)
        )
    )


def repartition_if_small(rows: DataFrame, by: str) -> DataFrame:
    """Repartition an input that may have too few row groups to use all cores. Call before expensive per-row work."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(by)
        if estimate_size_bytes(rows) < num_cores * ROW_GROUP_BYTES
        else rows
    )


def repartition_fully(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition `rows` into the session's full number of shuffle partitions.

    Otherwise, Spark coalesces partitions by compressed size, which leaves one task sorting too many narrow rows.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def _are_hash_compatible(table: DataFrame, keys: DataFrame) -> bool:
    """Check that equal keys have equal hashes, which doesn't hold if equality relies on a cast or collation."""
    return set(keys.dtypes) <= set(table.dtypes) and not any(
        "collate" in dtype for _, dtype in keys.dtypes
    )
