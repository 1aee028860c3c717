"""Small helpers for naming, typing and comparing columns."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    call_function,
    col,
    from_json,
    get,
    lit,
    sha2,
    unhex,
    when,
)
from pyspark.sql.types import StructField

_DIGEST_BYTES = 32


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions, lit(True))


def null_columns(fields: Iterable[StructField]) -> list[Column]:
    """Return one null column per field, with the field's name and type."""
    return [lit(None).cast(field.dataType).alias(field.name) for field in fields]


def empty_dataframe(spark: SparkSession, fields: Iterable[StructField]) -> DataFrame:
    """Create an empty DataFrame with the given fields, all nullable."""
    return spark.range(0, numPartitions=1).select(*null_columns(fields)).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unpack_struct(
    struct_col: Column, names: Iterable[str], prefix: str = ""
) -> list[Column]:
    """Extract the named struct fields as columns. All are null if the struct is null."""
    return [struct_col[name].alias(prefix + name) for name in names]


def rows_differ(left: Column, right: Column, names: Sequence[str]) -> Column:
    """Check whether two structs differ in any of the named fields, using null-safe equality."""
    return ~all_of(left[name].eqNullSafe(right[name]) for name in names)


def differing_fields(left: Column, right: Column, names: Sequence[str]) -> Column:
    """Return the names of the fields that differ between two structs, in the order given."""
    diff_names = [when(~left[name].eqNullSafe(right[name]), name) for name in names]
    return array_compact(array(*diff_names)).cast("array<string>")


def digest_if_long(name: str) -> Column:
    """Return an equality key for a string column: its SHA-256 digest, or its raw bytes if shorter than a digest."""
    value = col(quoted(name)).cast("binary")
    return when(F.length(value) < _DIGEST_BYTES, value).otherwise(
        unhex(sha2(value, 8 * _DIGEST_BYTES))
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full bigint range."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def long_array(values: Sequence, nested: bool = False) -> Column:
    """Build a literal array of bigints, or of bigint arrays if `nested`. Unlike `lit`, it is fast for large arrays."""
    return from_json(
        lit(json.dumps(values)), "array<array<bigint>>" if nested else "array<bigint>"
    )


def count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements less than `value` in an ascending array of the given length, using binary search."""
    strides = lit([1 << bit for bit in reversed(range(max(length, 1).bit_length()))])

    def advance(offset: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, offset + stride - 1) < value, offset + stride
        ).otherwise(offset)

    return aggregate(strides, lit(0), advance)
