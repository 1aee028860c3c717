"""Skew handling tests: helpers must match native windows and joins while distributing hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    last,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from rowtide.scaling.joins import spread_join, salted_log_join
from rowtide.scaling.windows import (
    aggregate_as_of,
    greatest,
    apply_to_ordered_groups,
    nearest_non_null,
    with_global_row_number,
    total,
    with_preceding_aggregates,
)
from tests.compare import to_multiset

ROW_COUNT = 6_000


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame with key 7 in half the rows, a null key in a sixth, and long runs of null values."""
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    return spark.range(-ROW_COUNT // 2, ROW_COUNT // 2).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 <> 0 THEN id % 101 END AS key",
        "CASE WHEN abs(id) > 1000 AND id % 5 <> 0 THEN pmod(hash(id), 1000) END AS value",
    )


def get_max_partition_share(df: DataFrame) -> float:
    partition_sizes = to_multiset(
        (row["task"],) for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("direction", ["preceding", "following"])
def test_running_aggregates_match_native_windows(skewed, keys, direction):
    value = col("value")
    aggregates = {
        "sum": total(value),
        "max": greatest(value),
        "near": nearest_non_null(value),
    }
    result_df = apply_to_ordered_groups(
        skewed,
        keys,
        ["id"],
        lambda df, ordering: getattr(ordering, direction)(df, **aggregates),
    )
    sort_order = asc("id") if direction == "preceding" else desc("id")
    window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = [
        agg.over(window)
        for agg in (F.sum(value), F.max(value), last(value, ignorenulls=True))
    ]
    assert to_multiset(result_df) == to_multiset(skewed.select("*", *expected_cols))


@pytest.mark.parametrize("keys", [["key"], []])
def test_skewed_group_is_split_across_partitions(skewed, keys):
    assert (
        get_max_partition_share(
            with_preceding_aggregates(skewed, keys, ["id"], sum=total(col("value")))
        )
        < 1 / 3
    )


def test_removes_duplicates_in_regular_and_skewed_groups(skewed):
    repeat_count = (
        when(col("id") == 5, ROW_COUNT).when(col("id") % 7 == 0, 3).otherwise(1)
    )
    duplicated_df = skewed.withColumn(
        "copy", explode(sequence(lit(1), repeat_count))
    ).drop("copy")
    assert to_multiset(
        apply_to_ordered_groups(
            duplicated_df, ["key"], ["id"], lambda df, ordering: ordering.distinct(df)
        )
    ) == to_multiset(skewed)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_native_join(spark, skewed, how):
    lookup_df = spark.range(50).selectExpr("int(id) AS key", "id * 2 AS found")
    assert to_multiset(
        spread_join(skewed, lookup_df, ["key"], ["id"], how)
    ) == to_multiset(skewed.join(lookup_df, "key", how))


def test_spread_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 2 AS found")
    assert get_max_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 2
    assert (
        get_max_partition_share(spread_join(skewed, lookup_df, ["key"], ["id"])) < 1 / 3
    )


def test_salted_log_join_deduplicates_changes_without_skew(spark, skewed):
    changes_df = skewed.withColumnRenamed("id", "change_seq")
    duplicates_df = changes_df.filter("change_seq = 5").withColumn(
        "copy", explode(sequence(lit(1), lit(ROW_COUNT)))
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 2 AS found")
    joined_df = salted_log_join(
        changes_df.union(duplicates_df.drop("copy")), lookup_df, ["key"]
    )
    assert to_multiset(joined_df) == to_multiset(
        changes_df.join(lookup_df, "key", "left")
    )
    assert get_max_partition_share(joined_df) < 1 / 3


def test_aggregate_as_of_matches_inequality_join(spark):
    probes = [
        (probe_id, 10 if probe_id % 2 else probe_id % 37 - 5) for probe_id in range(400)
    ]
    events = [
        (event_at, weight) for event_at in range(0, 30, 2) for weight in (1, event_at)
    ]
    result_df = aggregate_as_of(
        spark.createDataFrame(probes, "probe long, at long"),
        spark.createDataFrame(events, "at long, weight long"),
        "at",
        weight=total(col("weight")),
    )
    expected = [
        (
            probe_id,
            as_of,
            sum(weight for event_at, weight in events if event_at <= as_of) or None,
        )
        for probe_id, as_of in probes
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_global_row_numbers_are_contiguous_across_partitions(skewed):
    expected_row_number = row_number().over(Window.orderBy("key", "id"))
    result_df = with_global_row_number(skewed, ["key", "id"], "place")
    assert to_multiset(result_df) == to_multiset(
        skewed.select("*", expected_row_number)
    )
    assert get_max_partition_share(result_df) < 1 / 3
