"""Historical end-of-day totals for a table, reconstructed from its change log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    explode,
    get,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from rowtide.functions.changes import IS_DELETE, IS_INSERT, first_change, last_row
from rowtide.functions.columns import count_below, long_array, union_all, unpack_struct
from rowtide.model import COMMITTED_AT, VERSION, ChangeLog
from rowtide.operators.feed import value_columns


def closing_totals(
    log: ChangeLog,
    table: DataFrame,
    commits: DataFrame,
    group_cols: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Sum `sum_exprs` over the end-of-day rows, by the key columns `group_cols`, for each day with a commit.

    `known_rows` counts the rows included in the sums: those logged by that day and those that never changed.
    `unknown_rows` counts rows that existed but have only later changes logged. Sums ignore nulls and default to 0.

    To avoid repeating each row for every day it is valid, rows with the same validity range are pre-aggregated
    and only the partial sums are exploded by day. One version per day is collected to the driver.
    """
    day = unix_date(col(COMMITTED_AT).cast("date"))
    days = sorted(commits.groupBy(day).agg(F.max(VERSION)).collect())
    closing_versions = long_array(
        list(accumulate((version for _, version in days), max))
    )

    value_cols = value_columns(table, log.keys)
    first_day = count_below(closing_versions, len(days), col(VERSION))
    daily_changes = log.history().groupBy(*log.keys, first_day.alias("_from"))
    key_window = Window.partitionBy(*log.keys).orderBy("_from")
    states = daily_changes.agg(
        last_row(*value_cols).alias("_last"), first_change().alias("_first")
    ).withColumns(
        {
            "_to": lead("_from", default=len(days)).over(key_window),
            "_opens": row_number().over(key_window) == 1,
        }
    )
    last = col("_last")
    range_start = lit(0).alias("_from")
    logged = states.select(
        *group_cols,
        "_from",
        "_to",
        (~last[IS_DELETE]).alias("_known"),
        *unpack_struct(last, value_cols),
    )
    before_first_change = states.filter("_opens").select(
        *group_cols,
        col("_from").alias("_to"),
        range_start,
        (~col("_first")[IS_INSERT]).alias("_unknown"),
    )
    unchanged = table.join(
        log.rows.select(*log.keys).distinct(), log.keys, "left_anti"
    ).select(
        *group_cols,
        range_start,
        lit(len(days)).alias("_to"),
        lit(True).alias("_known"),
        *value_cols,
    )

    aggregates = {
        "known_rows": count_if("_known"),
        "unknown_rows": count_if("_unknown"),
    }
    aggregates |= {
        name: F.sum(when(col("_known"), expr)) for name, expr in sum_exprs.items()
    }
    return (
        union_all([logged, before_first_change, unchanged])
        .filter("_from < _to")
        .groupBy(*group_cols, "_from", "_to")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .withColumn("_day", explode(sequence("_from", col("_to") - 1)))
        .groupBy("_day", *group_cols)
        .agg(*[coalesce(F.sum(name), lit(0)).alias(name) for name in aggregates])
        .select(
            date_from_unix_date(
                get(long_array([day for day, _ in days]), "_day").cast("int")
            ).alias("closing_day"),
            *group_cols,
            get(closing_versions, "_day").alias("closing_version"),
            *aggregates,
        )
    )
