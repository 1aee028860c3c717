"""Change volume, key activity and latency metrics for sizing batches and clusters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    dense_rank,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    percentile_approx,
    row_number,
    sequence,
    when,
    xxhash64,
)

from rowtide.functions.clock import micros_between
from rowtide.functions.columns import union_all
from rowtide.model import (
    COMMITTED_AT,
    DEFAULT_MAX_CHANGES,
    DELETE,
    LANDED_AT,
    OP,
    SEQ,
    VERSION,
    WRITER,
    ChangeLog,
)
from rowtide.scaling.joins import spread_join
from rowtide.scaling.sampling import find_skewed_groups
from rowtide.scaling.sizing import repartition_fully
from rowtide.workspace import materialize

LANDED_DAY = "landed_day"

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_LOG_REGISTERS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def commit_profiles(logs: Iterable[ChangeLog], commits: DataFrame) -> DataFrame:
    """Return one row per version across all logs, with `changes` and `deletes` counts and any commit metadata.

    Non-skewed commits are counted and joined in a single shuffle by version. Only commits too large for one task
    have their changes distributed across tasks, with a second shuffle to combine the partial counts.
    """
    changes = union_all(
        log.rows.select(
            lit(log_index).alias("_log"),
            VERSION,
            SEQ,
            (col(OP) == DELETE).alias("_deletes"),
        )
        for log_index, log in enumerate(logs)
    )
    commit_metadata = commits.select(VERSION, COMMITTED_AT, WRITER)
    is_skewed = _in_heavy_commit(changes)
    non_skewed = _counted_by_rank(changes.filter(~is_skewed)).join(
        commit_metadata, VERSION, "left"
    )
    skewed = (
        changes.filter(is_skewed)
        .distinct()
        .groupBy(VERSION)
        .agg(F.count("*").alias("changes"), count_if("_deletes").alias("deletes"))
        .join(commit_metadata.filter(is_skewed), VERSION, "left")
    )
    return non_skewed.unionByName(skewed)


def commit_size_summary(
    logs: Iterable[ChangeLog], commits: DataFrame, cap: int = DEFAULT_MAX_CHANGES
) -> DataFrame:
    """Return exact commit size percentiles per writer, and the number of commits exceeding the batch size `cap`.

    Percentiles are computed from a histogram. A writer with n changes has at most sqrt(2n) distinct commit
    sizes, which bounds the window partition size.
    """
    histogram = (
        commit_profiles(logs, commits)
        .groupBy(WRITER, col("changes").alias("_size"))
        .count()
    )
    window = Window.partitionBy(WRITER).orderBy("_size")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "_up_to": F.sum("count").over(window),
            "_all": F.sum("count").over(full_window),
        }
    )
    size, count = col("_size"), col("count")

    def percentile(percent: int) -> Column:
        return F.min(when(col("_up_to") * 100 >= col("_all") * percent, size))

    return ranked.groupBy(WRITER).agg(
        F.sum(count).alias("commits"),
        F.sum(size * count).alias("changes"),
        percentile(50).alias("median_size"),
        percentile(99).alias("p99_size"),
        F.max(size).alias("max_size"),
        F.sum(when(size > cap, count).otherwise(0)).alias("over_cap"),
    )


def top_keys_by_day(log: ChangeLog, top_n: int) -> DataFrame:
    """Return each day's `top_n` keys by change count, with their share of its changes. Ties go to the smaller key.

    Spark applies the rank filter within each task before the shuffle, so no task sorts a whole day.
    """
    key_counts = materialize(
        log.rows.groupBy(_landed_day(), *log.keys, VERSION)
        .agg(count_distinct(SEQ).alias("changes"))
        .groupBy(LANDED_DAY, *log.keys)
        .agg(F.sum("changes").alias("changes"), F.count("*").alias("version_count"))
    )
    rank = row_number().over(
        Window.partitionBy(LANDED_DAY).orderBy(desc("changes"), *log.keys)
    )
    daily_totals = key_counts.groupBy(LANDED_DAY).agg(
        F.sum("changes").alias("_day_changes")
    )
    return (
        key_counts.withColumn("day_rank", rank)
        .filter(col("day_rank") <= top_n)
        .join(daily_totals, LANDED_DAY)
        .withColumn("day_share", col("changes") / col("_day_changes"))
        .select(
            LANDED_DAY, "day_rank", *log.keys, "changes", "version_count", "day_share"
        )
    )


def changed_key_estimates(log: ChangeLog) -> DataFrame:
    """Estimate the number of distinct keys changed each day and over the trailing 7-day window.

    The log is scanned once to build daily HyperLogLog sketches, which are merged for the weekly estimates.
    """
    daily_sketches = log.rows.groupBy(_landed_day()).agg(
        F.count("*").alias("log_rows"),
        hll_sketch_agg(xxhash64(*log.keys), _SKETCH_LOG_REGISTERS).alias("_sketch"),
    )
    is_same_day = col("_later") == 0
    return (
        daily_sketches.withColumn("_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add(LANDED_DAY, "_later").alias(LANDED_DAY))
        .agg(
            F.max(when(is_same_day, col("log_rows"))).alias("log_rows"),
            F.max(when(is_same_day, hll_sketch_estimate("_sketch"))).alias("day_keys"),
            hll_sketch_estimate(hll_union_agg("_sketch")).alias("week_keys"),
        )
        .filter(col("log_rows").isNotNull())
    )


def landing_lag(log: ChangeLog, commits: DataFrame) -> DataFrame:
    """Return approximate percentiles and the exact maximum of commit-to-landing latency per commit day."""
    percents = (50, 95, 99)
    changes = log.rows.select(SEQ, VERSION, LANDED_AT).distinct()
    joined = spread_join(
        changes,
        commits.select(VERSION, COMMITTED_AT),
        [VERSION],
        spread_by=[SEQ],
        how="inner",
        like=log.rows,
    )
    lag = micros_between(col(COMMITTED_AT), col(LANDED_AT))
    return (
        joined.select(
            col(COMMITTED_AT).cast("date").alias("commit_day"), lag.alias("_lag")
        )
        .groupBy("commit_day")
        .agg(
            F.count("*").alias("changes"),
            percentile_approx(
                "_lag", [p / 100 for p in percents], _PERCENTILE_ACCURACY
            ).alias("_estimates"),
            F.max("_lag").alias("max_micros"),
        )
        .select(
            "commit_day",
            "changes",
            *[
                col("_estimates")[index].alias(f"p{percent}_micros")
                for index, percent in enumerate(percents)
            ],
            "max_micros",
        )
    )


def _in_heavy_commit(changes: DataFrame) -> Column:
    """Build a never-null predicate for skewed commits. Versions are listed as literals to allow row group skipping."""
    versions = {
        version
        for samples in find_skewed_groups(changes, [VERSION], [VERSION]).values()
        for (version,) in samples
    }
    is_skewed = col(VERSION).isNotNull() & col(VERSION).isin(versions - {None})
    return is_skewed | col(VERSION).isNull() if None in versions else is_skewed


def _counted_by_rank(changes: DataFrame) -> DataFrame:
    """Count the distinct changes and deletes per commit using `dense_rank`.

    Duplicates share a rank, so a commit's highest rank is its size. Deletes sort first and are counted the same way.
    """
    commit_window = Window.partitionBy(VERSION).orderBy(desc("_deletes"), "_log", SEQ)
    max_delete_rank = F.max(when(col("_deletes"), col("changes"))).over(commit_window)
    rank_columns = {
        "changes": dense_rank().over(commit_window).cast("bigint"),
        "_is_last": lead("_log").over(commit_window).isNull(),
    }
    return (
        repartition_fully(changes, VERSION)
        .withColumns(rank_columns)
        .withColumn("deletes", coalesce(max_delete_rank, lit(0)))
        .filter("_is_last")
        .select(VERSION, "changes", "deletes")
    )


def _landed_day() -> Column:
    return col(LANDED_AT).cast("date").alias(LANDED_DAY)
