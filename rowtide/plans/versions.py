"""Reports and read plans for current, retained and pending change log versions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    percentile_approx,
    sequence,
    size,
    struct,
    when,
)

from rowtide.functions.clock import epoch_hours, hour_start
from rowtide.functions.columns import count_below, long_array, union_all
from rowtide.model import (
    COMMITTED_AT,
    DEFAULT_MAX_CHANGES,
    FEED_VERSION,
    SEQ,
    VERSION,
    ChangeLog,
)
from rowtide.operators.feed import get_latest_versions
from rowtide.scaling.windows import greatest, with_preceding_aggregates
from rowtide.workspace import materialize

FEED_ROWS = "feed_rows"
START_VERSION = "start_version"
END_VERSION = "end_version"

# Split boundaries are off by at most 1 / _SPLIT_ACCURACY of the log's rows.
_SPLIT_ACCURACY = 2_000


def version_report(commits: DataFrame, logs: Mapping[str, ChangeLog]) -> DataFrame:
    """Return one row with the database's `current_version` and each log's latest version, named by its key in `logs`."""
    sources = {"_committed": commits, **{name: log.rows for name, log in logs.items()}}
    versions = union_all(
        rows.select(col(VERSION).alias(name)) for name, rows in sources.items()
    )
    versions = versions.agg(*[F.max(name).alias(name) for name in sources])
    return versions.select(array_max(array(*sources)).alias("current_version"), *logs)


def retention_report(log: ChangeLog, retention: int) -> DataFrame:
    """Return one row with the latest version, the minimum valid start version and the number of expired changes."""
    latest_version = log.newest_version()
    min_valid_version = log.oldest_valid_version(latest_version, retention)
    return log.rows.filter(col(VERSION) <= min_valid_version).agg(
        lit(latest_version).cast("bigint").alias("newest_version"),
        lit(min_valid_version).cast("bigint").alias("min_valid_version"),
        count_distinct(SEQ).alias("expired_changes"),
    )


def pending_versions(log: ChangeLog, start: int) -> DataFrame:
    """Return each version after `start` that is the latest for some key, with the number of such keys as FEED_ROWS."""
    return (
        get_latest_versions(log, start)
        .groupBy(FEED_VERSION)
        .agg(count("*").alias(FEED_ROWS))
    )


def next_versions(
    log: ChangeLog, start: int, max_changes: int = DEFAULT_MAX_CHANGES
) -> DataFrame:
    """Return the next batch's versions: those of the first `max_changes` feed rows, or all if `max_changes` <= 0.

    A batch includes every row of these versions, so it may exceed `max_changes`.
    """
    versions = get_latest_versions(log, start).select(FEED_VERSION)
    if max_changes > 0:
        versions = versions.orderBy(FEED_VERSION).limit(max_changes)
    return versions.distinct()


def plan_version_reads(log: ChangeLog, start: int, end: int) -> DataFrame:
    """Split a batch into single-version reads, each with its row count."""
    version = col(FEED_VERSION)
    batch_versions = pending_versions(log, start).filter(version <= end)
    return batch_versions.select(
        (version - 1).alias(START_VERSION), version.alias(END_VERSION), FEED_ROWS
    )


def plan_version_splits(log: ChangeLog, start: int, num_ranges: int) -> DataFrame:
    """Split the log after `start` into `num_ranges` contiguous version ranges with roughly equal `log_rows`.

    One pass estimates the boundaries and a second counts the rows exactly. Commits are never split, so a
    large one may leave the following ranges empty. Returns no rows if the log has no changes after `start`.
    """
    rows = log.after(start)
    quantiles = [i / num_ranges for i in range(1, num_ranges + 1)]
    approx_percentiles = percentile_approx(
        VERSION, quantiles, max(_SPLIT_ACCURACY, 10 * num_ranges)
    )
    boundaries = (rows.agg(approx_percentiles).first()[0] or [])[:-1]
    assigned_range = (
        count_below(long_array(boundaries), len(boundaries), col(VERSION)) + 1
    )
    non_empty_ranges = (
        rows.groupBy(assigned_range.alias("range_no"))
        .agg(F.max(VERSION).alias(END_VERSION), count("*").alias("log_rows"))
        .agg(collect_list(struct("range_no", END_VERSION, "log_rows")).alias("_filled"))
        .filter(size("_filled") > 0)
    )

    def get_last_non_empty_range(max_range_no: Column) -> Column:
        return array_max(
            F.filter("_filled", lambda split: split["range_no"] <= max_range_no)
        )

    range_no = col("range_no")
    previous = get_last_non_empty_range(range_no - 1)
    current = get_last_non_empty_range(range_no)
    return non_empty_ranges.withColumn(
        "range_no", explode(sequence(lit(1), lit(num_ranges)))
    ).select(
        range_no,
        coalesce(previous[END_VERSION], lit(start)).alias(START_VERSION),
        coalesce(current[END_VERSION], lit(start)).alias(END_VERSION),
        when(current["range_no"] == range_no, current["log_rows"])
        .otherwise(0)
        .alias("log_rows"),
    )


def hourly_start_versions(commits: DataFrame) -> DataFrame:
    """Return the replay start version for every clock hour from the first commit to the last."""
    hourly_stats = materialize(
        commits.groupBy(epoch_hours(col(COMMITTED_AT)).alias("_hour")).agg(
            F.max(VERSION).alias(VERSION), count("*").alias("commits")
        )
    )
    hour = col("_hour")
    hourly_stats = with_preceding_aggregates(
        hourly_stats,
        [],
        ["_hour"],
        _earlier_hour=greatest(hour),
        _start=greatest(col(VERSION)),
    )
    # Fill gaps: hours without commits share the start version of the next hour that has commits.
    covered_hours = sequence(coalesce(col("_earlier_hour") + 1, hour), hour)
    return hourly_stats.withColumn("_covered", explode(covered_hours)).select(
        hour_start(col("_covered")).alias("hour_start"),
        coalesce("_start", lit(0)).alias(START_VERSION),
        when(col("_covered") == hour, col("commits")).otherwise(0).alias("commits"),
    )
