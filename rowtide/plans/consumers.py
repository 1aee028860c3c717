"""Track feed consumer offsets using the checkpoint entries saved by their streams.

Each entry has a `stream_id`, a `batch_no`, the batch's end version as a plain integer in `offset_json`, a
`finished_at` that is null until the batch completes, and the `rows_read` reported by the stream. Offsets
that are not plain integers are treated as corrupt and are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    inline,
    lit,
    max_by,
    struct,
    try_add,
    unix_date,
    when,
)

from rowtide.functions.columns import union_all
from rowtide.functions.parsing import parse_integer
from rowtide.model import (
    ALL_HISTORY,
    BATCH_NO,
    COMMITTED_AT,
    FEED_VERSION,
    SEQ,
    VERSION,
    ChangeLog,
)
from rowtide.plans.versions import (
    END_VERSION,
    FEED_ROWS,
    START_VERSION,
    pending_versions,
)
from rowtide.scaling.windows import (
    aggregate_as_of,
    greatest,
    nearest_non_null,
    total,
    with_preceding_aggregates,
)
from rowtide.workspace import materialize

STREAM = "stream_id"
RESUME_VERSION = "resume_version"

_LAST_POSSIBLE_VERSION = 2**63 - 1


def get_resume_points(entries: DataFrame) -> DataFrame:
    """Return each stream's last completed batch, its resume version, and the end version of any batch to replay."""
    offset = col(END_VERSION)
    is_finished = col("finished_at").isNotNull()
    completed_batch_no = when(offset.isNotNull() & is_finished, col(BATCH_NO))
    return (
        entries.withColumn(END_VERSION, _parse_offset())
        .groupBy(STREAM)
        .agg(
            F.max(completed_batch_no).alias("last_batch_no"),
            coalesce(max_by(offset, completed_batch_no), lit(0)).alias(RESUME_VERSION),
            max_by(when(~is_finished, offset), BATCH_NO).alias("replay_to_version"),
            count_if(offset.isNull()).alias("bad_offsets"),
        )
    )


def compute_backlogs(entries: DataFrame, log: ChangeLog) -> DataFrame:
    """Count each stream's unread changes and feed rows, and flag streams whose resume version has expired."""
    streams = get_resume_points(entries).select(STREAM, RESUME_VERSION)
    counts = union_all(
        [
            _changes_per_version(log, "pending_changes"),
            _feed_rows_per_version(log, "pending_rows"),
        ]
    )
    backlogs = _sum_counts_in_ranges(
        streams, col(RESUME_VERSION), lit(_LAST_POSSIBLE_VERSION), counts
    )
    return backlogs.withColumn(
        "is_expired", col(RESUME_VERSION) < (log.min_valid_version or 0)
    )


def find_offset_regressions(entries: DataFrame, log: ChangeLog) -> DataFrame:
    """Return entries with an offset below their stream's previous maximum, and count the changes that may be replayed."""
    offsets = _filter_valid_entries(entries).select(STREAM, BATCH_NO, END_VERSION)
    regressions = with_preceding_aggregates(
        offsets, [STREAM], [BATCH_NO], high_version=greatest(col(END_VERSION))
    )
    regressions = regressions.filter(col(END_VERSION) < col("high_version"))
    counts = _changes_per_version(log, "repeated_changes")
    return _sum_counts_in_ranges(
        regressions, col(END_VERSION), col("high_version"), counts
    )


def find_skipped_batches(entries: DataFrame, log: ChangeLog) -> DataFrame:
    """Return completed batches that read no rows although their range has feed rows not superseded by later changes."""
    was_empty = col("finished_at").isNotNull() & (col("rows_read") == 0)
    offsets = _filter_valid_entries(entries).select(
        STREAM, BATCH_NO, END_VERSION, was_empty.alias("_empty")
    )
    empty_batches = (
        with_preceding_aggregates(
            offsets,
            [STREAM],
            [BATCH_NO],
            **{START_VERSION: nearest_non_null(col(END_VERSION))},
        )
        .fillna({START_VERSION: 0})
        .filter(col("_empty") & (col(START_VERSION) < col(END_VERSION)))
        .select(STREAM, BATCH_NO, START_VERSION, END_VERSION)
    )
    counts = _feed_rows_per_version(log, "lost_rows")
    return _sum_counts_in_ranges(
        empty_batches, col(START_VERSION), col(END_VERSION), counts
    ).filter("lost_rows > 0")


def compute_expiry_impact(
    entries: DataFrame, log: ChangeLog, commits: DataFrame
) -> DataFrame:
    """For each day with commits, compute the impact of expiring the log through the end of that day.

    `min_valid_version` is the highest version committed by then. `removed_changes` counts changes at or below it.
    `expired_streams` counts streams that would resume below it and therefore need a new full snapshot.
    """
    daily_versions = materialize(
        commits.groupBy(unix_date(col(COMMITTED_AT).cast("date")).alias("_day")).agg(
            F.max(VERSION).alias(VERSION)
        )
    )
    cutoffs = with_preceding_aggregates(
        daily_versions, [], ["_day"], _earlier=greatest(col(VERSION))
    ).select(
        date_from_unix_date("_day").alias("expire_through"),
        F.greatest(VERSION, "_earlier").alias(VERSION),
    )
    next_version = try_add(RESUME_VERSION, lit(1)).alias(VERSION)
    stream_counts = (
        get_resume_points(entries)
        .groupBy(next_version)
        .agg(count("*").alias("expired_streams"))
        .dropna()
    )
    count_cols = ["removed_changes", "expired_streams"]
    counts = union_all([_changes_per_version(log, "removed_changes"), stream_counts])
    impact = aggregate_as_of(
        cutoffs, counts, VERSION, **{name: total(col(name)) for name in count_cols}
    )
    return impact.fillna(0, count_cols).withColumnRenamed(VERSION, "min_valid_version")


def _parse_offset() -> Column:
    return parse_integer(col("offset_json"))


def _filter_valid_entries(entries: DataFrame) -> DataFrame:
    return entries.withColumn(END_VERSION, _parse_offset()).filter(
        col(END_VERSION).isNotNull()
    )


def _changes_per_version(log: ChangeLog, count_col: str) -> DataFrame:
    return log.rows.groupBy(VERSION).agg(count_distinct(SEQ).alias(count_col))


def _feed_rows_per_version(log: ChangeLog, count_col: str) -> DataFrame:
    return pending_versions(log, ALL_HISTORY).withColumnsRenamed(
        {FEED_VERSION: VERSION, FEED_ROWS: count_col}
    )


def _sum_counts_in_ranges(
    ranges: DataFrame, start: Column, end: Column, counts: DataFrame
) -> DataFrame:
    """For each distinct row of `ranges`, add the sums of the per-version `counts` over (`start`, `end`].

    Each sum is the running total at `end` minus the running total at `start`.
    """
    count_cols = [name for name in counts.columns if name != VERSION]
    bounds = [
        struct(version.alias(VERSION), lit(sign).alias("_sign"))
        for version, sign in [(start, -1), (end, 1)]
    ]
    endpoints = ranges.select("*", inline(array(*bounds)))
    totals = aggregate_as_of(
        endpoints, counts, VERSION, **{name: total(col(name)) for name in count_cols}
    ).fillna(0, count_cols)
    return totals.groupBy(*ranges.columns).agg(
        *[F.sum(col(name) * col("_sign")).alias(name) for name in count_cols]
    )
