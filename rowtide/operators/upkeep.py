"""Change log maintenance: compaction by key and expiry by age. Both write to a new directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct, when

from rowtide.model import COMMITTED_AT, FOLDED_CHANGES, SEQ, VERSION, ChangeLog
from rowtide.sinks.stored_log import StoredLog


def compact_log(log: ChangeLog, cutoff_version: int, path: str) -> StoredLog:
    """Write a deduplicated log of each key's latest change up to `cutoff_version` and all later changes.

    Net changes since the cutoff or any later version are preserved, and the new log rejects reads from earlier
    versions. FOLDED_CHANGES counts the original changes each row represents, including across repeated compactions.
    """
    changes = (
        log.rows
        if FOLDED_CHANGES in log.rows.columns
        else log.rows.withColumn(FOLDED_CHANGES, lit(1).cast("bigint"))
    )
    old_changes = changes.filter(col(VERSION) <= cutoff_version)
    non_key_cols = [
        name for name in changes.columns if name not in [*log.keys, FOLDED_CHANGES]
    ]
    # Count separately so that deduplication shuffles only the key and two numbers per change, not the whole row.
    counts = (
        old_changes.select(*log.keys, SEQ, FOLDED_CHANGES)
        .distinct()
        .groupBy(*log.keys)
        .agg(F.sum(FOLDED_CHANGES).alias(FOLDED_CHANGES))
    )
    latest_per_key = old_changes.groupBy(*log.keys).agg(
        max_by(struct(*non_key_cols), struct(VERSION, SEQ)).alias("_last")
    )
    compacted = latest_per_key.join(counts, log.keys).select(
        *log.keys, "_last.*", FOLDED_CHANGES
    )
    recent_changes = changes.filter(col(VERSION) > cutoff_version).distinct()
    return StoredLog.write(
        recent_changes.unionByName(compacted),
        path,
        max(cutoff_version, log.min_valid_version or 0),
    )


def expiry_version(commits: DataFrame, retention: timedelta) -> int:
    """Return the highest version committed at least `retention` before the latest commit, or 0 if there is none."""
    cutoff = commits.select(F.max(COMMITTED_AT) - lit(retention)).scalar()
    return (
        commits.filter(col(COMMITTED_AT) <= cutoff).agg(F.max(VERSION)).first()[0] or 0
    )


def expire_log(log: ChangeLog, min_valid_version: int, path: str) -> StoredLog:
    """Write the changes after `min_valid_version` to a new log that rejects reads from earlier versions."""
    retained = log.rows.filter(col(VERSION) > min_valid_version)
    return StoredLog.write(
        retained,
        path,
        max(min_valid_version, log.min_valid_version or 0),
        regroup=False,
    )


def expiry_summary(log: ChangeLog, min_valid_version: int) -> DataFrame:
    """Summarize in one row how many changes `expire_log` would remove and retain, and the oldest retained version."""
    is_retained = col(VERSION) > min_valid_version
    return (
        log.rows.select(SEQ, VERSION)
        .distinct()
        .agg(
            lit(min_valid_version).cast("bigint").alias("min_valid_version"),
            count_if(~is_retained).alias("removed_changes"),
            count_if(is_retained).alias("kept_changes"),
            F.min(when(is_retained, col(VERSION))).alias("oldest_kept_version"),
        )
    )
