"""Jobs for version reporting, batch planning and consumer offset tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.jobs.ledger import (
    ACCOUNTS,
    RETENTION_VERSIONS,
    STOCK,
    SYNC_VERSION,
    union_log_reports,
    read_table,
)
from rowtide.model import NO_CAP
from rowtide.plans import batches, consumers, versions


def current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the database's current version and the latest ingested version of each log."""
    logs = {
        "accounts_version": ACCOUNTS.log(spark, data_dir),
        "stock_version": STOCK.log(spark, data_dir),
    }
    return versions.version_report(read_table(spark, data_dir, "commit_log"), logs)


def min_valid_version(
    spark: SparkSession, data_dir: str, retention: int = RETENTION_VERSIONS
) -> DataFrame:
    """Return the oldest version from which a consumer can still sync each tracked table."""
    return union_log_reports(
        spark, data_dir, lambda log: versions.retention_report(log, retention)
    )


def next_versions_all(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """List all versions with pending rows in the stock feed."""
    return versions.next_versions(STOCK.log(spark, data_dir), start, NO_CAP)


def next_versions_top_n(
    spark: SparkSession,
    data_dir: str,
    start: int = SYNC_VERSION,
    max_changes: int = 100,
) -> DataFrame:
    """List the versions in the next size-limited batch of the stock feed."""
    return versions.next_versions(STOCK.log(spark, data_dir), start, max_changes)


def planned_versions(
    spark: SparkSession, data_dir: str, start: int = SYNC_VERSION, end: int = 90_000_000
) -> DataFrame:
    """List the per-version reads in one batch of the account feed, with their sizes."""
    return versions.plan_version_reads(ACCOUNTS.log(spark, data_dir), start, end)


def version_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each clock hour to the start version needed to replay a feed from that time."""
    return versions.hourly_start_versions(read_table(spark, data_dir, "commit_log"))


def approx_version_splits(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Split the account log into version ranges of roughly equal size for parallel backfills."""
    return versions.plan_version_splits(ACCOUNTS.log(spark, data_dir), 0, ranges)


def change_batches(
    spark: SparkSession, data_dir: str, start: int = 0, max_changes: int = 100
) -> DataFrame:
    """Assign every pending version of the stock feed to a batch of about `max_changes` rows."""
    return batches.even_batches(
        versions.pending_versions(STOCK.log(spark, data_dir), start), max_changes
    )


def batch_schedule(
    spark: SparkSession, data_dir: str, start: int = 0, max_changes: int = 100
) -> DataFrame:
    """Compute the exact offsets of the size-limited batches that a consumer needs to catch up on the account feed."""
    return batches.batch_chain(ACCOUNTS.log(spark, data_dir), start, max_changes)


def batch_end_version(
    spark: SparkSession, data_dir: str, max_changes: int = 100
) -> DataFrame:
    """Return the end version and row count of each checkpointed stream's next size-limited batch."""
    start_col = col(consumers.RESUME_VERSION).alias(versions.START_VERSION)
    start_offsets_df = resume_offsets(spark, data_dir).select(
        consumers.STREAM, start_col
    )
    return batches.next_batches(
        start_offsets_df, ACCOUNTS.log(spark, data_dir), max_changes
    )


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's resume version and any uncommitted batch that it must replay."""
    return consumers.get_resume_points(read_table(spark, data_dir, "stream_offsets"))


def consumer_backlog(
    spark: SparkSession, data_dir: str, retention: int = RETENTION_VERSIONS
) -> DataFrame:
    """Report each stream's backlog and whether its offset is outside the retention window."""
    log = ACCOUNTS.log(spark, data_dir).with_retention(retention)
    return consumers.compute_backlogs(
        read_table(spark, data_dir, "stream_offsets"), log
    )


def retention_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each daily retention cutoff, count the account changes and stream offsets that would expire."""
    offsets_df, commits_df = (
        read_table(spark, data_dir, name) for name in ("stream_offsets", "commit_log")
    )
    return consumers.compute_expiry_impact(
        offsets_df, ACCOUNTS.log(spark, data_dir), commits_df
    )


def offset_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkpoints whose offset moved backwards and count the changes that may be redelivered as a result."""
    return consumers.find_offset_regressions(
        read_table(spark, data_dir, "stream_offsets"), ACCOUNTS.log(spark, data_dir)
    )


def lost_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that were committed without delivering their rows and must be replayed."""
    return consumers.find_skipped_batches(
        read_table(spark, data_dir, "stream_offsets"), ACCOUNTS.log(spark, data_dir)
    )
