"""Jobs for change log quality checks, traffic metrics and change impact analysis."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.jobs.ledger import (
    ACCOUNTS,
    STOCK,
    TRACKED_TABLES,
    union_log_reports,
    read_table,
)
from rowtide.model import DEFAULT_MAX_CHANGES
from rowtide.operators import activity, anomalies, dependencies, learning, quality


def log_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account changes with an invalid state transition or no commit record, which suggest data loss."""
    return quality.find_integrity_violations(
        ACCOUNTS.log(spark, data_dir), read_table(spark, data_dir, "commit_log")
    )


def payload_race_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose current row is ahead of the log, making the feed payload newer than its version."""
    return quality.find_payload_races(
        ACCOUNTS.log(spark, data_dir), ACCOUNTS.table(spark, data_dir)
    )


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account changes that arrived after a higher version, which a consumer with a version offset would skip."""
    return quality.find_late_arrivals(ACCOUNTS.log(spark, data_dir))


def commit_sizes(
    spark: SparkSession, data_dir: str, cap: int = DEFAULT_MAX_CHANGES
) -> DataFrame:
    """Summarize commit sizes per writer application, to choose a batch size limit and see which writers exceed it."""
    logs = [tracked.log(spark, data_dir) for tracked in TRACKED_TABLES]
    return activity.commit_size_summary(
        logs, read_table(spark, data_dir, "commit_log"), cap
    )


def unusual_commits(
    spark: SparkSession, data_dir: str, threshold: float = anomalies.DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each commit against its writer's baseline; `finding` flags mass deletes and oversized commits."""
    logs = [tracked.log(spark, data_dir) for tracked in TRACKED_TABLES]
    return anomalies.score_commits(
        logs, read_table(spark, data_dir, "commit_log"), threshold
    )


def hot_keys(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each day's most frequently changed accounts, which gain most from deduplication and cause most skew."""
    return activity.top_keys_by_day(ACCOUNTS.log(spark, data_dir), top)


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of feed rows in a daily or weekly sync of each table."""
    return union_log_reports(spark, data_dir, activity.changed_key_estimates)


def approx_landing_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure account feed freshness as daily percentiles of the lag from commit to ingestion."""
    return activity.landing_lag(
        ACCOUNTS.log(spark, data_dir), read_table(spark, data_dir, "commit_log")
    )


def change_volume_forecast(
    spark: SparkSession, data_dir: str, learn_from: str = "2025-03-03", weeks: int = 3
) -> DataFrame:
    """Forecast next week's hourly account change volume from the preceding weeks, to size batches and clusters."""
    return learning.forecast_volume(
        ACCOUNTS.log(spark, data_dir), datetime.fromisoformat(learn_from), weeks
    )


def rechange_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = 75_000_000,
    horizon: int = 25_000_000,
) -> DataFrame:
    """Predict each account's probability of changing again, so that a replica can separate hot and cold rows."""
    return learning.predict_change_probability(
        ACCOUNTS.log(spark, data_dir), cutoff, horizon
    )


def hierarchy_change_impact(
    spark: SparkSession, data_dir: str, since: int = 90_000_000
) -> DataFrame:
    """Find changed accounts and their descendants, whose inherited values must be refreshed."""
    log = ACCOUNTS.log(spark, data_dir)
    accounts_df = ACCOUNTS.table(spark, data_dir)
    return dependencies.find_affected_descendants(log, accounts_df, "parent_id", since)


def commit_dependency_groups(
    spark: SparkSession, data_dir: str, since: int = 90_000_000
) -> DataFrame:
    """Split pending stock commits into groups with disjoint keys, which can be replayed in parallel."""
    return dependencies.independent_commit_groups(STOCK.log(spark, data_dir), since)
