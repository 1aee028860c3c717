"""Tests that evaluate the models on held-out data."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import mean

import pytest

from rowtide import ChangeLog
from rowtide.jobs import monitoring
from rowtide.jobs.ledger import ACCOUNTS
from rowtide.operators.anomalies import score_commits
from rowtide.operators.learning import forecast_volume, predict_change_probability
from tests.compare import to_multiset, select
from tests.logs import NOON, make_change_log

MONDAY = datetime(2025, 3, 3)


def compute_auc(rows, score_column: str) -> float:
    """Compute the ROC AUC of `score_column` against the `changed_again` label. Ties count as 0.5."""
    negative_scores = sorted(row[score_column] for row in rows if not row.changed_again)
    positive_scores = [row[score_column] for row in rows if row.changed_again]
    return mean(
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for score in positive_scores
    ) / (2 * len(negative_scores))


def test_forecast_covers_full_week_with_mae_comparable_to_baseline(spark, ledger_dir):
    hourly_sql = "SELECT date_trunc('hour', landed_at), count(DISTINCT change_seq) FROM account_changes GROUP BY 1"
    volumes = dict(select(hourly_sql, ledger_dir))
    rows = sorted(monitoring.change_volume_forecast(spark, ledger_dir).collect())
    assert [row.hour_start for row in rows] == [
        MONDAY + timedelta(weeks=3, hours=hour) for hour in range(168)
    ]
    for hour, actual, baseline, predicted in rows:
        assert actual == volumes.get(hour, 0)
        assert baseline == pytest.approx(
            mean(volumes.get(hour - timedelta(weeks=n), 0) for n in (1, 2, 3))
        )
        assert 0 <= predicted < math.inf
    mae = mean(abs(row.predicted_changes - row.actual_changes) for row in rows)
    assert (
        mae
        <= 1.1 * mean(abs(row.baseline_changes - row.actual_changes) for row in rows)
        + 0.1
    )


def test_forecast_has_no_data_leakage(spark, data_dir):
    log = ACCOUNTS.log(spark, data_dir)
    training_log = ChangeLog(log.rows.filter("landed_at < '2025-03-24'"), log.keys)
    with_holdout_df, without_holdout_df = (
        forecast_volume(input_log, MONDAY, 3).select("hour_start", "predicted_changes")
        for input_log in (log, training_log)
    )
    assert to_multiset(with_holdout_df) == to_multiset(without_holdout_df)


def test_predicts_probability_for_every_account_changed_by_cutoff(spark, ledger_dir):
    expected = select(
        """
        SELECT account_id, max(change_version) FILTER (change_version <= 75000000), max(change_version) > 75000000
        FROM account_changes GROUP BY 1 HAVING min(change_version) <= 75000000
        """,
        ledger_dir,
    )
    rows = monitoring.rechange_prediction(spark, ledger_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(0 <= row.score <= 1 for row in rows)


def test_change_probability_beats_recency_baseline_without_data_leakage(
    spark, data_dir
):
    log = ACCOUNTS.log(spark, data_dir)
    rows = predict_change_probability(log, 75_000_000, 25_000_000).collect()
    assert compute_auc(rows, "score") > compute_auc(rows, "last_version")

    training_log = ChangeLog(log.rows.filter("change_version <= 75000000"), log.keys)
    without_holdout_df = predict_change_probability(
        training_log, 75_000_000, 25_000_000
    ).select("account_id", "score")
    assert dict(without_holdout_df.collect()) == pytest.approx(
        {row.account_id: row.score for row in rows}
    )


def test_commits_are_scored_against_per_writer_baseline(spark):
    rng = random.Random(5)
    commits = [
        (None, "U" * rng.randint(1, 4) + "D" * (rng.random() < 0.05))
        for _ in range(200)
    ]
    commits += [("cleaner", "D" * rng.randint(60, 140)) for _ in range(30)]
    commits += [
        (None, "D" * 100),
        (None, "U" * 400),
        (None, "UUUUUUUUUD" * 300),
        ("new", "U" * 900),
        (None, "DDD"),
    ]
    changes = [(version, op) for version, (_, ops) in enumerate(commits) for op in ops]
    log = make_change_log(
        spark, [(version, seq, op, seq) for seq, (version, op) in enumerate(changes)]
    )
    commits_df = spark.createDataFrame(
        [(version, NOON, writer) for version, (writer, _) in enumerate(commits)],
        "change_version long, committed_at timestamp_ntz, writer_app string",
    )
    flagged_df = (
        score_commits([log], commits_df)
        .filter("finding IS NOT NULL")
        .select("change_version", "finding")
    )
    assert to_multiset(flagged_df) == to_multiset(
        [
            (230, "mass_delete"),
            (231, "oversized"),
            (232, "oversized"),
            (233, "oversized"),
        ]
    )


def test_writer_baseline_weight_increases_gradually_with_commit_count(spark):
    commits = [("others", 1)] * 2000 + [
        (f"{count:02}", 8) for count in range(1, 26) for _ in range(count)
    ]
    versions = [
        version for version, (_, size) in enumerate(commits) for _ in range(size)
    ]
    commits_df = spark.createDataFrame(
        [(version, NOON, writer) for version, (writer, _) in enumerate(commits)],
        "change_version long, committed_at timestamp_ntz, writer_app string",
    )
    scored_df = score_commits(
        [
            make_change_log(
                spark,
                [(version, seq, "U", seq) for seq, version in enumerate(versions)],
            )
        ],
        commits_df,
    )
    *baselines, _ = [
        size
        for _, size in sorted(
            scored_df.select("writer_app", "usual_changes").distinct().collect()
        )
    ]
    assert (
        baselines[0] < 1.1
        and baselines[-1] > 5
        and all(
            1 < current / previous < 1.2 for previous, current in pairwise(baselines)
        )
    )


def test_every_commit_gets_finite_scores(spark, ledger_dir):
    versions_sql = "SELECT change_version FROM account_changes UNION SELECT change_version FROM stock_changes"
    rows = monitoring.unusual_commits(spark, ledger_dir).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        select(versions_sql, ledger_dir)
    )
    assert all(
        math.isfinite(row.size_score) and math.isfinite(row.delete_score)
        for row in rows
    )


def test_flags_mass_delete_with_few_false_positives(spark, data_dir):
    findings = dict(
        monitoring.unusual_commits(spark, data_dir)
        .select("change_version", "finding")
        .collect()
    )
    assert [
        version for version, finding in findings.items() if finding == "mass_delete"
    ] == [82_000_000]
    assert findings[75_000_000] == "oversized"
    assert mean(finding is not None for finding in findings.values()) < 0.01
