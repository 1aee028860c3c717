"""Tests for commit profiles: exact results on edge cases, a single shuffle, and skew handling for large commits."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from rowtide import ChangeLog
from rowtide.operators import activity
from tests.compare import to_multiset
from tests.shuffles import shuffled_rows

ROW_COUNT = 6_000


def make_numbered_log(spark, version_expr: str, seq_expr: str = "id") -> ChangeLog:
    columns = [
        f"{version_expr} AS change_version",
        f"{seq_expr} AS change_seq",
        "'U' AS change_op",
        "id",
    ]
    return ChangeLog(spark.range(ROW_COUNT, numPartitions=2).selectExpr(*columns), "id")


def commit_log(spark, records: list[tuple]) -> DataFrame:
    df = spark.createDataFrame(records, "change_version int, writer_app string")
    return df.selectExpr("*", "cast(NULL AS timestamp_ntz) AS committed_at")


@pytest.mark.parametrize("heavy", [[], [7], [None], [7, 8, None]])
def test_profiles_are_exact_with_nulls_and_duplicate_changes_and_commits(spark, heavy):
    rng = random.Random(1)
    versions = [None, *range(-5, 200), *heavy * 100]
    logs = [
        [
            (
                rng.choice(versions),
                rng.choice([None, *range(4)]),
                rng.choice([None, *"IUD"]),
                1,
            )
            for _ in range(1500)
        ]
        for _ in range(2)
    ]
    commits = [
        (3, "app"),
        (3, "app"),
        (4, None),
        (7, "batch"),
        (7, "Batch"),
        (None, "lost"),
        (900, "idle"),
    ]
    changes = {
        (version, n, seq, op and op == "D")
        for n, log in enumerate(logs)
        for version, seq, op, _ in log
    }
    expected = []
    for version in {change[0] for change in changes}:
        delete_flags = [change[3] for change in changes if change[0] == version]
        writers = [
            writer
            for commit_version, writer in commits
            if version is not None and commit_version == version
        ]
        expected += [
            (version, len(delete_flags), delete_flags.count(True), None, writer)
            for writer in writers or [None]
        ]

    schema = "change_version bigint, change_seq bigint, change_op string, id bigint"
    logs = (ChangeLog(spark.createDataFrame(log, schema), "id") for log in logs)
    assert to_multiset(
        activity.commit_profiles(logs, commit_log(spark, commits))
    ) == to_multiset(expected)


def test_changes_are_shuffled_once_without_skew(spark, shuffled_joins):
    profiles = activity.commit_profiles(
        [make_numbered_log(spark, "id DIV 4")], commit_log(spark, [(1, "app")])
    )
    assert shuffled_rows(profiles) == ROW_COUNT + 1


@pytest.mark.parametrize(
    "version, seq", [("-1", "id"), ("NULL", "id"), ("-1", "if(id % 5 = 0, 0, id)")]
)
def test_skewed_commit_is_not_sorted_in_a_single_task(spark, monkeypatch, version, seq):
    rank_count_spy = Mock(wraps=activity._counted_by_rank)
    monkeypatch.setattr(activity, "_counted_by_rank", rank_count_spy)
    activity.commit_profiles(
        [make_numbered_log(spark, f"if(id % 5 = 0, {version}, id DIV 4)", seq)],
        commit_log(spark, []),
    )
    assert rank_count_spy.call_args.args[0].count() == ROW_COUNT * 4 // 5
