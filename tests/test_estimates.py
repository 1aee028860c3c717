"""Tests that compare approximate job results with exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import pairwise
from pathlib import Path

import pytest

from rowtide import ChangeLog
from rowtide.jobs import monitoring, planning, replicas
from rowtide.operators.key_filter import mark_maybe_changed, write_key_filter
from tests.compare import select


def is_quantile(
    value: int, sorted_values: list[int], quantile: float, tolerance: float
) -> bool:
    low_rank = bisect_left(sorted_values, value)
    high_rank = bisect_right(sorted_values, value)
    return (
        low_rank < high_rank
        and low_rank <= (quantile + tolerance) * len(sorted_values)
        and high_rank >= (quantile - tolerance) * len(sorted_values)
    )


def test_changed_key_counts_are_within_five_percent(spark, ledger_dir):
    exact = select(
        """
        WITH changes AS (
            SELECT 'accounts' AS name, landed_at::DATE AS day, '' AS depot, account_id AS id FROM account_changes
            UNION ALL SELECT 'stock_levels', landed_at::DATE, depot_code, sku_id FROM stock_changes)
        SELECT name, day, count(*), count(DISTINCT (depot, id)),
               (SELECT count(DISTINCT (depot, id)) FROM changes w
                WHERE w.name = c.name AND w.day BETWEEN c.day - 6 AND c.day)
        FROM changes c GROUP BY name, day ORDER BY name, day
        """,
        ledger_dir,
    )
    for row, expected in zip(
        sorted(monitoring.approx_changed_keys(spark, ledger_dir).collect()),
        exact,
        strict=True,
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, ledger_dir):
    exact = select(
        """
        SELECT committed_at::DATE, list_sort(list(epoch_us(landed_at) - epoch_us(committed_at)))
        FROM (SELECT DISTINCT * FROM account_changes) JOIN commit_log USING (change_version) GROUP BY 1 ORDER BY 1
        """,
        ledger_dir,
    )
    for row, (day, lags) in zip(
        sorted(monitoring.approx_landing_lag(spark, ledger_dir).collect()),
        exact,
        strict=True,
    ):
        assert (row.commit_day, row.changes, row.max_micros) == (
            day,
            len(lags),
            lags[-1],
        )
        assert all(
            is_quantile(row[f"p{percentile}_micros"], lags, percentile / 100, 0.005)
            for percentile in (50, 95, 99)
        )


def test_version_splits_are_contiguous_and_balanced(spark, ledger_dir):
    version_rows = select(
        "SELECT change_version FROM account_changes WHERE change_version > 0 ORDER BY 1",
        ledger_dir,
    )
    versions = [version for (version,) in version_rows]
    splits = sorted(planning.approx_version_splits(spark, ledger_dir).collect())
    assert [split.range_no for split in splits] == (
        list(range(1, 17)) if versions else []
    )
    boundaries = [0, *(split.end_version for split in splits)]
    assert boundaries == sorted(boundaries) and boundaries[-1] == max(
        versions, default=0
    )
    for split, (start, end) in zip(splits, pairwise(boundaries), strict=True):
        assert split.start_version == start
        assert split.log_rows == bisect_right(versions, end) - bisect_right(
            versions, start
        )
        assert is_quantile(end, versions, split.range_no / 16, 0.01)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, ledger_dir):
    changed_keys_sql = (
        "SELECT account_id FROM account_changes WHERE change_version > 60000000"
    )
    is_changed = dict(
        select(
            f"SELECT account_id, account_id IN ({changed_keys_sql}) FROM account_replica",
            ledger_dir,
        )
    )
    rows = replicas.changed_key_prefilter(spark, ledger_dir).collect()
    assert sorted(account_id for account_id, _ in rows) == sorted(is_changed)
    assert all(flagged for account_id, flagged in rows if is_changed[account_id])
    unchanged_flags = [
        flagged for account_id, flagged in rows if not is_changed[account_id]
    ]
    assert sum(unchanged_flags) <= 5 + 0.02 * len(unchanged_flags)


def test_key_filter_is_smaller_than_key_list(spark, tmp_path):
    def get_parquet_size(directory: Path) -> int:
        return sum(file.stat().st_size for file in directory.glob("*.parquet"))

    changes_df = spark.range(100_000).selectExpr(
        "id AS change_version", "id AS change_seq", "'U' AS change_op", "id AS item"
    )
    write_key_filter(ChangeLog(changes_df, "item"), 49_999, str(tmp_path / "filter"))
    changes_df.filter("item >= 50000").select("item").write.parquet(
        str(tmp_path / "list")
    )
    assert get_parquet_size(tmp_path / "filter") < get_parquet_size(tmp_path / "list")
    # Allow 14 bits per key, plus 1/8 overhead for block numbers, plus the Parquet footer.
    assert get_parquet_size(tmp_path / "filter") * 8 / 50_000 < 17

    flagged_df = mark_maybe_changed(
        changes_df.selectExpr("int(item) AS item"), ["item"], str(tmp_path / "filter")
    )
    assert flagged_df.filter("maybe_changed AND item >= 50000").count() == 50_000
    assert flagged_df.filter("maybe_changed AND item < 50000").count() < 250
