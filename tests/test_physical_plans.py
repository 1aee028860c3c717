"""Tests for the physical plan properties that jobs need to scale to very large tables."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest

from rowtide.jobs import all_jobs, expected_sql
from rowtide.jobs.ledger import ACCOUNTS
from rowtide.operators.history import row_history
from rowtide.operators.replica import merge_feed
from rowtide.scaling import sizing
from rowtide.scaling.bloom import BloomLayout

JOBS = all_jobs()


@pytest.fixture
def plan(spark, data_dir, configure, capsys):
    """Return a function that gets a job's physical plan by name, with auto-broadcast disabled to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(name: str, transform=lambda df: df) -> str:
        transform(JOBS[name](spark, data_dir)).explain()
        return capsys.readouterr().out

    return explain


def scan(plan_text: str, table: str) -> str:
    (line,) = [line for line in plan_text.splitlines() if f"/{table}.parquet" in line]
    return line


def test_feed_shuffles_each_side_once_and_uses_partial_aggregation(plan):
    plan_text = plan("enriched_feed_composite")
    assert plan_text.count("Exchange") == 2
    assert "partial_max" in plan_text


def test_feed_prunes_log_scan_to_header_and_key_columns(plan):
    columns = re.findall(
        r"(\w+):",
        scan(plan("enriched_feed"), "account_changes").split("ReadSchema:")[1],
    )
    assert sorted(columns) == [
        "account_id",
        "change_op",
        "change_seq",
        "change_version",
    ]


def test_only_lower_version_bound_is_pushed_down(plan):
    log_scan = scan(plan("change_batch"), "account_changes")
    assert "GreaterThan(change_version,60000000)" in log_scan
    assert "90000000" not in log_scan


def test_key_predicate_and_projection_are_pushed_down_to_both_scans(plan):
    plan_text = plan(
        "enriched_feed", lambda feed: feed.filter("account_id = 7").select("tier")
    )
    assert "EqualTo(account_id,7)" in scan(plan_text, "account_changes")
    assert "EqualTo(account_id,7)" in scan(plan_text, "accounts")
    assert "remarks" not in plan_text


@pytest.mark.parametrize(
    "limit",
    [
        ("LARGE_TABLE_BYTES", 1e9),
        ("MAX_FILTER_BYTES", 100),
        ("MAX_FILTER_SHARE", 0.005),
    ],
)
def test_bloom_filter_is_broadcast_only_within_limits(
    plan, large_tables, monkeypatch, limit
):
    assert re.search(r"BroadcastHashJoin.*_block", plan("change_batch"))
    monkeypatch.setattr(sizing, *limit)
    assert "Broadcast" not in plan("change_batch")


def test_bloom_filter_drops_most_unmatched_rows_and_keeps_all_join_matches(
    spark, large_tables
):
    table = spark.range(20_000).selectExpr(
        "id", "collate(concat('k', id), 'UTF8_LCASE') AS name"
    )
    assert 500 <= sizing.prefilter_by_keys(table, spark.range(500)).count() < 700
    for key_expr in (
        "concat('0', id) AS id",
        "collate(concat('K', id), 'UTF8_LCASE') AS name",
    ):
        keys_df = spark.range(500).selectExpr(key_expr)
        assert (
            sizing.prefilter_by_keys(table, keys_df)
            .join(keys_df, keys_df.columns)
            .count()
            == 500
        )


def test_merge_reuses_bloom_filter_for_table_and_replica(
    spark, awkward_dir, large_tables, monkeypatch
):
    fitting_spy = Mock(wraps=BloomLayout.fitting)
    monkeypatch.setattr(BloomLayout, "fitting", fitting_spy)
    table = ACCOUNTS.table(spark, awkward_dir)
    replica_df = table.selectExpr("*", "0L AS row_version")
    replica = Mock(
        notes={"sync_version": 0}, schema=replica_df.schema, read=lambda: replica_df
    )
    merge_feed(replica, ACCOUNTS.log(spark, awkward_dir), table)
    assert fitting_spy.call_count == 1


def test_full_log_feed_skips_bloom_filter(plan, large_tables, monkeypatch):
    fitting_spy = Mock(wraps=BloomLayout.fitting)
    monkeypatch.setattr(BloomLayout, "fitting", fitting_spy)
    assert plan("enriched_feed").count("/account_changes.parquet") == 1
    assert not fitting_spy.called


def test_messages_are_repartitioned_before_parsing_only_for_small_inputs(
    plan, monkeypatch
):
    assert "REPARTITION" in plan("schema_drift_report")
    monkeypatch.setattr(sizing, "ROW_GROUP_BYTES", 1)
    assert "REPARTITION" not in plan("schema_drift_report")


def test_skew_handling_does_not_rescan_log(spark, data_dir, plan, capsys):
    row_history(ACCOUNTS.log(spark, data_dir)).explain()
    for plan_text in capsys.readouterr().out, plan("as_of_join"):
        assert "_slice" in plan_text
        assert (
            plan_text.count("/account_changes.parquet") == 1
            and plan_text.count("/stock_changes.parquet") <= 1
        )


def test_deleted_rows_does_not_scan_source_table(plan):
    assert "stock_levels" not in plan("deleted_rows")


def test_next_batch_avoids_full_sort(plan):
    assert "TakeOrderedAndProject" in plan("next_versions_top_n")


def test_hot_keys_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit.*Partial", plan("hot_keys"))


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name.startswith("normalize_")]
)
def test_conversions_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "as_of_join",
        "batch_end_version",
        "change_batches",
        "consumer_backlog",
        "late_changes",
        "lost_batches",
    ],
)
def test_running_totals_avoid_cross_joins_and_aggregate_before_single_partition_shuffle(
    plan, name
):
    plan_text = plan(name)
    assert not re.search("NestedLoop|Cartesian|Broadcast", plan_text)
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan_text):
        assert re.search(r"Aggregate\(keys?=\[_slice#\d+\]", exchange_child)
