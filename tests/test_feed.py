"""Tests for change feed semantics: net changes, version ranges, current values and schema."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from rowtide import (
    ChangeLog,
    FeedConfigError,
    HistoryExpiredError,
    change_feed,
    changes_since,
)
from rowtide.jobs import feeds
from rowtide.model import ALL_HISTORY, parse_keys
from rowtide.operators.feed import join_table_values, feed_schema, get_latest_changes
from tests.compare import to_multiset
from tests.logs import (
    Change,
    expected_feed,
    make_change_log,
    random_changes,
    replay,
    make_table,
)

_EXTREMES = st.sampled_from([-(2**63), 2**63 - 1])
_LOGS = st.lists(
    st.builds(
        Change,
        change_version=st.integers(-1, 5) | _EXTREMES,
        change_seq=st.integers(-50, 50) | _EXTREMES,
        change_op=st.sampled_from("IUD"),
        item=st.integers(0, 4),
        shelf=st.none() | st.text("aA ", max_size=2),
    ),
    unique_by=lambda change: change.change_seq,
    max_size=30,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(changes=_LOGS, start=st.integers(0, 3), end=st.integers(2, 6))
def test_feed_matches_python_reference(spark, changes, start, end):
    table = replay(changes[::2])
    feed = change_feed(
        make_change_log(spark, changes + changes[:5]),
        make_table(spark, table),
        start,
        end,
    )
    assert to_multiset(feed) == to_multiset(expected_feed(changes, table, start, end))


def test_operation_is_relative_to_start_version_or_latest_commit(spark):
    ops_by_item = {1: "IU", 2: "ID", 3: "DI", 4: "UU"}
    log = make_change_log(
        spark,
        [
            (5 + n, 10 * item + n, op, item)
            for item, ops in ops_by_item.items()
            for n, op in enumerate(ops)
        ],
    )
    assert to_multiset(changes_since(log, 0)) == to_multiset(
        [(6, "I", 1), (6, "D", 2), (6, "U", 3), (6, "U", 4)]
    )
    assert to_multiset(get_latest_changes(log, 0)) == to_multiset(
        [(6, "U", 1), (6, "D", 2), (6, "I", 3), (6, "U", 4)]
    )


def test_start_is_exclusive_and_end_is_inclusive(spark):
    log = make_change_log(
        spark, [(version, version, "U", version) for version in (0, 1, 2, 3, 4)]
    )
    assert to_multiset(get_latest_changes(log, 1, 3).select("item")) == to_multiset(
        [(2,), (3,)]
    )
    assert get_latest_changes(log, ALL_HISTORY).count() == 5


def test_key_appears_only_in_range_of_its_latest_change(spark):
    changes = random_changes(seed=1)
    log = make_change_log(spark, changes)
    table = make_table(spark, replay(changes))
    batches = [
        to_multiset(change_feed(log, table, start, end))
        for start, end in [(0, 50), (50, 80), (80, None)]
    ]
    assert all(batches)
    assert sum(batches, to_multiset([])) == to_multiset(change_feed(log, table))


def test_applying_net_changes_syncs_stale_replica(spark):
    changes = random_changes(seed=2)
    replica = {
        row[0]: row
        for row in replay(change for change in changes if change.change_version <= 60)
    }
    pending = changes_since(make_change_log(spark, changes), 60)
    for _, operation, *row in join_table_values(
        pending, make_table(spark, replay(changes)), ["item"]
    ).collect():
        replica.pop(row[0], None)
        if operation != "D":
            replica[row[0]] = row
    assert to_multiset(replica.values()) == to_multiset(replay(changes))


def test_values_come_from_table_and_are_null_for_deleted_or_missing_rows(spark):
    log = make_change_log(
        spark, [(1, item, op, item, "logged", 1) for item, op in enumerate("UDUU")]
    )
    table = make_table(
        spark,
        [(0, "newer", 2), (1, "back again", 2), (3, None, None), (9, "unchanged", 2)],
    )
    assert to_multiset(change_feed(log, table, flag_rows=True)) == to_multiset(
        [
            (1, "U", 0, "newer", 2, True),
            (1, "D", 1, None, None, False),
            (1, "U", 2, None, None, False),
            (1, "U", 3, None, None, True),
        ]
    )


def test_column_order_is_version_operation_keys_then_values(spark):
    table = spark.createDataFrame(
        [(1, "x", 2, "y")], "`a.b` int, `note ` string, `c``d` int, last string"
    )
    changes_df = spark.createDataFrame(
        [(1, 1, "I", 1, 2)],
        "change_version int, change_seq int, change_op string, `a.b` int, `c``d` int",
    )
    feed = change_feed(ChangeLog(changes_df, "c`d, a.b"), table)
    assert feed.columns == [
        "SYS_CHANGE_VERSION",
        "SYS_CHANGE_OPERATION",
        "c`d",
        "a.b",
        "note ",
        "last",
    ]
    assert feed.schema == feed_schema(table.schema, "c`d, a.b")
    assert to_multiset(feed) == to_multiset([(1, "I", 2, 1, "x", "y")])


def test_feed_supports_key_only_table(spark):
    feed = change_feed(
        make_change_log(spark, [(1, 1, "I", 7)]),
        make_table(spark, [(7, None, None)]).select("item"),
    )
    assert to_multiset(feed) == to_multiset([(1, "I", 7)])


def test_all_feed_fields_are_nullable(spark, small_data_dir):
    assert all(
        field.nullable
        for field in feed_schema(
            StructType().add("item", "long", nullable=False), "item"
        )
    )
    assert all(
        field.nullable
        for field in feeds.feed_schema_empty(spark, small_data_dir).schema
    )


@pytest.mark.parametrize("keys", ["", " ", "item,", "item,item", "Item", "missing", []])
def test_rejects_invalid_keys(keys):
    with pytest.raises(FeedConfigError):
        feed_schema(StructType().add("item", "long"), keys)


def test_parse_keys_trims_whitespace():
    assert parse_keys(" depot code , sku") == ["depot code", "sku"]


def test_rejects_reserved_column_name():
    with pytest.raises(FeedConfigError):
        feed_schema(
            StructType().add("item", "long").add("SYS_CHANGE_VERSION", "long"), "item"
        )


def test_rejects_start_version_before_retention_window(spark):
    log = make_change_log(spark, [(10, 1, "I", 1), (100, 2, "I", 2)]).with_retention(30)
    assert to_multiset(changes_since(log, 70)) == to_multiset([(100, "I", 2)])
    with pytest.raises(HistoryExpiredError):
        changes_since(log, 69)
