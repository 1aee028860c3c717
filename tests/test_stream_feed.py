"""Tests for streaming a landed change log: micro-batches, restarts, crashes, snapshots and configuration."""

from __future__ import annotations

import shutil
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rowtide import (
    change_feed,
    stream_log,
)
from rowtide.jobs import expected_sql
from rowtide.operators.upkeep import expire_log
from tests.compare import to_multiset
from tests.logs import add_input_file, expected_feed, random_changes, replay, make_table

CHANGES = random_changes(seed=6, items=150)
TABLE = replay(CHANGES[::2])


def assert_whole_commits_in_order(batches: list[list[int]], row_limit: int) -> None:
    """Assert that batches (lists of row versions) are ordered, split no commit, and reach the limit only in their last commit."""
    assert all(max(earlier) < min(later) for earlier, later in pairwise(batches))
    assert all(len(batch) - batch.count(max(batch)) < row_limit for batch in batches)


def test_change_feed_accepts_streaming_log(spark, tmp_path):
    for file_index in range(2):
        add_input_file(tmp_path / "log", CHANGES[file_index::2])
    latest_by_item = {}
    stream_df = change_feed(
        stream_log(spark, f"{tmp_path}/log", "item", files_per_batch=1),
        make_table(spark, TABLE),
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: latest_by_item.update(
            {row.item: row for row in batch_df.collect()}
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert to_multiset(latest_by_item.values()) == to_multiset(
        expected_feed(CHANGES, TABLE)
    )
