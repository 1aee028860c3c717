"""Tests for exported files and JSON messages, read back without Spark."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

from rowtide.jobs import feeds
from tests.compare import to_multiset, select


def test_published_messages_round_trip_to_table_rows(spark, ledger_dir, tmp_path):
    expected = select(
        """
        SELECT c.account_id, change_version, CASE WHEN change_op <> 'D' AND a.account_id IS NOT NULL THEN a END
        FROM account_changes c
        LEFT JOIN (SELECT * REPLACE (balance::VARCHAR AS balance, opened_on::VARCHAR AS opened_on) FROM accounts) a
            ON a.account_id = c.account_id
        WHERE change_version > 60000000
        QUALIFY row_number() OVER (PARTITION BY c.account_id ORDER BY change_version DESC, change_seq DESC) = 1
        """,
        ledger_dir,
    )
    result_df = feeds.publish_feed_json(spark, ledger_dir, out=f"{tmp_path}/out")
    records = [
        json.loads(line)
        for file in tmp_path.glob("out/*.json")
        for line in file.read_bytes().splitlines()
    ]
    messages = [tuple(record.values()) for record in records]
    assert to_multiset(result_df) == to_multiset(messages) and len(messages) == len(
        expected
    )
    assert {
        key: (version, is_tombstone, value and json.loads(value))
        for key, version, is_tombstone, value in messages
    } == {
        f'{{"account_id":{account_id}}}': (version, row is None, row)
        for account_id, version, row in expected
    }


def test_exported_files_are_globally_sorted(spark, data_dir, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    row_count = feeds.ordered_feed_export(
        spark, data_dir, out=f"{tmp_path}/out"
    ).count()
    files = sorted(tmp_path.glob("out/*.parquet"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["feed_position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, row_count + 1))
