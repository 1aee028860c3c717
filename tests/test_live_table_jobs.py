"""Tests for streaming jobs that maintain tables from the stock change log, using multiple files across two runs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from rowtide.jobs import live_tables
from tests.compare import to_multiset, select
from tests.logs import add_input_file

_ROW = "depot_code, sku_id, owner_id, on_hand, unit_cost, is_blocked"
_STATES = """
    SELECT *, lead(change_version) OVER (PARTITION BY depot_code, sku_id ORDER BY change_version) AS next_version
    FROM (FROM stock_changes QUALIFY 1 = row_number() OVER (
        PARTITION BY depot_code, sku_id, change_version ORDER BY change_seq DESC))
    QUALIFY change_op <> 'D'
"""
_LIVE = f"({_STATES}) WHERE next_version IS NULL"

EXPECTED = {
    live_tables.stream_replica_upsert: f"SELECT {_ROW}, change_version FROM {_LIVE}",
    live_tables.stream_aggregate_view: f"""
        SELECT depot_code, count(*), coalesce(sum(on_hand), 0), coalesce(sum(on_hand * unit_cost), 0)
        FROM {_LIVE} GROUP BY 1""",
    live_tables.stream_row_history: f"""
        SELECT depot_code, sku_id, change_version, next_version, owner_id, on_hand, unit_cost, is_blocked
        FROM ({_STATES})""",
    live_tables.stream_land_log: "SELECT DISTINCT *, change_version // 10000000 FROM stock_changes",
}


@pytest.mark.parametrize("job", EXPECTED)
def test_resumed_job_matches_full_recompute(spark, small_data_dir, tmp_path, job):
    changes = pq.read_table(f"{small_data_dir}/stock_changes.parquet")
    rows = [tuple(row.values()) for row in changes.to_pylist()]
    for batches in [rows[0::3], rows[1::3]], [rows[2::3]]:
        for batch in batches:
            add_input_file(tmp_path / "stock_changes.parquet", batch, changes.schema)
        result_df = job(spark, str(tmp_path), files_per_batch=1, out=f"{tmp_path}/out")
    assert to_multiset(result_df) == to_multiset(select(EXPECTED[job], small_data_dir))
