"""Tests for replica schema evolution when messages contain new fields."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.jobs import live_tables
from rowtide.streaming.evolving import read_replica
from tests.compare import to_multiset
from tests.ledgers import EDGE_CASE_BODIES
from tests.logs import add_input_file

MESSAGE_SCHEMA = pa.schema(
    {"message_id": pa.int64(), "dbtable": pa.string(), "body_json": pa.string()}
)
CATALOG = {
    "dbtable": ["accounts"] * 4,
    "field_name": ["account_id", "tier", "parent_id", "shape"],
    "field_no": [1, 2, 3, 4],
    "field_type": ["bigint", "string", "bigint", "no such type"],
}


def make_message(
    message_id: int, version: int, op: str, fields_json: str, table: str = "accounts"
) -> tuple:
    return (
        message_id,
        table,
        f'{{"SYS_CHANGE_VERSION": {version}, "SYS_CHANGE_OPERATION": "{op}", {fields_json}}}',
    )


def test_schema_evolution_adds_columns_across_crash_recovery(spark, tmp_path, crash):
    def run_stream():
        return live_tables.stream_schema_evolution(
            spark, str(tmp_path), files_per_batch=1, out=f"{tmp_path}/out"
        )

    input_dir = tmp_path / "feed_messages.parquet"
    pq.write_table(pa.table(CATALOG), tmp_path / "tracked_columns.parquet")
    add_input_file(
        input_dir,
        [
            make_message(
                1, 5, "I", '"account_id": 1, "tier": "gold", "parent_id": "7"'
            ),
            make_message(2, 9, "D", '"account_id": 2'),
            make_message(3, 5, "I", '"account_id": 1.0, "never": 1'),
            make_message(
                4,
                1,
                "I",
                '"depot_code": "A ", "sku_id": 3, "bay": 1, "bay": "\\u00e9"',
                "stock_levels",
            ),
        ],
        MESSAGE_SCHEMA,
    )
    add_input_file(
        input_dir,
        [
            make_message(
                6, 7, "U", '"account_id": 3, "Tier": 1.50, "a.b": {"x": [1,  2]}'
            )
        ],
        MESSAGE_SCHEMA,
    )
    stale_messages = [
        make_message(5, 7, "D", '"account_id": 3'),
        make_message(7, 8, "U", '"account_id": 2, "TIER": null'),
    ]
    add_input_file(input_dir, stale_messages, MESSAGE_SCHEMA)
    crash(run_stream, batch=2)

    expected = [("accounts", "1", 5, name, None) for name in ("Tier", "a.b", "TIER")]
    expected += [
        ("accounts", "3", 7, *pair)
        for pair in [("Tier", "1.50"), ("a.b", '{"x": [1,  2]}'), ("TIER", None)]
    ]
    assert to_multiset(run_stream()) == to_multiset(
        [*expected, ("stock_levels", "A ,3", 1, "bay", "é")]
    )
    accounts = read_replica(spark, f"{tmp_path}/out/tables", "accounts")
    assert accounts.columns == [
        "account_id",
        "row_version",
        "tier",
        "parent_id",
        "shape",
        "Tier_2",
        "a_b",
        "TIER_3",
    ]
    assert to_multiset(
        accounts.select("account_id", "tier", "parent_id")
    ) == to_multiset([(1, "gold", None), (3, None, None)])


def test_stream_tolerates_edge_case_message_bodies(spark, tmp_path):
    bodies = [
        *EDGE_CASE_BODIES,
        "[" * 100_000,
        make_message(0, 2**62, "I", f'"account_id": -9, "long": {"7" * 5000}')[2],
    ]
    add_input_file(
        tmp_path / "feed_messages.parquet",
        [(n, "accounts", body) for n, body in enumerate(bodies)],
        MESSAGE_SCHEMA,
    )
    pq.write_table(pa.table(CATALOG), tmp_path / "tracked_columns.parquet")
    result_df = live_tables.stream_schema_evolution(spark, str(tmp_path)).filter(
        "row_key = '-9' AND field_name = 'long'"
    )
    assert result_df.first().field_value == "7" * 5000
