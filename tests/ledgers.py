"""Small synthetic databases for testing the jobs. Malformed values are intentional.

The edge-case database satisfies only the invariants the jobs may rely on: keys are non-null, tables have one
row per key, and log rows with the same `change_seq` are exact duplicates. Everything else is adversarial.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_TEXTS = pa.list_(pa.string())
_HEADER = {"change_seq": _LONG, "change_version": _LONG, "change_op": _TEXT}
_ACCOUNT = {
    "account_id": _LONG,
    "holder_name": _TEXT,
    "tier": _TEXT,
    "parent_id": _LONG,
    "balance": pa.decimal128(14, 2),
    "opened_on": pa.date32(),
    "remarks": _TEXT,
}
_STOCK = {
    "depot_code": _TEXT,
    "sku_id": _LONG,
    "owner_id": _LONG,
    "on_hand": pa.int32(),
    "unit_cost": pa.decimal128(10, 4),
    "is_blocked": pa.bool_(),
}

_INTEGERS = [
    "7",
    " -128 ",
    "+127",
    "128",
    "0007",
    "32768",
    str(-(2**63)),
    str(2**63),
    "1.0",
    "٤",
    "7\n",
]
_FLOATS = [
    ".5",
    "7.",
    ".",
    "1e3",
    "-1E-3",
    "1e39",
    "1e999",
    "NaN",
    "Infinity",
    "2.5f",
    "0x10",
    " 16777217 ",
    "\t1",
]
_DECIMALS = [
    "2.675",
    "-0.005",
    "19999",
    ".5",
    "7.",
    ".",
    "1e2",
    "9999999999.995",
    "9999999999.994",
    "1.2300",
    "1,5",
]
_DATES = [
    "2024-02-29",
    "2025-02-29",
    " 0001-01-01",
    "0000-01-01",
    "9999-12-31",
    "1582-10-10",
    "2025-3-1",
    "2025",
    "2025-03-01T",
]
_INSTANTS = [
    "2025-03-09 02:30:00",
    "2025-03-09T02:30:00.123456789+14:00",
    "2025-03-09T02:30:00+14:01",
    "2025-03-09 23:59:59.9Z ",
    "2025-03-09 24:00:00",
    "2025-02-30 10:00:00",
    "2025-03-09 10:00",
    "2025-03-09",
    "now",
]
_TIMES = [
    "00:00:00",
    "23:59:59.9999999",
    " 21:00:00.5",
    "24:00:00",
    "7:05:00",
    "12:00:60",
    "12:00",
    "12:00:00Z",
]
_BYTES = [
    b"",
    b"\x01\x02",
    b"\xff",
    b"\xff" * 8,
    b"\x80" + bytes(7),
    b"\x01" * 12,
    "é ".encode(),
    b"\xed\xa0\x80",
]
_DEVICE_TEXTS = {
    "change_version": ["5", "6", "7", " 8", "v12"],
    "change_op": ["I", "U", "D", "U", " U ", "u"],
    "device_id": ["1", "2", "3", "+4", "unknown"],
    "device_label": [" hall ", "Hall"],
    "is_online": ["true", "TRUE", " fAlse", "1", "0", "yes", "01"],
    **dict.fromkeys(["signal_db", "channel_no", "boot_count", "bytes_sent"], _INTEGERS),
    **dict.fromkeys(["temperature", "latitude"], _FLOATS),
    "price": _DECIMALS,
    "installed_on": _DATES,
    "seen_at": _INSTANTS,
    "wake_time": _TIMES,
}
_TYPES = [
    None,
    "bigint",
    "string",
    "timestamp",
    "array<bigint>",
    "array<array<int>>",
    "decimal(9,2)",
    "INT",
    "int\n",
]
_DEVICE_BYTES = ["flag_bits", "row_ref", "firmware"]
_DEVICE_LISTS = {
    "tag_list": [" a", "b"],
    "tariffs": _DECIMALS,
    "service_dates": _DATES,
    "alarm_times": _INSTANTS,
}

SCHEMAS = {
    "account_changes": {**_HEADER, **_ACCOUNT, "landed_at": _TIME},
    "accounts": _ACCOUNT,
    "account_replica": {**_ACCOUNT, "row_version": _LONG, "edited_at": _TIME},
    "stock_changes": {**_HEADER, **_STOCK, "landed_at": _TIME},
    "stock_levels": {"sku_id": _LONG, "owner_id": _LONG, **_STOCK},
    "commit_log": {"change_version": _LONG, "committed_at": _TIME, "writer_app": _TEXT},
    "device_changes": {
        "record_id": _LONG,
        **dict.fromkeys(_DEVICE_TEXTS, _TEXT),
        **dict.fromkeys(_DEVICE_BYTES, pa.binary()),
        **dict.fromkeys(_DEVICE_LISTS, _TEXTS),
    },
    "feed_messages": {
        "message_id": _LONG,
        "dbtable": _TEXT,
        "received_at": _TIME,
        "body_json": _TEXT,
    },
    "stream_offsets": {
        "stream_id": _LONG,
        "batch_no": _LONG,
        "offset_json": _TEXT,
        "planned_at": _TIME,
        "finished_at": _TIME,
        "rows_read": _LONG,
    },
    "tracked_columns": {
        "dbtable": _TEXT,
        "field_name": _TEXT,
        "field_no": pa.int32(),
        "field_type": _TEXT,
        "type_hint": _TEXT,
    },
    "feed_options": {
        "feed_id": _LONG,
        **dict.fromkeys(
            ["jdbc_url", "dbtable", "primary_key_columns", "suggested_max_changes"],
            _TEXT,
        ),
    },
}

_BODY_PATTERNS = [
    None,
    "",
    "heartbeat",
    "null",
    "[]",
    "{}",
    "[{HEAD}]",
    "{HEAD",
    "{HEAD} x",
    "{HEAD}]",
    "{HEAD}]}",
    "{HEAD}{HEAD}",
    "{HEAD},{HEAD}",
    '{HEAD}],"items":[{},{HEAD}',
    '{HEAD,"_seal":[1],"error":"none"}',
    "{HEAD,}",
    " {HEAD}\n",
    "{HEAD,'tier':'gold'}",
    '{HEAD,"extra":NaN}',
    '{HEAD,"extra":"a\tb"}',
    '{HEAD,"extra":{"a":1,"a":2},"extra":null,"":0}',
    '{HEAD,"Tier":5,"ti\\u0065r":"gold"}',
    '{HEAD,"tier":5}',
    '{HEAD,"tier":true}',
    '{HEAD,"tier":5,"tier":"gold"}',
    '{HEAD,"tier":"gold","tier":null}',
    '{HEAD,"tier":"gold","tier":{"a":1,"a":2}}',
    '{HEAD,"remarks":"{\\"a\\":1} \\ud83d\\udce6\\n","holder_name":"null"}',
    '{HEAD,"parent_id":"7"}',
    '{HEAD,"parent_id":7.0}',
    '{HEAD,"parent_id":7e0}',
    '{HEAD,"parent_id":07}',
    '{HEAD,"parent_id":-0}',
    '{HEAD,"parent_id":-9223372036854775808}',
    '{HEAD,"parent_id":9223372036854775808}',
    '{HEAD,"balance":"-999999999999.99","opened_on":"2024-02-29"}',
    '{HEAD,"balance":"0999999999999.99"}',
    '{HEAD,"balance":12.25}',
    '{HEAD,"balance":"+1.00"}',
    '{HEAD,"balance":"1.00\\n"}',
    '{HEAD,"opened_on":"2025-02-29"}',
    '{HEAD,"SYS_CHANGE_OPERATION":"u"}',
    '{HEAD,"SYS_CHANGE_VERSION":"5","tier":5}',
    '{HEAD,"account_id":null}',
]
_HEAD = '"SYS_CHANGE_VERSION":5,"SYS_CHANGE_OPERATION":"U","account_id":1'
EDGE_CASE_BODIES = [
    pattern and pattern.replace("HEAD", _HEAD) for pattern in _BODY_PATTERNS
]


def write_ledger(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in SCHEMAS as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables whose change logs are skewed towards one key, commit, timestamp and duplicated change.

    Sequence numbers are not in version order, versions range from negative to far above 2**53, deletes carry
    values, some operation codes are invalid, and some timestamps fall in a daylight-saving gap.
    """
    rng = random.Random(seed)
    choice = rng.choice
    boundary_versions = [
        -10_000_001,
        -1,
        0,
        1,
        60_000_000,
        60_000_001,
        75_000_000,
        90_000_000,
        90_000_001,
        2**62 + 1,
    ]
    versions = boundary_versions + rng.sample(range(2, 130_000_000), 500)
    account_ids = [-3, 0, 2**63 - 1, *range(1, 500)]
    depots = ["KEL", "KEL ", "kel", "KÉL", "", "a,1", "￮", "📦"]
    stock_keys = [(depot, sku) for depot in depots for sku in range(-1, 40)]

    def random_timestamp() -> datetime:
        start = choice(
            [
                datetime(2025, 3, 9, 1),
                datetime(2025, 3, 2) + timedelta(days=rng.randrange(32)),
            ]
        )
        return start + timedelta(
            minutes=5 * rng.randrange(200), microseconds=choice([0, 0, 0, 1])
        )

    def skewed_choice(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else choice(other_values)

    def make_account_row(key: int) -> dict:
        optional_fields = {
            "holder_name": choice(["Zoë", "Zoë", "zoë ", ""]),
            "tier": choice(["gold", "gold", "Gold", "gold ", ""]),
            "parent_id": choice([key % 1000 + 1, key, 7, 999, choice(account_ids)]),
            "balance": choice(
                [Decimal("-0.50"), Decimal("0.00"), Decimal("999999999999.99")]
            ),
            "opened_on": choice(
                [date(1, 1, 1), date(2020, 2, 29), date(2020, 3, 1), date(9999, 12, 31)]
            ),
            "remarks": choice(['"quoted"\t\\\n📦 ', "null", "x" * 40_000]),
        }
        fill_rate = choice([0, 0, 0.3, 1])
        return {
            "account_id": key,
            **{
                name: value
                for name, value in optional_fields.items()
                if rng.random() < fill_rate
            },
        }

    def make_stock_row(key: tuple[str, int]) -> dict:
        return {
            "depot_code": key[0],
            "sku_id": key[1],
            "owner_id": skewed_choice(choice([7, None]), account_ids),
            "on_hand": choice([None, 0, 5, 2**31 - 1, -(2**31)]),
            "unit_cost": choice([None, Decimal("0.0001"), Decimal("999999.9999")]),
            "is_blocked": choice([None, True, False]),
        }

    def make_change_log(make_row, hot_key, keys: list) -> list[dict]:
        changes = [
            {
                "change_seq": seq,
                "change_version": skewed_choice(95_000_000, versions),
                "change_op": choice("IIIUUUUUDDDuX"),
                **make_row(skewed_choice(hot_key, keys)),
                "landed_at": skewed_choice(
                    datetime(2025, 3, 9, 2, 30), [random_timestamp()]
                ),
            }
            for seq in [-(2**63), 2**63 - 1, *rng.sample(range(-2000, 2000), 1800)]
        ]
        changes += rng.sample(changes, 100) + [changes[2]] * 700
        rng.shuffle(changes)
        return changes

    def make_device_row() -> dict:
        return {
            **{
                name: choice([None, "", *values * 2])
                for name, values in _DEVICE_TEXTS.items()
            },
            **{name: choice([None, *_BYTES]) for name in _DEVICE_BYTES},
            **{
                name: choice([None, [], rng.choices([None, *values], k=4)])
                for name, values in _DEVICE_LISTS.items()
            },
        }

    def random_offset() -> str | None:
        version = choice(versions)
        edge_cases = [
            None,
            "",
            f" {version}",
            f"{version}\n",
            f"{version}.0",
            str(2**63),
            str(2**63 - 1),
            "+007",
        ]
        return skewed_choice(choice(edge_cases), [str(version)])

    primary_key_options = [
        None,
        "",
        "tier",
        "tier,account_id",
        " account_id , a.b",
        "tier,tier",
        "tier,",
        "Tier",
        "gone",
    ]
    devices = [make_device_row() for _ in range(300)]
    # A deep account hierarchy in which only the top ancestor changes; its descendants never do.
    parent_chain = [
        {"account_id": key, "parent_id": key + 1 if key < 2040 else 7}
        for key in range(2000, 2041)
    ]
    return {
        "account_changes": make_change_log(make_account_row, 7, account_ids),
        "accounts": [
            make_account_row(key) for key in rng.sample([*account_ids, 900, 901], 400)
        ]
        + parent_chain,
        "account_replica": [
            {
                **make_account_row(key),
                "row_version": skewed_choice(choice([None, 95_000_000]), versions),
                "edited_at": choice([None, random_timestamp()]),
            }
            for key in rng.sample([*account_ids, 901, 902], 400)
        ],
        "stock_changes": make_change_log(make_stock_row, ("KEL", 1), stock_keys[20:]),
        "stock_levels": [make_stock_row(key) for key in rng.sample(stock_keys, 250)],
        "commit_log": [
            {
                "change_version": version,
                "committed_at": random_timestamp(),
                "writer_app": choice([None, "", "app", "App"]),
            }
            for version in [
                95_000_000,
                *rng.sample(versions[len(boundary_versions) :], 400),
                *boundary_versions[:6],
            ]
        ],
        "device_changes": [
            {"record_id": -index, **row}
            for index, row in enumerate(devices + rng.choices(devices, k=90))
        ],
        "feed_messages": [
            {
                "message_id": message_id,
                "dbtable": table,
                "received_at": random_timestamp(),
                "body_json": body,
            }
            for message_id, (table, body) in enumerate(
                (table, body)
                for table in ("accounts", "accounts", "Accounts", None)
                for body in EDGE_CASE_BODIES
            )
        ],
        "stream_offsets": [
            {
                "stream_id": stream_id,
                "batch_no": batch_no,
                "offset_json": random_offset(),
                "planned_at": random_timestamp(),
                "finished_at": skewed_choice(None, [random_timestamp()]),
                "rows_read": choice([None, 0, 0, 9]),
            }
            for stream_id in range(120)
            for batch_no in rng.sample(
                range(1000), 300 if stream_id == 0 else rng.randint(1, 6)
            )
        ],
        "tracked_columns": [
            {
                "dbtable": table,
                "field_name": name,
                "field_no": rng.randrange(3),
                "field_type": choice(_TYPES),
                "type_hint": choice([None, "binarylong", "rowid", "logical_time_type"]),
            }
            for table in ("accounts", "", "links", "Links", "a", "b", "c")
            for name in ("tier", "account_id", "a.b", "Zone", "é", "balance")
        ],
        "feed_options": [
            {
                "feed_id": feed_id,
                "jdbc_url": skewed_choice(
                    choice([None, "", " "]), ["jdbc:example:ledger"]
                ),
                "dbtable": choice(
                    [None, "", "accounts", " accounts ", "links", "ACCOUNTS"]
                ),
                "primary_key_columns": choice(primary_key_options),
                "suggested_max_changes": choice(
                    [None, "", "0", "-5", "+250", " 1", "2147483647", "2147483648"]
                ),
            }
            for feed_id in range(200)
        ],
    }
