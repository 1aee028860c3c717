"""Tests for JSON message parsing, using Python's JSON parser as the reference."""

from __future__ import annotations

import json
import re
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from rowtide import FeedConfigError
from rowtide.jobs import landing, streams
from rowtide.operators.messages import parse_messages
from tests.compare import to_multiset, select

HEADER = ["SYS_CHANGE_VERSION", "SYS_CHANGE_OPERATION"]


def parse_json_object(body: str | None) -> dict | None:
    try:
        value = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def integer(value) -> int:
    if type(value) is not int or not -(2**63) <= value < 2**63:
        raise ValueError(value)
    return value


def text(value, pattern: str = "(?s).*") -> str:
    if not isinstance(value, str) or not re.fullmatch(pattern, value):
        raise ValueError(value)
    return value


VALUE_READERS = {
    "holder_name": text,
    "tier": text,
    "parent_id": integer,
    "balance": lambda value: Decimal(text(value, r"-?[0-9]{1,12}\.[0-9]{2}")),
    "opened_on": lambda value: date.fromisoformat(
        text(value, "[0-9]{4}-[0-9]{2}-[0-9]{2}")
    ),
    "remarks": text,
}


def expected_parsed_message(body: str | None) -> tuple:
    fields = parse_json_object(body)
    nulls = [None] * 9
    if fields is None:
        return "malformed", *nulls
    version, operation, account_id = map(fields.get, [*HEADER, "account_id"])
    try:
        header = integer(version), text(operation, "[IUD]"), integer(account_id)
    except ValueError:
        return "bad_header", *nulls
    try:
        values = [
            None if fields.get(name) is None else reader(fields[name])
            for name, reader in VALUE_READERS.items()
        ]
    except ValueError:
        return "bad_value", *nulls
    return "ok", *header, *values


def test_parsed_messages_match_strict_json_parser(spark, ledger_dir):
    messages = select(
        "SELECT message_id, body_json FROM feed_messages WHERE dbtable = 'accounts'",
        ledger_dir,
    )
    expected = [
        (message_id, *expected_parsed_message(body)) for message_id, body in messages
    ]
    assert to_multiset(streams.ingest_feed_messages(spark, ledger_dir)) == to_multiset(
        expected
    )


def test_oversized_numbers_are_ignored_in_unknown_fields_and_preserved_in_strings(
    spark,
):
    digits = "12" * 600
    json_fragments = [
        *(
            f'"extra": {number}'
            for number in (
                digits[:1000],
                digits[:1001],
                f"-0.{digits}e+5",
                f"1E{digits}",
            )
        ),
        *(
            f'"extra": {invalid}'
            for invalid in (
                f"0{digits}",
                f"{digits}.",
                f"{digits}-1",
                f"+{digits}",
                f'"{digits}',
            )
        ),
        f'"extra": [{digits}, {{"deeper": {digits}}}], "parent_id": 5',
        f'"remarks": "\\" {digits} \\\\", "extra": {digits}',
        f'"remarks": {json.dumps(chr(10) * 50_000)}, "extra": {[0] * 50_000}, "more": {digits}',
        f'"parent_id": {digits}',
        f'"tier": {digits}',
        f'"account_id": {digits}',
    ]
    bodies = [
        f'{{"{HEADER[0]}": 1, "{HEADER[1]}": "U", "account_id": 2, {fragment}}}'
        for fragment in json_fragments
    ]
    schema = StructType.fromDDL(
        f"{HEADER[0]} bigint, {HEADER[1]} string, account_id bigint, holder_name string, tier string, "
        "parent_id bigint, balance decimal(14,2), opened_on date, remarks string"
    )
    messages = spark.createDataFrame(
        list(enumerate(bodies)), "message_id bigint, body_json string"
    )
    parsed_df = parse_messages(messages, schema, ["account_id"]).drop("body_json")
    assert to_multiset(parsed_df) == to_multiset(
        (message_id, *expected_parsed_message(body))
        for message_id, body in enumerate(bodies)
    )


def test_schema_drift_report_lists_fields_missing_from_catalog(spark, ledger_dir):
    catalog = dict(
        select(
            "SELECT dbtable, list(field_name) FROM tracked_columns GROUP BY 1",
            ledger_dir,
        )
    )
    timestamps_by_field = {}
    for table, received_at, body in select(
        "SELECT dbtable, received_at, body_json FROM feed_messages", ledger_dir
    ):
        if table in catalog:
            for name in set(parse_json_object(body) or {}) - {*HEADER, *catalog[table]}:
                timestamps_by_field.setdefault((table, name), []).append(received_at)
    expected = [
        (*field, len(timestamps), min(timestamps), max(timestamps))
        for field, timestamps in timestamps_by_field.items()
    ]
    assert to_multiset(landing.schema_drift_report(spark, ledger_dir)) == to_multiset(
        expected
    )


def test_validates_binary_array_and_timestamp_ntz_formats(spark):
    header = "SYS_CHANGE_VERSION bigint, SYS_CHANGE_OPERATION string, id int"
    schema = StructType.fromDDL(
        f"{header}, raw binary, counts array<int>, tags array<string>, at timestamp_ntz"
    )
    valid = [
        '"raw":"AP8="',
        '"raw":""',
        '"counts":[1,null]',
        '"tags":[]',
        '"at":"2025-03-01T10:00:00.5"',
    ]
    invalid = [
        '"raw":"AP8"',
        '"raw":1234',
        '"counts":["1"]',
        '"counts":"[1]"',
        '"counts":1',
        '"counts":{}',
        '"tags":[1]',
    ]
    invalid += ['"tags":[["a"]]', '"at":"2025-03-01T10:00:00Z"']
    rows = [
        (
            fragment,
            f'{{"SYS_CHANGE_VERSION":1,"SYS_CHANGE_OPERATION":"I","id":1,{fragment}}}',
        )
        for fragment in valid + invalid
    ]
    messages = spark.createDataFrame(rows, "member string, body_json string")
    statuses = dict(
        parse_messages(messages, schema, ["id"]).select("member", "status").collect()
    )
    assert statuses == dict.fromkeys(valid, "ok") | dict.fromkeys(invalid, "bad_value")
    for unsupported_type in "map<int,int>", "array<array<int>>", "struct<a:int>":
        with pytest.raises(FeedConfigError):
            parse_messages(
                messages,
                StructType.fromDDL(f"{header}, value {unsupported_type}"),
                ["id"],
            )


def test_relay_delivers_device_rows_unchanged_and_exactly_once(
    spark, ledger_dir, configure, tmp_path
):
    def try_parse(value, pattern, convert):
        try:
            return convert(text(value, pattern))
        except ValueError:
            return None

    def try_parse_array(values, pattern, convert):
        return values and [try_parse(value, pattern, convert) for value in values]

    date_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    timestamp_pattern = date_pattern + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    expected = {}
    columns = "change_version, change_op, device_id, record_id, seen_at, flag_bits, firmware, tag_list"
    for record in select(
        f"SELECT {columns}, tariffs, service_dates, alarm_times FROM device_changes",
        ledger_dir,
    ):
        (
            version,
            op,
            device_id,
            record_id,
            seen_at,
            *passthrough,
            tariffs,
            dates,
            alarms,
        ) = record
        header = [
            try_parse(version, "[0-9]{1,18}", int),
            try_parse(op, "[IUD]", str),
            try_parse(device_id, "[0-9]{1,18}", int),
        ]
        if None not in header:
            expected[record_id] = [
                *header,
                record_id,
                try_parse(seen_at, timestamp_pattern, datetime.fromisoformat),
                *passthrough,
            ] + [
                try_parse_array(tariffs, r"-?[0-9]{1,10}\.[0-9]{2}", Decimal),
                try_parse_array(dates, date_pattern, date.fromisoformat),
                try_parse_array(
                    alarms,
                    timestamp_pattern,
                    lambda value: datetime.fromisoformat(value).replace(tzinfo=UTC),
                ),
            ]

    configure("spark.sql.session.timeZone", "America/New_York")
    streams.typed_message_relay(spark, ledger_dir, str(tmp_path))
    received = (
        streams.typed_message_relay(spark, ledger_dir, str(tmp_path))
        .orderBy("record_id")
        .toArrow()
        .to_pylist()
    )
    assert [list(row.values()) for row in received] == [
        row for _, row in sorted(expected.items())
    ]
