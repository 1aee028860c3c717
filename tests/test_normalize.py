"""Tests for type conversion of raw string and binary columns. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit, unix_micros
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from rowtide.jobs import landing
from rowtide.operators.normalize import (
    BINARY_LONG,
    ROW_ID,
    TIME_OF_DAY,
    UnsupportedTypeError,
    convert_column,
    ingest_records,
)
from tests.compare import to_multiset

MICROS_PER_HOUR = 3_600_000_000

# Expected timestamps are in microseconds since the Unix epoch.
CONVERSIONS = [
    (BooleanType(), None, {" TRUE ": True, "0": False, "yes": None, "": None}),
    (
        ByteType(),
        None,
        {"-128": -128, "+007": 7, "128": None, "1.0": None, "7\n": None},
    ),
    (
        FloatType(),
        None,
        {".5": 0.5, "16777217": 16777216.0, "1e39": None, "NaN": None, "2.5f": None},
    ),
    (
        DecimalType(4, 2),
        None,
        {
            "2.675": Decimal("2.68"),
            "-0.005": Decimal("-0.01"),
            "99.995": None,
            "1e1": None,
        },
    ),
    (
        DateType(),
        None,
        {
            "1582-10-10": date(1582, 10, 10),
            "2025-02-29": None,
            "2025-3-1": None,
            "2025": None,
        },
    ),
    (
        TimestampType(),
        None,
        {
            "1970-01-01T00:00:00.0000019": 1,
            "1970-01-01 00:00:00-01:00": MICROS_PER_HOUR,
            "now": None,
        },
    ),
    (
        TimestampType(),
        TIME_OF_DAY,
        {
            "00:00:00": 3 * MICROS_PER_HOUR,
            "22:00:00": 25 * MICROS_PER_HOUR,
            "24:00:00": None,
        },
    ),
    (
        LongType(),
        BINARY_LONG,
        {
            b"": 0,
            b"\x01\x02": 258,
            b"\xff" * 8: -1,
            b"\x01" + b"\xff" * 7 + b"\xfe": -2,
        },
    ),
    (StringType(), ROW_ID, {b"": "", " é".encode(): " é", b"\xff": None}),
]


@pytest.mark.parametrize(("data_type", "hint", "expected"), CONVERSIONS)
def test_conversion_is_strict_and_preserves_nulls(spark, data_type, hint, expected):
    field = StructField("landed", data_type, metadata={hint: True} if hint else {})
    converted_col = convert_column(field, zone="-03:00")
    raw_df = spark.range(1).select(explode(lit([*expected, None])).alias("landed"))
    rows = raw_df.select(
        unix_micros(converted_col)
        if isinstance(data_type, TimestampType)
        else converted_col
    ).collect()
    assert [converted for (converted,) in rows] == [*expected.values(), None]


@pytest.mark.parametrize(
    "field",
    [
        StructField("nested", ArrayType(ArrayType(IntegerType()))),
        StructField("packed", ArrayType(LongType()), metadata={BINARY_LONG: True}),
        StructField("pairs", MapType(StringType(), StringType())),
        StructField("span", DayTimeIntervalType()),
    ],
)
def test_rejects_unsupported_types_before_reading_input(spark, tmp_path, field):
    with pytest.raises(UnsupportedTypeError, match=field.name):
        landing.land_typed_changes(
            spark, str(tmp_path / "nowhere"), StructType([field])
        )


def test_ingest_casts_valid_records_quarantines_invalid_and_deduplicates(
    spark, tmp_path
):
    def ingest(rows: list[tuple]) -> dict[int, str]:
        raw_schema = "record_id long, change_version string, change_op string, item string, units string"
        target_schema = StructType().add("item", "long").add("units", "integer")
        report = ingest_records(
            spark.createDataFrame(rows, raw_schema),
            target_schema,
            ["item"],
            table_path,
            quarantine_path,
        )
        return dict(report.select("record_id", "status").collect())

    table_path = f"{tmp_path}/table"
    quarantine_path = f"{tmp_path}/quarantine"
    first_batch = [
        (2, "5", "U", "1", "many"),
        (1, "5", "U", "1", "many"),
        (3, "5", "u", "1", " 4"),
    ]
    assert ingest(first_batch) == {1: "landed", 2: "repeat", 3: "bad_op"}
    second_batch = [(4, "5", "U", "1", "many"), (5, " 6", "I", "2", "4")]
    assert ingest(first_batch + second_batch) == {
        1: "landed",
        2: "repeat",
        3: "bad_op",
        4: "repeat",
        5: "landed",
    }
    assert to_multiset(
        spark.read.parquet(table_path).drop("_fingerprint")
    ) == to_multiset([(1, 5, "U", 1, None), (5, 6, "I", 2, 4)])
    assert to_multiset(spark.read.parquet(quarantine_path)) == to_multiset(
        [(3, "5", "u", "1", " 4", "bad_op")]
    )
