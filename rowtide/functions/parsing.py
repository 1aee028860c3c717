"""Strict parsing of raw strings and bytes into typed values.

Spark's casts are lenient: they accept '2025' as a date, 'yes' as true and '2.5f' as a number. These parsers
accept only the standard format for each type and return null otherwise. None of them trims its input,
raises on a malformed value, or depends on the session time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    length,
    lit,
    right,
    to_utc_timestamp,
    try_to_binary,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_FLOAT = rf"{_DECIMAL}(?:[eE]{_INTEGER})?"
_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,9})?"
_OFFSET = r"(?:Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00))"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this doesn't allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_boolean(text: Column) -> Column:
    """Parse 'true' or '1' as true and 'false' or '0' as false, ignoring ASCII case."""
    return when(full_match(text, "(?i)true|1"), True).when(
        full_match(text, "(?i)false|0"), False
    )


def parse_integer(text: Column, data_type: DataType | str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Return null if the value is out of range for the type."""
    return when(full_match(text, _INTEGER), text.try_cast(data_type))


def parse_float(text: Column, data_type: DataType | str = "double") -> Column:
    """Parse decimal or scientific notation to the nearest value of the type. Return null on overflow."""
    value = text.try_cast(data_type)
    return when(full_match(text, _FLOAT) & (F.abs(value) < float("inf")), value)


def parse_decimal(text: Column, data_type: DataType | str) -> Column:
    """Parse decimal notation, rounding once to the type's scale with HALF_UP (ties away from zero)."""
    return when(full_match(text, _DECIMAL), text.try_cast(data_type))


def decimal_status(text: Column, precision: int, scale: int) -> Column:
    """Classify the outcome of `parse_decimal` as missing, malformed, overflow, rounded or exact."""
    return (
        when(text.isNull(), "missing")
        .when(~full_match(text, _DECIMAL), "malformed")
        .when(text.try_cast(f"decimal({precision},{scale})").isNull(), "overflow")
        .when(text.rlike(rf"\.[0-9]{{{scale}}}0*[1-9]"), "rounded")
        .otherwise("exact")
    )


def parse_date(text: Column) -> Column:
    """Parse a valid Gregorian date in yyyy-MM-dd format, for years 0001 to 9999."""
    return when(full_match(text, _DAY), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-dd[ T]HH:mm:ss with an optional fraction (truncated to microseconds) and offset (default UTC)."""
    pattern = f"{_DAY}[ T]{_TIME}"
    zoned = when(full_match(text, pattern), concat(text, lit("Z"))).when(
        full_match(text, pattern + _OFFSET), text
    )
    return zoned.try_cast("timestamp_ltz")


def parse_clock_time(text: Column) -> Column:
    """Parse a `timestamp_ntz` in the same format as `parse_timestamp`, except that no offset is allowed."""
    return when(full_match(text, f"{_DAY}[ T]{_TIME}"), text.try_cast("timestamp_ntz"))


def parse_base64(text: Column) -> Column:
    """Decode standard Base64. The input must be padded and contain no line breaks."""
    is_padded = full_match(text, "[A-Za-z0-9+/]*={0,2}") & (length(text) % 4 == 0)
    return when(is_padded, try_to_binary(text, lit("base64")))


def parse_time_of_day(text: Column, time_zone: str = "UTC") -> Column:
    """Parse HH:mm:ss with an optional fraction as a timestamp on 1970-01-01 in `time_zone`.

    An unknown time zone is a configuration error rather than bad data, so it fails the query.
    """
    timestamp = concat(lit("1970-01-01 "), text, lit("Z")).try_cast("timestamp_ltz")
    return when(full_match(text, _TIME), to_utc_timestamp(timestamp, time_zone))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string as the given scalar type by dispatching to that type's parser."""
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return parse_boolean(text)
        case IntegralType():
            return parse_integer(text, data_type)
        case DecimalType():
            return parse_decimal(text, data_type)
        case FloatType() | DoubleType():
            return parse_float(text, data_type)
        case DateType():
            return parse_date(text)
        case TimestampType():
            return parse_timestamp(text)
        case TimestampNTZType():
            return parse_clock_time(text)
        case BinaryType():
            return parse_base64(text)
    raise ValueError(f"text can't be read as {data_type.simpleString()}")


def big_endian_long(data: Column) -> Column:
    """Decode the low 64 bits of an unsigned big-endian integer as a signed bigint. Return 0 for empty input."""
    hex_digits = right(concat(lit("0"), F.hex(data)), lit(16))
    return conv(hex_digits, 16, -10).cast("bigint")


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they aren't valid UTF-8."""
    return try_validate_utf8(data.cast("string"))
