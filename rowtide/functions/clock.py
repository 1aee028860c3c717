"""Arithmetic on `timestamp_ntz` columns that is independent of the session time zone.

`date_trunc` and `timestampdiff` convert through the session time zone, which shifts wall-clock times that
fall in a daylight saving time gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, hour, make_dt_interval, unix_date


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`; negative if `end` is earlier."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds from 1970-01-01 00:00 to `timestamp`."""
    return micros_between(_epoch(), timestamp)


def epoch_hours(timestamp: Column) -> Column:
    """Return the hours from 1970-01-01 00:00 to `timestamp` truncated to the hour."""
    return unix_date(timestamp.cast("date")).cast("bigint") * 24 + hour(timestamp)


def hour_start(epoch_hour: Column) -> Column:
    """Convert an `epoch_hours` value to the timestamp at the start of that hour."""
    return _epoch() + make_dt_interval(hours=epoch_hour.cast("int"))
