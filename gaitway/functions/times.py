"""Timestamp conversions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaitway.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
NANOS_PER_MILLI = 1_000_000
NANOS_PER_SECOND = 1_000_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def event_time(time_ns: Column) -> Column:
    """Convert epoch nanoseconds, via floating-point seconds, to the event timestamp used for windowing.

    A double resolves about 240 ns at current dates, so a reading just before a window boundary rounds up to it.
    """
    return F.timestamp_micros(F.floor(time_ns / NANOS_PER_SECOND * MICROS_PER_SECOND))


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length between the epoch and the timestamp."""
    return floor_div(F.unix_seconds(timestamp), seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def period_start_from_nanos(time_ns: Column, seconds: int) -> Column:
    """Round epoch nanoseconds down to a timestamp at a multiple of ``seconds``, without converting to double."""
    return F.timestamp_seconds(floor_div(time_ns, seconds * NANOS_PER_SECOND) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def end_of_day(day: date) -> Column:
    """Return the exclusive end of a UTC date as a constant timestamp suitable for predicate pushdown."""
    return F.timestamp_seconds(
        (F.unix_date(F.lit(day)).cast("long") + 1) * SECONDS_PER_DAY
    )


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def from_utc_ntz(wall_clock_time: Column) -> Column:
    """Convert a UTC wall-clock time (string or ``timestamp_ntz``) to a timestamp, or null if it is invalid."""
    return F.concat(wall_clock_time.cast("string"), F.lit("Z")).try_cast("timestamp")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return to_utc_ntz(period_start(timestamp, 1)).cast("string")


def parse_utc(text: Column) -> Column:
    """Parse the output of :func:`format_utc`, returning null for other formats and invalid timestamps."""
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), from_utc_ntz(text))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)
