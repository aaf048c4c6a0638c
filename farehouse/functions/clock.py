"""Arithmetic on timezone-naive timestamps (TIMESTAMP_NTZ).

Trip timestamps have no time zone. Several Spark functions convert such values through the session
time zone, shifting those that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, timestamp_add, trim, when

from farehouse.schema import DROPOFF, PICKUP

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Load timestamps use UTC so that they stay in order when daylight saving time ends.
UTC_NOW_SQL = f"timestampadd(MICROSECOND, unix_micros(current_timestamp()), {_EPOCH})"

# Matches a date, a space or T separator, and a time with up to six fractional digits.
_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]"
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})? *\z"
)


def utc_now() -> Column:
    """Return the query start time as a TIMESTAMP_NTZ in UTC."""
    return expr(UTC_NOW_SQL)


def to_utc_ntz(time_col: str) -> Column:
    """Convert a timezone-aware timestamp column to TIMESTAMP_NTZ in UTC."""
    return expr(f"timestampadd(MICROSECOND, unix_micros(`{time_col}`), {_EPOCH})")


def to_micros(time_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to microseconds since the epoch."""
    return expr(f"(`{time_col}` - {_EPOCH}) DIV {_MICROSECOND}")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to TIMESTAMP_NTZ."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def floor_to_interval(micros: Column, interval_micros: int) -> Column:
    """Round epoch microseconds down to a multiple of `interval_micros`, even if negative."""
    return micros - pmod(micros, lit(interval_micros))


def trip_duration_micros() -> Column:
    """Return the trip duration in microseconds."""
    return expr(f"({DROPOFF} - {PICKUP}) DIV {_MICROSECOND}")


def trip_duration_minutes() -> Column:
    """Return the trip duration in fractional minutes."""
    return trip_duration_micros() / MICROS_PER_MINUTE


def parse_timestamp(text: Column) -> Column:
    """Parse a string as TIMESTAMP_NTZ; null unless it has a valid date and a complete time."""
    return when(text.rlike(_TIMESTAMP_PATTERN), trim(text).try_cast("timestamp_ntz"))
