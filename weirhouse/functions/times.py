"""UTC timestamp arithmetic and parsing, independent of the session time zone."""

import re
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Strict yyyy-MM-dd. Year 0000 is rejected because the calendar has no year 0.
_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?+"
_ISO_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def add_duration(instant: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Unlike a SQL interval, this is unaffected by DST."""
    return timestamp_micros(unix_micros(instant) + to_micros(duration))


def floor_timestamp(instant: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    epoch_micros = unix_micros(instant)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(period))))


def get_period_index(instant: Column | str, period: timedelta) -> Column:
    """Return the index of a timestamp's epoch-aligned period, which is negative before 1970."""
    return call_function(
        "div", unix_micros(floor_timestamp(instant, period)), lit(to_micros(period))
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(get_period_index(instant, DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return timestamp_micros(unix_date(day).cast("bigint") * to_micros(DAY))


def is_on_day(column: str, day: date) -> Column:
    """Check whether a timestamp falls on a UTC date, using a range predicate for data skipping."""
    midnight = datetime.combine(day, time(), UTC)
    return (col(column) >= midnight) & (col(column) < midnight + DAY)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for any other format.

    A ``T`` separator, fractional seconds, and ``Z`` or an offset are each optional. Spark's cast
    alone is too lenient: it assumes today's date for a bare time and reads a long number as a year.
    """
    utc_string = when(text.rlike(rf"{_ISO_TIME}\z"), concat(text, lit("Z")))
    return utc_string.when(text.rlike(rf"{_ISO_TIME}{_ISO_ZONE}\z"), text).try_cast(
        "timestamp"
    )


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse a string as a UTC timestamp using a pattern with no time zone; null on mismatch.

    If the pattern has only numeric fields and separators, each letter matches exactly one ASCII
    digit.
    """
    instant = try_to_timestamp(concat(text, lit("Z")), lit(f"{pattern}X"))
    if not re.fullmatch(r"((yyyy|MM|dd|HH|mm|ss)(?!\2)|[ ./:-])+", pattern):
        return instant
    format_regex = re.sub(
        "[A-Za-z]", "[0-9]", re.escape(pattern).replace("yyyy", "(?!0000)yyyy")
    )
    return when(text.rlike(rf"^{format_regex}\z"), instant)


def parse_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))
