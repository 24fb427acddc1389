"""Business days and months at a fixed UTC offset, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_OFFSET_HOURS = -3
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def business_day(
    timestamp: Column | str, utc_offset_hours: int = UTC_OFFSET_HOURS
) -> Column:
    """Return the business date of a timestamp."""
    seconds = F.unix_seconds(timestamp) + utc_offset_hours * 3600
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def business_month(
    timestamp: Column | str, utc_offset_hours: int = UTC_OFFSET_HOURS
) -> Column:
    """Return the business month of a timestamp as ``YYYY-MM``."""
    return month_of(business_day(timestamp, utc_offset_hours))


def month_of(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    year_month = F.concat(
        F.year(day).cast("string"), F.lpad(F.month(day).cast("string"), 3, "-0")
    )
    return F.when(has_four_digit_year(day), year_month).otherwise(
        F.date_format(day, "yyyy-MM")
    )


def has_four_digit_year(day: Column | str) -> Column:
    """Check whether a date has a four-digit year, so callers can skip the slow ``date_format``."""
    return F.to_date(day).between("1000-01-01", "9999-12-31")


def month_bounds(
    month: str, utc_offset_hours: int = UTC_OFFSET_HOURS
) -> tuple[datetime, datetime]:
    """Return the start (inclusive) and end (exclusive) of a business month."""
    tz = timezone(timedelta(hours=utc_offset_hours))
    start = datetime.strptime(month, "%Y-%m").replace(tzinfo=tz)
    return start, (start + timedelta(days=31)).replace(day=1)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the time bucket, ``seconds`` wide, that contains a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_units(micros: Column, micros_per_unit: int) -> Column:
    """Convert a duration to whole units using exact integer division."""
    return F.call_function("div", micros, F.lit(micros_per_unit))
