"""Timestamps and date keys. Source timestamps are naive and ignore the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit

from tillhouse.catalog import TIMESTAMP

# Timestamps outside these years are treated as sentinel values, such as 9999-12-31.
MIN_SUPPORTED_YEAR = 1678
MAX_SUPPORTED_YEAR = 2261

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def readable_time(name: str) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` timestamp; null if invalid or out of range."""
    return expr(f"""
        CASE WHEN `{name}` RLIKE r'{_TIMESTAMP_PATTERN}'
              AND `{name}` >= '{MIN_SUPPORTED_YEAR}' AND `{name}` < '{MAX_SUPPORTED_YEAR + 1}'
             THEN try_cast(`{name}` AS {TIMESTAMP})
        END""")


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would shift it by the system time zone."""
    return lit(timestamp and timestamp.isoformat(" ")).cast(TIMESTAMP)


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal with microsecond precision."""
    return expr(f"CAST(CAST(`{end}` - `{start}` AS INTERVAL SECOND) AS decimal(18,6))")


def whole_days_between(start: str, end: str) -> Column:
    """Return the 24-hour days from `start` to `end`, floored: -12 hours is -1, +12 hours is 0."""
    return floor(seconds_between(start, end).cast("double") / 86_400).cast("int")


def date_key(name: str) -> Column:
    """Convert a date or timestamp column to an integer yyyymmdd date key."""
    return expr(f"year(`{name}`) * 10000 + month(`{name}`) * 100 + day(`{name}`)")


def key_of_day(day: date) -> int:
    """Convert a Python date to an integer yyyymmdd date key."""
    return day.year * 10000 + day.month * 100 + day.day


def date_from_key(name: str) -> Column:
    """Convert a yyyymmdd date key to a date."""
    return expr(
        f"make_date(`{name}` DIV 10000, `{name}` DIV 100 % 100, `{name}` % 100)"
    )


def month_start_from_key(name: str) -> Column:
    """Return the first day of the month for a yyyymmdd date key."""
    return expr(f"make_date(`{name}` DIV 10000, `{name}` DIV 100 % 100, 1)")


def month_start_from_timestamp(name: str) -> Column:
    """Return the first day of the month for a timestamp."""
    return expr(f"trunc(CAST(`{name}` AS date), 'month')")


def month_index(name: str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return expr(f"year(`{name}`) * 12 + month(`{name}`) - 1")
