"""Helpers for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.columns import ColumnOrName, as_column

TimestampLike = str | date | datetime


def timestamp_ntz_literal(timestamp: TimestampLike) -> Column:
    """Return a `timestamp_ntz` literal, treating a date as midnight."""
    return F.lit(datetime.fromisoformat(str(timestamp)).isoformat()).cast(
        "timestamp_ntz"
    )


def seconds_interval(seconds: int) -> Column:
    """Return an interval of `seconds` for timestamp arithmetic."""
    return F.make_dt_interval(secs=F.lit(seconds))


def days_interval(days: int) -> Column:
    return F.make_dt_interval(days=F.lit(days))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from `start` to `end`, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def month_key(timestamp: ColumnOrName) -> Column:
    """Return the month as a YYYYMM integer, such as 202403."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
