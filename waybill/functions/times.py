"""Column expressions for ``timestamp_ntz`` values. None of them depends on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel valid-to timestamp that marks a dimension row as current.
END_OF_TIME = datetime(2099, 12, 31)


def instant(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the given day."""
    return datetime.combine(day, time.min)


def is_in_date_range(ts: Column, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp is in an inclusive date range, in a form that allows Parquet row group pruning."""
    return (ts >= instant(start_of_day(first_day))) & (
        ts < instant(start_of_day(last_day + timedelta(days=1)))
    )


def settlement_period(ts: Column | str) -> list[Column]:
    """Return the ``settlement_year`` and ``settlement_month`` columns for a timestamp or date."""
    return [F.year(ts).alias("settlement_year"), F.month(ts).alias("settlement_month")]


def month_start(ts: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(ts.cast("date"), "month")


def hour_of_week(ts: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167."""
    return F.weekday(ts) * 24 + F.hour(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / 60_000_000


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(ts.cast("string"), ".", 1)
