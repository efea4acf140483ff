"""Date and time expressions that do not depend on the session time zone."""

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, to_date, trunc


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a TIMESTAMP_NTZ literal, which allows predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def in_date_range(column: str, start: date, end: date | None = None) -> Column:
    """Check if a date or TIMESTAMP_NTZ is in an inclusive date range, with an optional ``end``."""
    start_filter = col(column) >= start
    return (
        start_filter
        if end is None
        else start_filter & (col(column) < end + timedelta(1))
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(day), "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(day), "month")


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=monthrange(day.year, day.month)[1])


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds between two TIMESTAMP_NTZ values."""
    return (end - start).cast("long")


def time_bucket(timestamp: Column, minutes: int) -> Column:
    """Return the index of the ``minutes``-minute bucket containing a TIMESTAMP_NTZ value."""
    return floor(seconds_between(start_of_day(date.min), timestamp) / (minutes * 60))
