"""Wall-clock arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    floor,
    hour,
    lit,
    sequence,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
# Fare gates are read every four hours, and a forecast uses the previous two weeks of history.
SECONDS_PER_PERIOD = 4 * SECONDS_PER_HOUR
PERIODS_PER_DAY = SECONDS_PER_DAY // SECONDS_PER_PERIOD
HISTORY_DAYS = 14

DateLike = dt.date | str
TimestampLike = dt.datetime | str


def as_day(day: DateLike) -> dt.date:
    """Convert a job's day argument to a date. Strings must be exactly ``yyyy-MM-dd``."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(day)):
        raise ValueError(f"a day must be written yyyy-MM-dd, not {day!r}")
    return dt.date.fromisoformat(str(day))


def list_days(start: DateLike, end: DateLike) -> list[dt.date]:
    """List the dates from ``start`` to ``end`` inclusive; empty if ``start`` is after ``end``."""
    start, end = as_day(start), as_day(end)
    return [
        start + dt.timedelta(days=offset) for offset in range((end - start).days + 1)
    ]


def history_window(
    as_of: DateLike, history_days: int = HISTORY_DAYS
) -> tuple[dt.date, dt.date]:
    """Return the first and last date of the lookback window for a forecast on ``as_of``."""
    as_of = as_day(as_of)
    return as_of - dt.timedelta(days=history_days), as_of - dt.timedelta(days=1)


def replace_year(day: dt.date, year: int) -> dt.date:
    """Return the same month and day in ``year``, as :func:`date_in_year` does for a column."""
    return dt.date(
        year, day.month, min(day.day, calendar.monthrange(year, day.month)[1])
    )


def timestamp_ntz_literal(value: DateLike | TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` would read a ``datetime`` as local time."""
    return lit(str(value)).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def within_days(timestamp: Column, start: DateLike, end: DateLike) -> Column:
    """Check that a timestamp is in an inclusive date range. Supports predicate pushdown."""
    end_exclusive = as_day(end) + dt.timedelta(days=1)
    return (timestamp >= timestamp_ntz_literal(as_day(start))) & (
        timestamp < timestamp_ntz_literal(end_exclusive)
    )


def add_seconds(start: Column, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp. A date is treated as the start of that day."""
    return start.cast("timestamp_ntz") + expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01."""
    return seconds_between(timestamp_ntz_literal("1970-01-01"), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return add_seconds(timestamp_ntz_literal("1970-01-01"), seconds)


def period_of_day(timestamp: Column) -> Column:
    """Return the index, 0 to 5, of a timestamp's four-hour period within its day."""
    return floor(hour(timestamp) / (SECONDS_PER_PERIOD // SECONDS_PER_HOUR)).cast("int")


def period_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its four-hour period."""
    return add_seconds(day_of(timestamp), period_of_day(timestamp) * SECONDS_PER_PERIOD)


def calendar_columns(timestamp: Column | str = "datetime") -> dict[str, Column]:
    """Return ``hour`` (0 to 23) and ``day_of_week`` (Monday 0 to Sunday 6) columns."""
    return {"hour": hour(timestamp), "day_of_week": weekday(timestamp)}


def day_range(start: Column, end: Column) -> Column:
    """Build an array of dates from ``start`` to ``end``; null if they are reversed or null."""
    return when(start <= end, sequence(start, end))


def date_in_year(year: int, timestamp: Column) -> Column:
    """Return a timestamp's month and day in ``year``. 29 February falls back to the 28th."""
    return add_months(day_of(timestamp), 12 * (year - F.year(day_of(timestamp))))
