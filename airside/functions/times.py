"""Arithmetic on airport wall-clock times (``timestamp_ntz``).

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts any
timestamp that falls in a daylight-saving gap. These functions are independent of that time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    expr,
    lit,
    minute,
    month,
    unix_date,
    weekday,
    year,
)

from airside.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed whole microseconds from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed fractional minutes from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the epoch, for bucketing and for exact sums of durations."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def add_minutes(timestamp: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Add a signed number of minutes to a timestamp."""
    return as_column(timestamp) + expr("INTERVAL 1 MINUTE") * as_column(minutes)


def add_hours(timestamp: ColumnOrName, hours: ColumnOrName) -> Column:
    """Add a signed number of hours to a timestamp."""
    return as_column(timestamp) + expr("INTERVAL 1 HOUR") * as_column(hours)


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(timestamp: ColumnOrName) -> Column:
    """Return midnight at the start of the day for a date or timestamp."""
    return date_of(timestamp).cast("timestamp_ntz")


def hour_slot(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(start_of_day(timestamp), F.hour(timestamp))


def quarter_hour_slot(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the quarter hour."""
    return add_minutes(
        start_of_day(timestamp),
        F.hour(timestamp) * 60 + minute(timestamp) - minute(timestamp) % 15,
    )


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return whole hours since the epoch, rounded down."""
    return unix_date(date_of(timestamp)) * HOURS_PER_DAY + F.hour(timestamp)


def epoch_hour_ceil(end: ColumnOrName) -> Column:
    """Return the first epoch hour after an interval whose exclusive end is ``end``."""
    return epoch_hour(as_column(end) - expr("INTERVAL 1 MICROSECOND")) + 1


def epoch_hour_to_timestamp(hour: ColumnOrName) -> Column:
    """Return the start timestamp of an epoch hour; the inverse of :func:`epoch_hour`."""
    return add_hours(timestamp_literal(EPOCH), hour)


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week containing a date or timestamp."""
    day = date_of(timestamp)
    return date_sub(day, weekday(day))


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(day) * 12 + month(day)


def operating_date() -> Column:
    """Return a flight's scheduled departure date, falling back to its scheduled arrival date."""
    return date_of(coalesce("std", "sta"))
