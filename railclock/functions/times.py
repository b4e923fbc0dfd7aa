"""Delays, durations and calendar parts of wall-clock timestamps.

All expressions are independent of the session time zone and ignore DST transitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from railclock.functions.columns import ColumnOrName, as_column
from railclock.schemas import LATE_THRESHOLDS


def interval_minutes(interval: ColumnOrName) -> Column:
    """Convert a day-time interval to signed, fractional minutes."""
    return as_column(interval).cast("decimal(18,6)").cast("double") / 60


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes elapsed from ``start`` to ``end``.

    The timestamps are subtracted directly: ``timestamp_diff`` would convert them using the session
    time zone and shift those that fall in a DST transition.
    """
    return interval_minutes(as_column(end) - as_column(start))


def delay_minutes(scheduled: ColumnOrName, observed: ColumnOrName) -> Column:
    """Return the delay in minutes; negative when early."""
    return duration_minutes(scheduled, observed)


def whole_delay_seconds(scheduled: ColumnOrName, observed: ColumnOrName) -> Column:
    """Return the delay in seconds, truncated toward zero so that sums are exact."""
    return (as_column(observed) - as_column(scheduled)).cast("bigint")


def late_flags(
    delay: ColumnOrName, thresholds: Sequence[int] = LATE_THRESHOLDS
) -> dict[str, Column]:
    """Return one ``late_N`` flag per threshold, true for a delay of at least N minutes."""
    delay = as_column(delay)
    return {f"late_{minutes}": delay >= minutes for minutes in thresholds}


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Extract the month, ISO week number and weekday (Monday is 0) from a date."""
    date = as_column(date)
    return {
        "month": F.month(date),
        "iso_week": F.weekofyear(date),
        "weekday": F.weekday(date),
    }


def iso_year(date: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, which can differ from the calendar year near New Year."""
    return F.extract(F.lit("YEAROFWEEK"), date)


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the wall-clock hour, from 0 to 23."""
    return F.hour(timestamp)


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour; unlike ``date_trunc``, this returns ``timestamp_ntz``."""
    timestamp = as_column(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
