"""Time conversions and calendar parts, all in the session time zone (UTC in our sessions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, exact to the millisecond (no pass through a double)."""
    return F.timestamp_millis(_col(ms))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """The time dimension's calendar parts of a timestamp, as int columns.

    ``day`` is the day of the year; ``weekofyear`` is the ISO 8601 week, which sits beside
    the calendar year (2018-12-31 is week 1 of year 2018); ``weekday`` is 1 for Sunday
    through 7 for Saturday.
    """
    t = _col(ts)
    return {
        "hour": F.hour(t),
        "day": F.dayofyear(t),
        "weekofyear": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": F.dayofweek(t),
    }


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour holding ``ts``."""
    return F.date_trunc("hour", _col(ts))


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from the month of ``earlier`` to the month of ``later``."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")
