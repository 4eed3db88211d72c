"""Epoch-millisecond conversions and calendar parts.

All conversions produce ``timestamp_ntz`` values holding the UTC wall clock,
computed by interval arithmetic from the epoch.  They give the same result
whatever the session time zone is, and every calendar part taken from them is
a UTC part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ts) -> Column:
    """UTC timestamp of epoch milliseconds, the milliseconds kept."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.001' SECOND") * _col(ts)


def epoch_ms_to_second(ts) -> Column:
    """UTC timestamp of epoch milliseconds integer-divided by 1000 (whole seconds)."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '1' SECOND") * F.floor(_col(ts) / F.lit(1000)).cast("long")


def timestamp_to_date(t) -> Column:
    """The calendar date of a timestamp; the time of day is dropped."""
    return F.to_date(_col(t))


def calendar_parts(t) -> dict[str, Column]:
    """hour, day of month, ISO-8601 week, month and calendar year of ``t``.

    The year is the calendar year, so 2018-12-31 is week 1 of year 2018.
    """
    t = _col(t)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
    }


def weekday_as(t, style: str) -> Column:
    """Day of week in one of three forms.

    ``"name"``: full English name, 'Sunday' to 'Saturday'.
    ``"sunday0"``: text '0' for Sunday up to '6' for Saturday.
    ``"sunday1"``: integer 1 for Sunday up to 7 for Saturday.
    """
    t = _col(t)
    if style == "name":
        return F.date_format(t, "EEEE")
    if style == "sunday0":
        return (F.dayofweek(t) - 1).cast("string")
    if style == "sunday1":
        return F.dayofweek(t)
    raise ValueError(f"unknown weekday style {style!r}")
