"""Date helpers shared by the checks.

All checks take an explicit ``as_of`` date instead of reading a clock, so a run
is reproducible and every query of one run agrees on "today".
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = _dt.date | str

# Full English weekday names, Monday first, as used by report schedules.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def to_date(value: DateLike) -> _dt.date:
    """Normalise a ``datetime.date`` or ISO ``YYYY-MM-DD`` string to a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def previous_day(value: DateLike, days: int = 1) -> _dt.date:
    """The calendar day ``days`` before ``value`` (2024-03-01 -> 2024-02-29)."""
    return to_date(value) - _dt.timedelta(days=days)


def date_range(start: DateLike, end: DateLike) -> list[_dt.date]:
    """Every calendar date from ``start`` to ``end``, both included."""
    lo, hi = to_date(start), to_date(end)
    return [lo + _dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def weekday_name(value: DateLike) -> str:
    """Full English weekday name with a capital first letter ('Tuesday')."""
    return WEEKDAY_NAMES[to_date(value).weekday()]


def weekday_name_col(col: Column) -> Column:
    """Full weekday name of a date column; Spark's ``dayname`` gives 'Tue'."""
    return F.date_format(col, "EEEE")


def date_stamp_col(col: Column) -> Column:
    """Zero-padded ``YYYY-MM-DD`` text of a date column."""
    return F.date_format(col, "yyyy-MM-dd")


def lit_date(value: DateLike) -> Column:
    """A DateType literal."""
    return F.lit(to_date(value))
