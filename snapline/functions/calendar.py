"""Weekly calendar arithmetic.  Weekdays count Monday = 0, as the feeds do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_on_or_after(d: Column | str, weekday: Column | str | int) -> Column:
    """First date on or after ``d`` that falls on ``weekday``."""
    wd = F.lit(weekday) if isinstance(weekday, int) else _col(weekday)
    return F.date_add(_col(d), F.pmod(wd - F.weekday(_col(d)), F.lit(7)).cast("int"))


def next_after(d: Column | str, weekday: Column | str | int) -> Column:
    """First date strictly after ``d`` that falls on ``weekday`` (``d`` + 7 when on it)."""
    wd = F.lit(weekday) if isinstance(weekday, int) else _col(weekday)
    return F.date_add(_col(d), (F.pmod(wd - F.weekday(_col(d)) + F.lit(6), F.lit(7)) + 1).cast("int"))


def weekly_dates(start: Column | str, end: Column | str) -> Column:
    """Array of ``start``, ``start`` + 7 days, ... up to ``end`` inclusive.

    Empty (not an error) when ``start`` is after ``end``; null when either is null.
    """
    s, e = _col(start), _col(end)
    return F.when(s.isNull() | e.isNull(), F.lit(None)).when(
        s <= e, F.sequence(s, e, F.expr("INTERVAL 7 DAYS"))
    ).otherwise(F.array().cast("array<date>"))
