"""Calendar helpers. Timestamps have no time zone; a date compares as its midnight."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """A date, timestamp or text as a date; text may leave out leading zeros (``2018-1-1``)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    year, month, day = str(value).strip().split("-")
    return dt.date(int(year), int(month), int(day))


def midnight(value) -> dt.datetime:
    """A date (or ISO text) as the timestamp of its midnight."""
    d = as_date(value)
    return dt.datetime(d.year, d.month, d.day)


def ts_literal(value) -> Column:
    """A time-zone-free timestamp literal.

    Built from ISO text, so the session time zone never shifts it.
    """
    if not isinstance(value, dt.datetime):
        value = midnight(value)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def date_key(col: Column) -> Column:
    """The day of a date or timestamp as the integer yyyymmdd."""
    d = F.to_date(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(col: Column) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(col, "MMMM")


def month_start(col: Column) -> Column:
    return F.trunc(F.to_date(col), "month")


def on_days(col: Column, first, last) -> Column:
    """``first <= col < last + 1 day`` as a half-open timestamp range.

    A range on the raw column reaches the Parquet scan as a pushed filter, while
    a formatted day string compared to a literal does not.
    """
    return (col >= ts_literal(first)) & (col < ts_literal(as_date(last) + dt.timedelta(days=1)))


def in_window(col: Column, start, end) -> Column:
    """``start <= col < end``; a missing bound leaves that side open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ts_literal(start))
    if end is not None:
        cond = cond & (col < ts_literal(end))
    return cond
