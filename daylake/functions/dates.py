"""Date arithmetic for job parameters and date columns."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date``, a ``datetime`` or ISO text ``yyyy-MM-dd``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def days_before(run_date: dt.date | str, days: int) -> dt.date:
    """The run date minus a number of days (the export lag, the feed lag)."""
    return as_date(run_date) - dt.timedelta(days=days)


def months_before(run_date: dt.date | str, months: int = 1) -> dt.date:
    """The run date minus calendar months, clamped to the month's last day
    (2024-03-31 minus one month is 2024-02-29)."""
    d = as_date(run_date)
    index = d.year * 12 + (d.month - 1) - months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(d.day, last))


def day_start(day: dt.date | str) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day)


def ts_literal(value: dt.datetime) -> Column:
    """A timestamp literal written as text.  Compared with a timestamp column,
    Spark casts the text to the column's own type (with or without time zone),
    so the column stays uncast and the predicate reaches the scan."""
    return F.lit(value.isoformat(sep=" "))


def on_day(ts: Column | str, day: dt.date | str) -> Column:
    """Half-open range predicate ``day <= ts < day + 1``.

    A range on the raw column (rather than ``to_date(ts) = day``) reaches the
    Parquet and JDBC scans as pushed filters.  Null timestamps never qualify.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    start = day_start(day)
    return (c >= ts_literal(start)) & (c < ts_literal(start + dt.timedelta(days=1)))


def on_or_before_day(ts: Column | str, day: dt.date | str) -> Column:
    """``ts < day + 1``: on or before the given date; nulls never qualify."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c < ts_literal(day_start(day) + dt.timedelta(days=1))


def yyyymmdd(day: dt.date | str) -> str:
    return as_date(day).strftime("%Y%m%d")


def date_from_name(name: Column | str) -> Column:
    """The ``yyyyMMdd`` date in the 8 characters after the first '/' of an
    object name; null when those characters are not a valid date."""
    n = F.col(name) if isinstance(name, str) else name
    pos = F.instr(n, "/")
    stamp = F.when(pos > 0, F.substring(n, pos + 1, 8))
    return F.when(stamp.rlike(r"^\d{8}$"), F.try_to_timestamp(stamp, F.lit("yyyyMMdd")).cast("date"))
