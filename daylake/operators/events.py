"""Row filters and derived columns over event tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daylake.functions.dates import day_start, days_before, months_before, on_day, on_or_before_day, ts_literal

# The daily export runs two days after the event day: rows that load later
# than that are not part of the day's export.
EXPORT_LAG_DAYS = 2


def export_day(run_date: dt.date | str, lag_days: int = EXPORT_LAG_DAYS) -> dt.date:
    return days_before(run_date, lag_days)


def derive_partition_date(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``partition_date``: the calendar date of the event timestamp."""
    return df.withColumn("partition_date", F.to_date(F.col(ts)))


def filter_event_day(df: DataFrame, day: dt.date | str, ts: str = "timestamp") -> DataFrame:
    """Rows whose timestamp falls on ``day``; null timestamps never qualify."""
    return df.where(on_day(ts, day))


def filter_load_day(df: DataFrame, run_date: dt.date | str, column: str = "data_date") -> DataFrame:
    """Rows loaded exactly at midnight of the run date.  A load stamp with a
    time of day does not match, as the load day is compared untruncated."""
    return df.where(F.col(column) == ts_literal(day_start(run_date)))


def filter_midnight_loads(df: DataFrame, column: str = "data_date") -> DataFrame:
    """Rows whose load stamp is exactly midnight of its day."""
    return df.where(F.col(column) == F.date_trunc("day", F.col(column)))


def filter_not_null(df: DataFrame, column: str = "site") -> DataFrame:
    """Drop rows with a null value; empty text is kept."""
    return df.where(F.col(column).isNotNull())


def expired(ts: Column | str, run_date: dt.date | str, months: int = 1, mode: str = "exact") -> Column:
    """Predicate of rows removed by retention.

    ``exact`` removes the single day one calendar month before the run date;
    ``through`` removes that day and everything before it.  Rows with a null
    timestamp are never removed.
    """
    cutoff = months_before(run_date, months)
    if mode == "exact":
        pred = on_day(ts, cutoff)
    elif mode == "through":
        pred = on_or_before_day(ts, cutoff)
    else:
        raise ValueError(f"unknown retention mode {mode!r}")
    return F.coalesce(pred, F.lit(False))


def apply_retention(df: DataFrame, run_date: dt.date | str, months: int = 1, mode: str = "exact",
                    ts: str = "timestamp") -> DataFrame:
    """The rows that survive retention (see ``expired``)."""
    return df.where(~expired(ts, run_date, months, mode))


def visitors_only(df: DataFrame, column: str = "track_id") -> DataFrame:
    return df.where(F.col(column).isNotNull())


def with_event_day(df: DataFrame, ts: str = "timestamp", name: str = "day") -> DataFrame:
    """Add the event date and drop rows without a timestamp."""
    return df.where(F.col(ts).isNotNull()).withColumn(name, F.to_date(F.col(ts)))
