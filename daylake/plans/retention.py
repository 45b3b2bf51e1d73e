"""Retention of source event rows.

Rows dated one calendar month before the run date (``exact``), or on and before that date
(``through``), expire.  Event tables are stored by event day, so expiry empties whole
partitions and neither reads nor rewrites any other row.  Rows without a timestamp have a
partition of their own and never expire.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daylake.operators.events import derive_partition_date, expired
from daylake.plans.removal import remove_days
from daylake.session import work_dir
from daylake.sinks.files import PARTITION_COLUMN, write_partitioned
from daylake.sources.lake import lake_folder
from daylake.sources.tables import EVENT_TABLES, TableSource

SAMPLE_RETENTION_DATE = dt.date(2024, 2, 15)


def store_events(source, store: str, tables=EVENT_TABLES) -> str:
    """Store all rows of the event tables by event day, with unchanged columns; returns ``store``."""
    for table in tables:
        write_partitioned(derive_partition_date(source.read(table)), f"{store.rstrip('/')}/{lake_folder(table)}", "replace", rebalance=True)
    return store


def expire_stored(spark: SparkSession, store: str, run_date: dt.date | str, mode: str = "exact",
                  tables=EVENT_TABLES) -> DataFrame:
    """Delete expired rows from the tables in ``store``; returns ``table, expired, kept``."""
    gone = expired(PARTITION_COLUMN, run_date, mode=mode)
    counts = [(table, *remove_days(spark, f"{store.rstrip('/')}/{lake_folder(table)}", gone)) for table in tables]
    return spark.createDataFrame(counts, "table string, expired bigint, kept bigint")


def expire_source_day(spark: SparkSession, root: str, run_date=SAMPLE_RETENTION_DATE, store: str | None = None) -> DataFrame:
    """Store the event tables and delete the single day one calendar month before the run date."""
    store = store_events(TableSource(spark, root), store or work_dir(spark, "events"))
    return expire_stored(spark, store, run_date, "exact")


def expire_source_through(spark: SparkSession, root: str, run_date=SAMPLE_RETENTION_DATE, store: str | None = None) -> DataFrame:
    """Store the event tables and delete everything on or before one calendar month before the run date."""
    store = store_events(TableSource(spark, root), store or work_dir(spark, "events"))
    return expire_stored(spark, store, run_date, "through")
