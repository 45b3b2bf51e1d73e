"""Removal of rows from tables partitioned by day, in place.

Only the day partitions that hold rows to remove are written again; all other files stay as
they are, so a second run finds nothing and writes nothing.  A partition is replaced when its
new files are complete, so a run that stops half way can simply be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.text import plain_id
from daylake.plans.export import bulk_export
from daylake.plans.identity import IDENTITY_FOLDER, feed_lines, ingest_identity_all_days
from daylake.session import saved, short_lived_shuffles, work_dir
from daylake.sinks.files import PARTITION_COLUMN, write_day, write_partitioned
from daylake.sources.campaign import campaign_entries, parse_campaign_lines
from daylake.sources.lake import lake_folder, scan_parquet_partitioned
from daylake.sources.tables import EVENT_TABLES, TableSource, read_table


class ErasureError(RuntimeError):
    """Rows that had to go are still there."""


def remove_days(spark: SparkSession, path: str, is_gone: Column) -> tuple[int, int]:
    """Empty the partitions whose ``partition_date`` fulfils ``is_gone``; returns rows removed and kept.

    Reads no rows: their numbers come from the file footers.
    """
    table = scan_parquet_partitioned(spark, path)
    days = (table.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("gone", F.coalesce(is_gone, F.lit(False))).collect())
    for day in days:
        if day.gone:
            write_day(table.where("false"), path, day[PARTITION_COLUMN], "replace")
    return sum(d.n for d in days if d.gone), sum(d.n for d in days if not d.gone)


def remove_rows(spark: SparkSession, path: str, mark: Callable[[DataFrame], DataFrame]) -> tuple[int, int]:
    """Remove the rows for which ``mark(table)`` sets its added column ``_gone``; returns rows removed and kept."""
    table = scan_parquet_partitioned(spark, path)
    marked = mark(table)
    days = marked.groupBy(PARTITION_COLUMN).agg(F.count_if("_gone").alias("gone"), F.count_if(~F.col("_gone")).alias("kept")).collect()
    changed = [d[PARTITION_COLUMN] for d in days if d.gone and d.kept]
    if changed:
        left = marked.where(F.col(PARTITION_COLUMN).isin(changed) & ~F.col("_gone")).select(table.columns)
        write_partitioned(left, path, "replace", rebalance=True)
    for day in days:
        if day.gone and not day.kept:
            write_day(table.where("false"), path, day[PARTITION_COLUMN], "replace")
    return sum(d.gone for d in days), sum(d.kept for d in days)


def requested_by(requests: DataFrame, *columns: str) -> Callable[[DataFrame], DataFrame]:
    """Mark rows in which one of ``columns`` is a requested id (``requests.id``, distinct and in plain form)."""
    def mark(table: DataFrame) -> DataFrame:
        marked = table
        for i, column in enumerate(columns):
            # Every pass over a table would collect a broadcast list on the driver again; a merge join keeps it on the executors.
            marked = marked.join(requests.select(F.col("id").alias(f"_id{i}")).hint("merge"), plain_id(column) == F.col(f"_id{i}"), "left")
        found = [F.col(f"_id{i}").isNotNull() for i in range(len(columns))]
        return marked.select(*table.columns, F.greatest(*found, F.lit(False)).alias("_gone"))
    return mark


def erase_visitors(spark: SparkSession, lake: str, ids: DataFrame, tables=EVENT_TABLES) -> DataFrame:
    """Erase all rows of the visitors in the one column of ``ids`` from a lake.

    Ids are compared without outer spaces and with A-Z as a-z; null and blank requests are ignored.
    Event rows go by their ``track_id``, identity rows by ``UUID`` or ``Value``.  Afterwards each
    changed table is read again, and a requested id that is left is an error.  Returns
    ``table, erased, kept``.
    """
    requests = saved(ids.select(plain_id(ids.columns[0]).alias("id")).where("id != ''").distinct(), "requests")
    jobs = [(t, lake_folder(t), requested_by(requests, "track_id")) for t in tables]
    jobs.append(("identity", IDENTITY_FOLDER, requested_by(requests, "UUID", "Value")))
    counts = []
    for table, folder, mark in jobs:
        path = f"{lake.rstrip('/')}/{folder}"
        with short_lived_shuffles(spark):
            erased, kept = remove_rows(spark, path, mark)
            left = erased and not mark(scan_parquet_partitioned(spark, path)).where("_gone").isEmpty()
        if left:
            raise ErasureError(f"{table} still holds rows of visitors that had to be erased")
        counts.append((table, erased, kept))
    return spark.createDataFrame(counts, "table string, erased bigint, kept bigint")


def visitor_erasure(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Fill a lake from the tables and erase the visitors that the campaign lists name."""
    lake = lake or work_dir(spark, "lake")
    bulk_export(spark, TableSource(spark, root), lake)
    ingest_identity_all_days(feed_lines(spark, root), lake)
    requests = campaign_entries(parse_campaign_lines(read_table(spark, root, "campaign_lines"))).select("trackId")
    return erase_visitors(spark, lake, requests)
