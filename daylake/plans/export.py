"""Event export: source event tables to the date-partitioned Parquet lake.

Each table goes to ``<lake>/<table without underscores>/partition_date=<day>/``
with its column contract applied.  Writes replace only the partitions they
contain (dynamic partition overwrite), so a rerun -- also after a run that
stopped half way -- leaves exactly the lake one clean run would, and other days
are never touched.  A day without rows writes nothing and keeps what is there.
Row counts come from an observation made during the write itself, so no table
is scanned twice.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daylake.functions.dates import as_date, day_start, days_before, ts_literal
from daylake.operators.conform import conform, contract_columns
from daylake.operators.events import EXPORT_LAG_DAYS, derive_partition_date, export_day, filter_event_day
from daylake.plans.report import SAMPLE_RUN_DATE
from daylake.session import work_dir
from daylake.sinks.files import path_exists, write_partitioned
from daylake.sources.lake import lake_folder, read_lake_partition, read_lake_table
from daylake.sources.tables import EVENT_TABLES, TableSource

log = logging.getLogger(__name__)

WRITTEN, EMPTY, FAILED = "written", "empty", "failed"
STATUS_SCHEMA = "table string, day date, rows bigint, status string"


def require_contracts(tables) -> None:
    """Reject any table without a column contract before doing any work."""
    for table in tables:
        contract_columns(table)


def conformed_day(df: DataFrame, table: str, day: dt.date | str) -> DataFrame:
    """Rows of one event day, with ``partition_date``, conformed to the contract.

    The day filter is a timestamp range on the raw column, so it reaches the
    scan; the partition date is derived before the casts."""
    return conform(derive_partition_date(filter_event_day(df, day)), table)


def conformed_all_days(df: DataFrame, table: str) -> DataFrame:
    return conform(derive_partition_date(df.where(F.col("timestamp").isNotNull())), table)


def export_table_day(source, table: str, day: dt.date | str, lake: str, mode: str = "replace") -> tuple[int, str]:
    """Export one table's event day; returns (rows written, status)."""
    rows = conformed_day(source.read(table), table, day)
    if rows.limit(1).count() == 0:
        log.warning("no rows for %s on %s; nothing written", table, as_date(day))
        return 0, EMPTY
    obs = Observation(f"export_{table}")
    write_partitioned(rows, f"{lake.rstrip('/')}/{lake_folder(table)}", mode, rebalance=True, observation=obs)
    return int(obs.get["rows"]), WRITTEN


def export_day_tables(spark: SparkSession, source, lake: str, day: dt.date | str,
                      tables=EVENT_TABLES) -> DataFrame:
    """Export one event day of several tables.  One table's failure is logged
    and reported as ``failed`` without stopping the others."""
    require_contracts(tables)
    status = []
    for table in tables:
        try:
            rows, state = export_table_day(source, table, day, lake)
        except Exception as exc:  # any read, conform or write failure of this table
            log.error("export of %s for %s failed: %s", table, as_date(day), type(exc).__name__)
            rows, state = None, FAILED
        status.append((table, as_date(day), rows, state))
    return spark.createDataFrame(status, STATUS_SCHEMA)


def run_daily_export(spark: SparkSession, source, lake: str, run_date: dt.date | str,
                     tables=EVENT_TABLES) -> DataFrame:
    """The daily export: event day = run date minus the export lag."""
    return export_day_tables(spark, source, lake, export_day(run_date), tables)


def daily_event_export(spark: SparkSession, root: str, run_date: dt.date | str = SAMPLE_RUN_DATE,
                       lake: str | None = None) -> DataFrame:
    """Daily export of the four event tables under ``root``; one status row per table."""
    return run_daily_export(spark, TableSource(spark, root), lake or work_dir(spark, "lake"), run_date)


def _export_and_read(spark: SparkSession, root: str, table: str, day, lake: str | None) -> DataFrame:
    lake = lake or work_dir(spark, "lake")
    source = TableSource(spark, root)
    rows, state = export_table_day(source, table, day, lake)
    if state == EMPTY:
        return conformed_day(source.read(table), table, day).limit(0)
    return read_lake_partition(spark, lake, table, as_date(day).isoformat())


def export_page_view_day(spark: SparkSession, root: str, run_date=SAMPLE_RUN_DATE, lake=None) -> DataFrame:
    """The conformed page_view rows of the export day, as written to the lake."""
    return _export_and_read(spark, root, "page_view", export_day(run_date), lake)


def export_product_info_day(spark: SparkSession, root: str, run_date=SAMPLE_RUN_DATE, lake=None) -> DataFrame:
    return _export_and_read(spark, root, "product_info", export_day(run_date), lake)


def export_conversion_day(spark: SparkSession, root: str, run_date=SAMPLE_RUN_DATE, lake=None) -> DataFrame:
    return _export_and_read(spark, root, "conversion", export_day(run_date), lake)


def export_event_performance_day(spark: SparkSession, root: str, run_date=SAMPLE_RUN_DATE, lake=None) -> DataFrame:
    return _export_and_read(spark, root, "event_performance", export_day(run_date), lake)


# Table and day re-exported by default by the backfill job of the sample period.
SAMPLE_BACKFILL = ("conversion", dt.date(2024, 1, 10))


def backfill_table(spark: SparkSession, source, lake: str, table: str, day: dt.date | str) -> DataFrame:
    """Re-export one table for one day, with no lag, replacing only that
    partition; returns the partition as written."""
    require_contracts([table])
    rows, state = export_table_day(source, table, day, lake)
    if state == EMPTY:
        return conformed_day(source.read(table), table, day).limit(0)
    return read_lake_partition(spark, lake, table, as_date(day).isoformat())


def backfill_table_day(spark: SparkSession, root: str, table: str = SAMPLE_BACKFILL[0],
                       day: dt.date | str = SAMPLE_BACKFILL[1], lake: str | None = None) -> DataFrame:
    return backfill_table(spark, TableSource(spark, root), lake or work_dir(spark, "lake"), table, day)


def lake_day_counts(spark: SparkSession, lake: str, tables=EVENT_TABLES) -> DataFrame:
    """``table, partition_date, rows`` of a lake (counts use Parquet footers only)."""
    # Only the partition column is asked for, so a table without any file counts as empty.
    table = lambda t: spark.read.schema("partition_date date").parquet(f"{lake.rstrip('/')}/{lake_folder(t)}")
    frames = [table(t).groupBy("partition_date").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(t).alias("table"), "partition_date", "rows") for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bulk_export(spark: SparkSession, source, lake: str, tables=EVENT_TABLES) -> DataFrame:
    """Export every event day of the tables in one pass per table.

    Output tasks are rebalanced per ``partition_date`` so that each day is
    written by several evenly sized tasks instead of one task per day."""
    require_contracts(tables)
    for table in tables:
        write_partitioned(conformed_all_days(source.read(table), table),
                          f"{lake.rstrip('/')}/{lake_folder(table)}", "replace", rebalance=True)
    return lake_day_counts(spark, lake, tables)


def bulk_event_export(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    return bulk_export(spark, TableSource(spark, root), lake or work_dir(spark, "lake"))


def storing_run() -> Column:
    """The day whose export run first sees a row after its event day is due.

    The run of a day starts at midnight and sees what is loaded by then.
    """
    loaded = F.col("data_date")
    first_seen = F.date_add(F.to_date(loaded), F.when(loaded > F.date_trunc("day", loaded), 1).otherwise(0))
    return F.greatest(F.date_add(F.to_date("timestamp"), EXPORT_LAG_DAYS), first_seen)


def catch_up_export(source, lake: str, first_run: dt.date | str, last_run: dt.date | str | None = None,
                    tables=EVENT_TABLES) -> None:
    """Run the daily exports of the days from ``first_run`` to ``last_run``, late rows included.

    Each run stores the event day that is due and the rows of older days that have loaded since the
    run before.  Rows lie under the event day and the run that stored them, so a repeated run replaces
    what it wrote before and changes nothing.  Which run stores a row follows from the row alone,
    hence several missed runs are made up for in one pass over the source.
    """
    require_contracts(tables)
    last_run = last_run or first_run
    event_from, event_to = (day_start(export_day(d)) for d in (first_run, last_run))
    loaded_after, loaded_by = day_start(days_before(first_run, 1)), day_start(last_run)
    for table in tables:
        rows = (source.read(table)
                # These ranges reach the scan; the run of each row decides.
                .where((F.col("data_date") <= ts_literal(loaded_by)) & (F.col("timestamp") < ts_literal(event_to + dt.timedelta(days=1))))
                .where((F.col("data_date") > ts_literal(loaded_after)) | (F.col("timestamp") >= ts_literal(event_from)))
                .withColumn("run_date", storing_run())
                .where(F.col("run_date").between(F.lit(as_date(first_run)), F.lit(as_date(last_run)))))
        write_partitioned(conform(derive_partition_date(rows), table), f"{lake.rstrip('/')}/{lake_folder(table)}",
                          "replace", rebalance=True, below=("run_date",))


def catch_up_counts(spark: SparkSession, lake: str, tables=EVENT_TABLES) -> DataFrame:
    """Rows of each table and event day that their own run stored, and those that later runs added."""
    on_time = F.col("run_date") == F.date_add("partition_date", EXPORT_LAG_DAYS)
    frames = [spark.read.schema("partition_date date, run_date date").parquet(f"{lake.rstrip('/')}/{lake_folder(t)}")
              .groupBy("partition_date").agg(F.count_if(on_time).alias("on_time"), F.count_if(~on_time).alias("late"),
                                             F.max("run_date").alias("last_run"))
              .select(F.lit(t).alias("table"), "*") for t in tables]
    return reduce(DataFrame.unionByName, frames)


# Runs made up for in one pass.
RUNS_AT_ONCE = 14


def event_export_with_catch_up(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Run the export for every day until all rows are stored; counts of rows on time and late."""
    lake, source = lake or work_dir(spark, "lake"), TableSource(spark, root)
    runs = [source.read(t).agg(F.min(storing_run()), F.max(storing_run())).first() for t in EVENT_TABLES]
    day, end = min(r[0] for r in runs if r[0]), max(r[1] for r in runs if r[1])
    while day <= end:
        catch_up_export(source, lake, day, day + dt.timedelta(days=RUNS_AT_ONCE - 1))
        day += dt.timedelta(days=RUNS_AT_ONCE)
    return catch_up_counts(spark, lake)


def resume_export(spark: SparkSession, source, lake: str, run_date: dt.date | str,
                  tables=EVENT_TABLES) -> DataFrame:
    """Rerun the daily export over a lake a stopped run left behind.

    Because each write replaces the export day's partition as a whole, partial
    or doubled partitions are replaced and other days stay as they are.
    Returns ``table, lake_rows, status`` with the rows now in the partition."""
    day = export_day(run_date)
    status = run_daily_export(spark, source, lake, run_date, tables).collect()
    out = []
    for row in status:
        if row.status == FAILED:
            out.append((row.table, None, FAILED))
            continue
        partition = f"{lake.rstrip('/')}/{lake_folder(row.table)}/partition_date={day.isoformat()}"
        n = read_lake_partition(spark, lake, row.table, day.isoformat()).count() if path_exists(spark, partition) else 0
        out.append((row.table, n, row.status))
    return spark.createDataFrame(out, "table string, lake_rows bigint, status string")


def append_twice(spark: SparkSession, root: str, table: str, day: dt.date | str, lake: str) -> DataFrame:
    """Append the same conformed day twice; read the folder back and count rows
    per partition."""
    rows = conformed_day(TableSource(spark, root).read(table), table, day)
    path = f"{lake.rstrip('/')}/{lake_folder(table)}"
    write_partitioned(rows, path, "append")
    write_partitioned(rows, path, "append")
    return (read_lake_table(spark, lake, table).groupBy("partition_date")
            .agg(F.count(F.lit(1)).alias("rows")))


def append_event_day(spark: SparkSession, root: str, run_date=SAMPLE_RUN_DATE, lake: str | None = None) -> DataFrame:
    """Append mode of the lake sink: the page_view export day written twice."""
    return append_twice(spark, root, "page_view", export_day(run_date), lake or work_dir(spark, "lake"))


def publish_dataset(spark: SparkSession, src: str, dst: str, tables=EVENT_TABLES) -> DataFrame:
    """Publish lake tables to another location in the same layout.

    Same-named partitions in the destination are replaced, others stay, and
    the source is left as it is.  Counts per partition are verified by reading
    both sides after the copy."""
    filled = {r[0] for r in lake_day_counts(spark, src, tables).select("table").distinct().collect()}
    for table in sorted(filled):
        write_partitioned(read_lake_table(spark, src, table), f"{dst.rstrip('/')}/{lake_folder(table)}", "replace")
    source_counts = lake_day_counts(spark, src, tables).withColumnRenamed("rows", "source_rows")
    if not filled:
        return spark.createDataFrame([], "table string, partition_date date, source_rows bigint, published_rows bigint, ok boolean")
    published = lake_day_counts(spark, dst, sorted(filled)).withColumnRenamed("rows", "published_rows")
    return (source_counts.join(published, ["table", "partition_date"], "left")
            .withColumn("ok", F.coalesce(F.col("source_rows") == F.col("published_rows"), F.lit(False))))


def publish_lake_tables(spark: SparkSession, root: str, lake: str | None = None, dest: str | None = None) -> DataFrame:
    """Build the lake from the tables, publish it, and verify the counts."""
    lake = lake or work_dir(spark, "lake")
    bulk_export(spark, TableSource(spark, root), lake)
    return publish_dataset(spark, lake, dest or work_dir(spark, "published"))
