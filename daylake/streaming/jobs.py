"""Structured Streaming versions of the incremental jobs.

Each job reads a folder that receives new files over time, keeps its progress
in a checkpoint folder (so a stop and restart neither loses nor repeats input)
and writes a Parquet result.  Aggregations run in ``complete`` mode through
``foreachBatch``, overwriting the result with the current state after every
micro-batch; the state store holds one row per output group, so the state is
never larger than the result itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.operators.identity import identity_rows
from daylake.operators.report import REPORT_COLUMNS, count_page_views
from daylake.sources.feed import feed_day, parse_feed_lines

# The inactivity gap of stream sessions: a view exactly 30 minutes after the
# previous one still joins the session, one microsecond later does not.
SESSION_GAP = "30 minutes 1 microsecond"


def _overwrite(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def run_to_end(query) -> None:
    """Block until an available-now query has consumed all input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# The file source forgets, and skips, files older than this next to the newest
# one; every file has to be read once, however late it arrives.
FILE_AGE = "36500d"


def _arriving(spark: SparkSession, files_per_batch: int | None):
    reader = spark.readStream.option("maxFileAge", FILE_AGE)
    return reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)


def read_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``source``, oldest modification first."""
    return _arriving(spark, files_per_batch).schema(schema).parquet(source)


def stream_report(page_views: DataFrame) -> DataFrame:
    """The traffic report over a page-view stream (all midnight load days)."""
    rows = page_views.where((F.col("data_date") == F.date_trunc("day", "data_date")) & F.col("site").isNotNull())
    return count_page_views(rows).select(*REPORT_COLUMNS)


def run_page_view_report(spark: SparkSession, source: str, schema, checkpoint: str, out: str,
                         files_per_batch: int | None = None) -> DataFrame:
    query = (stream_report(read_stream(spark, source, schema, files_per_batch)).writeStream.outputMode("complete")
             .foreachBatch(_overwrite(out)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(out)


def hourly_site_views(page_views: DataFrame) -> DataFrame:
    """Views per site and hour of event time; late rows update their hour."""
    rows = page_views.where(F.col("timestamp").isNotNull())
    return (rows.groupBy("site_number", F.window(F.col("timestamp").cast("timestamp"), "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("views"))
            .select("site_number", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "views"))


def run_site_hourly_views(spark: SparkSession, source: str, schema, checkpoint: str, out: str,
                          files_per_batch: int | None = None) -> DataFrame:
    query = (hourly_site_views(read_stream(spark, source, schema, files_per_batch)).writeStream.outputMode("complete")
             .foreachBatch(_overwrite(out)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(out)


def session_windows(page_views: DataFrame) -> DataFrame:
    """Visitor sessions with a 30-minute inactivity gap; late rows merge into
    (and may join) existing sessions."""
    rows = page_views.where(F.col("track_id").isNotNull() & F.col("timestamp").isNotNull())
    return (rows.groupBy("track_id", F.session_window(F.col("timestamp").cast("timestamp"), SESSION_GAP).alias("s"))
            .agg(F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("views"))
            .select("track_id", F.col("s.start").cast("timestamp_ntz").alias("session_start"), "session_end", "views"))


def run_session_windows(spark: SparkSession, source: str, schema, checkpoint: str, out: str,
                        files_per_batch: int | None = None) -> DataFrame:
    query = (session_windows(read_stream(spark, source, schema, files_per_batch)).writeStream.outputMode("complete")
             .foreachBatch(_overwrite(out)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(out)


def feed_identity_stream(lines: DataFrame) -> DataFrame:
    """Identity rows of streamed feed lines, with the feed day of each file."""
    parsed = parse_feed_lines(lines).withColumn("partition_date", feed_day())
    return identity_rows(parsed, "partition_date")


def run_identity_ingest(spark: SparkSession, feed_dir: str, checkpoint: str, table: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Ingest feed files (``<feed_dir>/<prefix>/<yyyyMMdd>...json.gz``) as they
    arrive, appending identity rows partitioned by feed day.

    The file source records every file it has read in the checkpoint, so each
    file is read once across restarts, also when a file of the same name
    arrives again; the Parquet sink commits each batch exactly once."""
    lines = (_arriving(spark, files_per_batch).format("text")
             .load(f"{feed_dir.rstrip('/')}/*/*.json.gz")
             .select(F.substring_index(F.col("_metadata.file_path"), "/", -2).alias("file_name"),
                     F.col("value").alias("line")))
    query = (feed_identity_stream(lines).writeStream.format("parquet").outputMode("append")
             .partitionBy("partition_date").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(table))
    run_to_end(query)
    return spark.read.schema("UUID string, key string, Value string, partition_date date").parquet(table)
