"""Identity-feed jobs: ingest by day or for all days, and feed diagnostics.

The identity table is Parquet partitioned by ``partition_date``, the feed day
taken from each file's name.  Ingest reads with a fixed schema, so a field
missing from the whole day's feed would silently become null; the job checks
that each field occurs in at least one record and fails otherwise.  Malformed
lines are dropped and counted.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from daylake.functions.dates import as_date, days_before
from daylake.functions.text import partner_code, partner_key
from daylake.operators.identity import identity_rows, reject_reason
from daylake.plans.report import SAMPLE_RUN_DATE
from daylake.session import work_dir
from daylake.sinks.files import path_exists, write_day, write_partitioned
from daylake.sources.feed import (EMPTY, FEED_FIELDS, MALFORMED, RECORD, FeedError, feed_day,
                                  latest_files_only, parse_feed_lines, select_day)
from daylake.sources.tables import read_table

log = logging.getLogger(__name__)

IDENTITY_FOLDER = "identity"
# The feed of day D is loaded on D + 1.
FEED_LAG_DAYS = 1


@dataclass(frozen=True)
class FeedStats:
    lines: int
    empty: int
    malformed: int
    records: int
    field_presence: dict[str, int]


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The feed as a table of text lines (``file_name, line_no, line``)."""
    return read_table(spark, root, "feed_lines")


def identity_with_origin(lines: DataFrame) -> DataFrame:
    """Identity rows of all feed lines, with ``partition_date`` (the feed day)
    and the ``file_name``/``line_no`` each row came from."""
    parsed = parse_feed_lines(lines).withColumn("partition_date", feed_day())
    return identity_rows(parsed, "partition_date", "file_name", "line_no")


def identity_all_days(lines: DataFrame) -> DataFrame:
    """``UUID, key, Value, partition_date`` for every line of the feed."""
    return identity_with_origin(lines).select("UUID", "key", "Value", "partition_date")


def feed_stats(parsed: DataFrame) -> FeedStats:
    """Line classes and per-field presence, in one aggregation pass."""
    keys = F.json_object_keys(F.when(F.col("status") == RECORD, F.col("line")))
    aggs = [F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("status") == EMPTY).alias("empty"),
            F.count_if(F.col("status") == MALFORMED).alias("malformed"),
            F.count_if(F.col("status") == RECORD).alias("records")]
    aggs += [F.count_if(F.coalesce(F.array_contains(keys, f), F.lit(False))).alias(f) for f in FEED_FIELDS]
    row = parsed.agg(*aggs).first()
    return FeedStats(row["lines"], row["empty"], row["malformed"], row["records"],
                     {f: row[f] for f in FEED_FIELDS})


def ingest_identity_day(lines: DataFrame, lake: str, day: dt.date | str, mode: str = "replace",
                        latest_only: bool = False) -> tuple[DataFrame, FeedStats]:
    """Load one feed day into ``<lake>/identity/partition_date=<day>``.

    Fails when no file of the day exists or a feed field occurs in none of its
    records.  Returns the written partition (read back) and the line counts.
    """
    spark = lines.sparkSession
    day_lines = select_day(lines, day)
    if latest_only:
        day_lines = latest_files_only(day_lines)
    if day_lines.limit(1).count() == 0:
        raise FeedError(f"no feed file for {as_date(day)}")
    parsed = parse_feed_lines(day_lines)
    stats = feed_stats(parsed)
    absent = [f for f, n in stats.field_presence.items() if n == 0]
    if absent:
        raise FeedError(f"feed of {as_date(day)} lacks field(s) {', '.join(absent)} in every record")
    path = f"{lake.rstrip('/')}/{IDENTITY_FOLDER}"
    write_day(identity_rows(parsed), path, as_date(day), mode=mode)
    day_text = as_date(day).isoformat()
    written = spark.read.option("basePath", path).parquet(f"{path}/partition_date={day_text}")
    return written.select("UUID", "key", "Value", "partition_date"), stats


def daily_identity_ingest(spark: SparkSession, root: str, run_date: dt.date | str = SAMPLE_RUN_DATE,
                          lake: str | None = None) -> DataFrame:
    """Load yesterday's feed files (all of them, resends included)."""
    lake = lake or work_dir(spark, "lake")
    rows, _ = ingest_identity_day(feed_lines(spark, root), lake, days_before(run_date, FEED_LAG_DAYS))
    return rows


def identity_feed_latest_file(spark: SparkSession, root: str, run_date: dt.date | str = SAMPLE_RUN_DATE,
                              lake: str | None = None) -> DataFrame:
    """Load yesterday's feed reading only the latest of each resent file."""
    lake = lake or work_dir(spark, "lake")
    rows, _ = ingest_identity_day(feed_lines(spark, root), lake, days_before(run_date, FEED_LAG_DAYS),
                                  latest_only=True)
    return rows


def ingest_identity_all_days(lines: DataFrame, lake: str) -> DataFrame:
    """Load every feed day, one partition per day, replacing each.

    The feed is read once: lines are counted during the write.  A day that gives no row any more
    ends up empty.
    """
    spark, path = lines.sparkSession, f"{lake.rstrip('/')}/{IDENTITY_FOLDER}"
    read, kept = Observation("feed_lines"), Observation("identity_rows")
    status = F.col("status")
    parsed = parse_feed_lines(lines).withColumn("partition_date", feed_day()).observe(
        read, F.count(F.lit(1)).alias("lines"), F.count_if(status == MALFORMED).alias("malformed"), F.count_if(status == EMPTY).alias("empty"),
        F.collect_set("partition_date").alias("days"))
    rows = identity_rows(parsed, "partition_date").select("UUID", "key", "Value", "partition_date").observe(
        kept, F.count(F.lit(1)).alias("rows"), F.collect_set("partition_date").alias("days"))
    write_partitioned(rows, path, mode="replace", rebalance=True)
    log.info("identity feed: %d rows of %d lines; dropped %d malformed and %d empty lines",
             kept.get["rows"], read.get["lines"], read.get["malformed"], read.get["empty"])
    for day in set(read.get["days"]) - set(kept.get["days"]):
        if path_exists(spark, f"{path}/partition_date={day}"):
            write_day(rows.where("false"), path, day, mode="replace")
    table = spark.read.schema("UUID string, key string, Value string, partition_date date").parquet(path)
    return table.select("UUID", "key", "Value", "partition_date")


def identity_ingest_all_days(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    return ingest_identity_all_days(feed_lines(spark, root), lake or work_dir(spark, "lake"))


def feed_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per feed file: feed day, line classes and distinct visitors."""
    parsed = parse_feed_lines(feed_lines(spark, root))
    return (parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == EMPTY).alias("empty_lines"),
        F.count_if(F.col("status") == MALFORMED).alias("malformed_lines"),
        F.count_if(F.col("status") == RECORD).alias("records"),
        F.count_distinct(F.when(F.col("status") == RECORD, F.col("trackId"))).alias("visitors"))
        .select("file_name", feed_day().alias("feed_day"), "lines", "empty_lines", "malformed_lines",
                "records", "visitors"))


def _json_kind(value_type):
    return (F.when(value_type.startswith("OBJECT"), F.lit("object"))
            .when(value_type.startswith("ARRAY"), F.lit("array"))
            .when(value_type == "STRING", F.lit("string"))
            .when(value_type == "BOOLEAN", F.lit("boolean"))
            .when(value_type == "VOID", F.lit(None).cast("string"))
            .otherwise(F.lit("number")))


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Top-level JSON fields of the feed records: how many lines carry each,
    how many with a non-null value, and the JSON kinds of its values."""
    parsed = parse_feed_lines(feed_lines(spark, root)).where(F.col("status") == RECORD)
    # A field given twice counts once, with its last value.
    pairs = F.map_entries(F.from_json("line", "map<string, variant>"))
    fields = (parsed.select("file_name", "line_no", F.posexplode(pairs).alias("at", "pair")).groupBy("file_name", "line_no", "pair.key")
              .agg(F.max_by("pair.value", "at").alias("value")).withColumnRenamed("key", "field"))
    kinds = fields.withColumn("kind", _json_kind(F.expr("schema_of_variant(value)")))
    return (kinds.groupBy("field").agg(
        F.count(F.lit(1)).alias("lines_present"),
        F.count("kind").alias("non_null"),
        F.sort_array(F.collect_set("kind")).alias("kinds")))


def partner_code_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every partner-code spelling in the feed, its integer reading, its key
    (null when the line is dropped) and the number of records with it."""
    records = parse_feed_lines(feed_lines(spark, root)).where(F.col("status") == RECORD)
    spellings = records.groupBy(F.col("partnerNumber").alias("partner_text")).agg(
        F.count(F.lit(1)).alias("records"))
    code = partner_code("partner_text")
    key = F.when(code.isNotNull() & (code != 2010), partner_key("partner_text", code))
    return spellings.select("partner_text", code.alias("code"), key.alias("key"), "records")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Feed lines that give no identity row, with the reason."""
    parsed = parse_feed_lines(lines)
    return (parsed.withColumn("reason", reject_reason(parsed)).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))


def identity_feed_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write rejected feed lines with their reason to a quarantine table."""
    out = out or work_dir(spark, "quarantine")
    quarantine_lines(feed_lines(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
