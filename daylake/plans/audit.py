"""Source-quality audits: lateness, export completeness, duplicates,
deduplication, column profiles, crawler flags, site-name spellings, and
sampling/approximate summaries for exploring large traffic cheaply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from daylake.functions.text import is_blank
from daylake.operators.events import EXPORT_LAG_DAYS, with_event_day
from daylake.plans.traffic import sessions
from daylake.sources.tables import EVENT_TABLES, read_table

# Share of all page views above which a single visitor is flagged as a crawler.
BOT_SHARE = 0.01
# Heavy hitters: report at most this many visitors, every visitor above
# HEAVY_SHARE of all views, and none below HEAVY_FLOOR.
HEAVY_TOP, HEAVY_SHARE, HEAVY_FLOOR = 20, 0.01, 0.005
SAMPLE_FRACTION, SAMPLE_SEED = 0.01, 20240117
APPROX_RSD = 0.01
DURATION_QUANTILES = (0.5, 0.9, 0.99)


def _union_tables(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    out = None
    for table in EVENT_TABLES:
        part = read_table(spark, root, table).select(F.lit(table).alias("table"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table by whole days between event date and load date."""
    rows = _union_tables(spark, root, "timestamp", "data_date").where(F.col("timestamp").isNotNull())
    lag = F.datediff(F.to_date("data_date"), F.to_date("timestamp")).cast("int")
    return rows.groupBy("table", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def export_completeness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table and event day, and how many load after the daily export
    of that day has run (00:00 of the day plus the export lag)."""
    rows = with_event_day(_union_tables(spark, root, "timestamp", "data_date"))
    deadline = F.to_timestamp(F.date_add("day", EXPORT_LAG_DAYS)).cast("timestamp_ntz")
    exported = F.count_if(F.col("data_date") <= deadline)
    return (rows.groupBy("table", "day").agg(F.count(F.lit(1)).alias("rows"), exported.alias("exported"))
            .withColumn("missed", F.col("rows") - F.col("exported")))


def duplicate_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ids stored more than once per table, with the number of distinct copies.

    Repeated ids are found from the id column alone; only their rows are compared whole.
    """
    out = None
    for table in EVENT_TABLES:
        df = read_table(spark, root, table).where(F.col("id").isNotNull())
        repeated = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
        variants = df.join(repeated, "id", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_id = (variants.groupBy("id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
                  .select(F.lit(table).alias("table"), "id", "copies", "variants"))
        out = per_id if out is None else out.unionByName(per_id)
    return out


def dedup_first_loaded(df: DataFrame) -> DataFrame:
    """One row per non-null id: the copy with the earliest ``data_date``, then
    the smallest ``event_id``.  An aggregation keeps the winner per id, so the
    copies of an id are combined map-side rather than sorted in one task."""
    cols = df.columns
    rest = [c for c in cols if c not in ("data_date", "event_id", "id")]
    best = F.min(F.struct("data_date", "event_id", *rest)).alias("_best")
    return (df.where(F.col("id").isNotNull()).groupBy("id").agg(best)
            .select(*[F.col("id") if c == "id" else F.col(f"_best.{c}").alias(c) for c in cols]))


def event_dedup(spark: SparkSession, root: str) -> DataFrame:
    return dedup_first_loaded(read_table(spark, root, "page_view"))


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Nulls, blank texts and distinct values of every column of a table.

    The table is unpivoted to (column, value) so that one aggregation counts
    every column; distinct values are deduplicated map-side per column."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"),
                     F.lit(c in text_cols).alias("is_text")) for c in df.columns])).alias("e")).select("e.*")
    return (long.groupBy("column").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("is_text") & is_blank("value")).alias("blank_texts"),
        F.count_distinct("value").alias("distinct_values"))
        .select(F.lit(table).alias("table"), "column", "rows", "nulls", "blank_texts", "distinct_values"))


def column_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for table in EVENT_TABLES:
        part = column_profile(read_table(spark, root, table), table)
        out = part if out is None else out.unionByName(part)
    return out


def bot_visitor_flags(spark: SparkSession, root: str) -> DataFrame:
    """Visitors with at least one percent of all page views.  The total comes
    from Parquet footers; the per-visitor counts are combined map-side."""
    pv = read_table(spark, root, "page_view")
    total = pv.count()
    views = pv.where(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.count(F.lit(1)).alias("views"))
    return (views.withColumn("share", (F.col("views") / F.lit(float(max(total, 1)))).cast("double"))
            .where(F.col("views") >= F.lit(BOT_SHARE * total)))


def site_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of each site's name with a case- and space-insensitive form."""
    names = (read_table(spark, root, "page_view").where(F.col("site").isNotNull())
             .groupBy("site_number", "site").agg(F.count(F.lit(1)).alias("views")))
    variants = names.groupBy("site_number").agg(F.count(F.lit(1)).alias("variants"))
    canonical = F.lower(F.regexp_replace("site", r"^\s+|\s+$", ""))
    n, v = names.alias("n"), variants.alias("v")
    return (n.join(v, F.col("n.site_number").eqNullSafe(F.col("v.site_number")))
            .select(F.col("n.site_number").alias("site_number"), "site", canonical.alias("canonical"), "views", "variants"))


def heavy_hitter_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Top visitors by views without counting every visitor exactly.

    A frequent-items sketch (one distributed pass, bounded memory) proposes
    at most 1/HEAVY_FLOOR candidates -- a superset of the visitors above that
    share; only those candidates are then counted exactly.  It is an error if
    more than HEAVY_TOP visitors reach HEAVY_SHARE, as all of them are due."""
    pv = read_table(spark, root, "page_view")
    total = pv.count()
    ids = pv.select("track_id").where(F.col("track_id").isNotNull())
    row = ids.stat.freqItems(["track_id"], HEAVY_FLOOR).first()
    candidates = list(row[0]) if row is not None else []
    if not candidates:
        return spark.createDataFrame([], "track_id string, views_est bigint")
    cand = spark.createDataFrame([(c,) for c in candidates], "track_id string")
    counted = (ids.join(F.broadcast(cand), "track_id", "left_semi").groupBy("track_id")
               .agg(F.count(F.lit(1)).alias("views_est")))
    top = (counted.where(F.col("views_est") >= F.lit(HEAVY_FLOOR * total))
           .orderBy(F.desc("views_est"), "track_id").limit(HEAVY_TOP + 1).collect())
    if len(top) > HEAVY_TOP and top[-1].views_est >= HEAVY_SHARE * total:
        raise ValueError(f"more than {HEAVY_TOP} visitors have {HEAVY_SHARE:.0%} of the page views or more")
    return spark.createDataFrame(top[:HEAVY_TOP], "track_id string, views_est bigint")


def sample_page_views(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable 1% Bernoulli sample of page-view rows.

    A row's place in its file decides, so the sample does not depend on how the
    files are split into tasks."""
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(SAMPLE_SEED))
    return read_table(spark, root, "page_view").where(F.pmod(place, F.lit(1_000_000)) < int(SAMPLE_FRACTION * 1_000_000))


def approx_unique_visitors_site_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact views and a HyperLogLog++ estimate of visitors per site and day."""
    return (with_event_day(read_table(spark, root, "page_view")).groupBy("site_number", "day")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.approx_count_distinct("track_id", APPROX_RSD).alias("visitors_est")))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of session duration (Greenwald-Khanna
    sketch with rank error 1/10000 of the sessions)."""
    q = list(DURATION_QUANTILES)
    row = sessions(read_table(spark, root, "page_view")).agg(
        F.percentile_approx("duration_seconds", q, 10000).alias("v")).first()
    values = row["v"] or []
    return spark.createDataFrame([(float(a), float(b)) for a, b in zip(q, values)],
                                 "quantile double, duration_seconds double")
