"""Streams whose results are exact although rows arrive late or more than once.

Every micro-batch writes under its own number.  After a stop, the checkpoint gives the last batch
the same input again and its output replaces what it wrote before, so nothing is lost or doubled.
What a batch changes about earlier results is written as a correction; readers take the last one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.operators.conform import conform
from daylake.operators.events import EXPORT_LAG_DAYS, derive_partition_date
from daylake.operators.sessions import latest_touch_at_or_before
from daylake.plans.audit import dedup_first_loaded
from daylake.sinks.files import path_exists, write_partitioned
from daylake.sources.lake import lake_folder
from daylake.streaming.jobs import run_to_end

CREDIT_DAYS = 7


def _run(stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    run_to_end(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _write_batch(rows: DataFrame, out: str, number: int) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{out}/batch={number}")


def _batches(spark: SparkSession, out: str, before: int) -> DataFrame | None:
    """What the batches before a number wrote, with the column ``batch``."""
    if not path_exists(spark, f"{out}/batch=0") or before == 0:
        return None
    return spark.read.option("basePath", out).parquet(f"{out}/batch=*").where(F.col("batch") < before)


def export_stream(events: DataFrame, table: str, checkpoint: str, lake: str, late: str) -> None:
    """Write rows that load within the export lag to ``lake``, and later ones to ``late``.

    Both are conformed and lie under their event day; rows without a timestamp are left out.
    """
    def write(batch: DataFrame, number: int) -> None:
        rows = derive_partition_date(batch.where(F.col("timestamp").isNotNull())).withColumn("batch", F.lit(number))
        in_time = F.col("data_date") <= F.date_add("partition_date", EXPORT_LAG_DAYS).cast(batch.schema["data_date"].dataType)
        for place, part in ((lake, rows.where(in_time)), (late, rows.where(~in_time))):
            write_partitioned(conform(part, table), f"{place.rstrip('/')}/{lake_folder(table)}", "replace", below=("batch",))

    _run(events, checkpoint, write)


def lateness_counts(spark: SparkSession, table: str, lake: str, late: str) -> DataFrame:
    """Rows of each event day accepted into the lake and set aside."""
    days = lambda place, name: (spark.read.schema("partition_date date, batch int").parquet(f"{place.rstrip('/')}/{lake_folder(table)}")
                                .groupBy("partition_date").agg(F.count(F.lit(1)).alias(name)))
    joined = days(lake, "accepted").join(days(late, "late"), "partition_date", "full_outer")
    return joined.select(F.lit(table).alias("table"), "partition_date", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("accepted", "late")))


def dedup_stream(events: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Pass each id once, as its first-loaded copy; rows without an id are dropped.

    The rows passed so far are the memory of ids, of which a batch reads only the order columns.  When
    rows of one load time are spread over batches, a better copy may follow; it then takes the place
    of the one before.
    """
    order = F.struct("data_date", "event_id", F.col("_row"))

    def write(batch: DataFrame, number: int) -> None:
        first = dedup_first_loaded(batch).withColumn("_row", F.xxhash64(*batch.columns))
        passed = _batches(batch.sparkSession, out, number)
        if passed is not None:
            best = passed.groupBy("id").agg(F.min(order).alias("_best"))
            better = F.col("_best").isNull() | ((F.struct("data_date", "event_id") <= F.struct("_best.data_date", "_best.event_id"))
                                                & (F.col("_row") != F.col("_best._row")))
            first = first.join(best, "id", "left").where(better).drop("_best")
        _write_batch(first, out, number)

    _run(events, checkpoint, write)
    return dedup_first_loaded(events.sparkSession.read.parquet(out).select(events.columns))


def click_facts(engagements: DataFrame) -> DataFrame:
    clicks = engagements.where(F.col("event_type") == "click")
    return clicks.select("track_id", "timestamp", "id", "ad_id", F.lit(None).cast("string").alias("r42_order_id"))


def order_rows(conversions: DataFrame) -> DataFrame:
    orders = conversions.where(F.col("r42_order_id").isNotNull())
    return orders.select("track_id", "timestamp", "id", F.lit(None).cast("bigint").alias("ad_id"), "r42_order_id")


def credit_orders(facts: DataFrame) -> DataFrame:
    """Each order with the visitor's last click in the ``CREDIT_DAYS`` before it; click columns are null without one."""
    orders = (facts.where(F.col("r42_order_id").isNotNull()).groupBy("r42_order_id")
              .agg(F.min(F.struct("timestamp", "id", "track_id")).alias("first")).select("r42_order_id", "first.track_id", "first.timestamp"))
    matched = latest_touch_at_or_before(orders, facts.where(F.col("r42_order_id").isNull()), "track_id", "timestamp", ["ad_id"])
    recent = F.col("touch.touch_time") >= F.col("timestamp") - F.expr(f"interval {CREDIT_DAYS * 24} hours")
    return matched.select("r42_order_id", "track_id", F.col("timestamp").alias("order_time"),
                          F.when(recent, F.col("touch.touch_time")).alias("click_time"), F.when(recent, F.col("touch.ad_id")).alias("ad_id"))


def click_order_stream(engagements: DataFrame, conversions: DataFrame, checkpoint: str, out: str) -> DataFrame:
    """Credit orders to ad clicks while both arrive; late rows correct earlier credits.

    A batch works out again only the orders that it touches: those with new rows, and those of visitors
    with new clicks.
    """
    spark = engagements.sparkSession
    facts, credits = f"{out}/facts", f"{out}/credits"

    def write(batch: DataFrame, number: int) -> None:
        _write_batch(batch.distinct(), facts, number)
        known = _batches(spark, facts, number + 1)
        new = known.where(F.col("batch") == number)
        visitors = new.where(F.col("r42_order_id").isNull()).select("track_id").distinct()
        touched = (known.where(F.col("r42_order_id").isNotNull()).join(visitors, "track_id", "left_semi").select("r42_order_id")
                   .union(new.where(F.col("r42_order_id").isNotNull()).select("r42_order_id")).distinct())
        orders = known.join(touched, "r42_order_id", "left_semi").select(batch.columns)
        clicks = known.where(F.col("r42_order_id").isNull()).select(batch.columns).join(orders.select("track_id").distinct(), "track_id", "left_semi")
        _write_batch(credit_orders(orders.unionByName(clicks).distinct()), credits, number)

    rows = click_facts(engagements).unionByName(order_rows(conversions))
    _run(rows.where(F.col("track_id").isNotNull() & F.col("timestamp").isNotNull()), checkpoint, write)
    columns = ["track_id", "order_time", "click_time", "ad_id"]
    last = (spark.read.option("basePath", credits).parquet(f"{credits}/batch=*").groupBy("r42_order_id")
            .agg(F.max_by(F.struct(*columns), "batch").alias("last")))
    return last.select("r42_order_id", "last.*").where(F.col("click_time").isNotNull())
