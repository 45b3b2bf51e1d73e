"""Order, product and ad-engagement reports, and campaign attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.operators.events import with_event_day
from daylake.operators.orders import merge_order_state, order_facts, orders
from daylake.operators.sessions import latest_touch_at_or_before
from daylake.session import work_dir
from daylake.sinks.state import each_day, merge_batch, read_state
from daylake.sources.tables import read_table

TOUCH_FIELDS = ["utm_source", "utm_medium", "utm_campaign"]


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return orders(read_table(spark, root, "conversion"))


def order_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders, paid orders and paid revenue per site (of the first row) and order day."""
    o = _orders(spark, root).where(F.col("order_time").isNotNull())
    paid = F.col("status") == "paid"
    return (o.groupBy("site_number", F.to_date("order_time").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(paid).alias("paid_orders"),
        F.coalesce(F.sum(F.when(paid, F.col("total"))), F.lit(0)).cast("decimal(24,2)").alias("revenue")))


def order_latest_status(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Current state of every order: status, its time, total, lines, order time.

    One load day after the other is merged into the order table.
    """
    table = table or work_dir(spark, "orders")
    rows = read_table(spark, root, "conversion").select("r42_order_id", "timestamp", "id", "r42_payment_status", "r42_total_price",
                                                        "r42_product_id", "site_number", "track_id", "data_date")
    each_day(rows, F.col("data_date"), lambda batch, _: merge_batch(table, batch, merge_order_state))
    return order_facts(read_state(spark, table)).select("r42_order_id", "status", "status_time", "total", "lines", "order_time")


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Order rows and distinct orders per payment method type and brand."""
    return (read_table(spark, root, "conversion")
            .groupBy("r42_payment_method_type", "r42_payment_method_brand")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("r42_order_id").alias("orders")))


def product_view_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Per product: interactions and interacting visitors against orders and buyers."""
    interest = (read_table(spark, root, "product_info").where(F.col("r42_product_id").isNotNull())
                .groupBy("r42_product_id").agg(F.count(F.lit(1)).alias("interactions"),
                                               F.count_distinct("track_id").alias("interacting_visitors")))
    bought = (read_table(spark, root, "conversion").where(F.col("r42_product_id").isNotNull())
              .groupBy("r42_product_id").agg(F.count_distinct("r42_order_id").alias("orders"),
                                             F.count_distinct("track_id").alias("buyers")))
    zero = F.lit(0).cast("bigint")
    return (interest.join(bought, "r42_product_id", "full_outer")
            .select("r42_product_id", *[F.coalesce(c, zero).alias(c) for c in
                                        ("interactions", "interacting_visitors", "orders", "buyers")]))


def product_catalog_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest brand, name and price of every product seen in interactions."""
    latest = F.max(F.struct(F.col("timestamp").isNotNull().alias("has_ts"), "timestamp", "id",
                            "r42_product_brand", "r42_product_name", "r42_price")).alias("l")
    return (read_table(spark, root, "product_info").where(F.col("r42_product_id").isNotNull())
            .groupBy("r42_product_id").agg(latest)
            .select("r42_product_id", "l.r42_product_brand", "l.r42_product_name", "l.r42_price",
                    F.col("l.timestamp").alias("last_seen")))


def ad_performance_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily engagements, visitors and value per ad and event type."""
    return (with_event_day(read_table(spark, root, "event_performance"))
            .groupBy("ad_id", "day", "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("track_id").alias("visitors"),
                 F.sum("value").alias("value_sum")))


def ad_to_order_match(spark: SparkSession, root: str) -> DataFrame:
    """Ad purchase engagements matched to shop orders by order id."""
    ads = (read_table(spark, root, "event_performance")
           .where((F.col("event_type") == "purchase") & F.col("order_id").isNotNull())
           .groupBy("order_id").agg(F.count(F.lit(1)).alias("engagements"),
                                    F.count_distinct("ad_id").alias("ad_ids")))
    o = _orders(spark, root).select(F.col("r42_order_id").alias("order_id"), F.lit(True).alias("found"), "total")
    return (ads.join(o, "order_id", "left")
            .select("order_id", "engagements", "ad_ids", F.coalesce("found", F.lit(False)).alias("in_conversion"),
                    F.col("total").alias("order_total")))


def _attributable(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    o = (_orders(spark, root).where(F.col("order_time").isNotNull() & F.col("track_id").isNotNull())
         .select("r42_order_id", "track_id", "order_time"))
    touches = (read_table(spark, root, "page_view")
               .where(F.col("track_id").isNotNull() & F.col("utm_source").isNotNull() & F.col("timestamp").isNotNull())
               .select("track_id", "timestamp", "id", *TOUCH_FIELDS))
    return o, touches


def _attribution(o: DataFrame, touch_col: str = "touch") -> DataFrame:
    return o.select("r42_order_id", "track_id", "order_time", F.col(f"{touch_col}.touch_time").alias("touch_time"),
                    *[F.col(f"{touch_col}.{f}").alias(f) for f in TOUCH_FIELDS])


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each order credited to the visitor's latest tagged view at or before it."""
    o, touches = _attributable(spark, root)
    # Most visitors never order; their views need no sorting.
    touches = touches.join(o, "track_id", "left_semi")
    matched = latest_touch_at_or_before(o.withColumnRenamed("order_time", "timestamp"), touches,
                                        "track_id", "timestamp", TOUCH_FIELDS)
    return _attribution(matched.withColumnRenamed("timestamp", "order_time"))


def first_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each order credited to the visitor's earliest tagged view, when it is at
    or before the order (the earliest touch overall, so one aggregation)."""
    o, touches = _attributable(spark, root)
    first = touches.groupBy("track_id").agg(
        F.min(F.struct(F.col("timestamp").alias("touch_time"), "id", *TOUCH_FIELDS)).alias("t"))
    joined = o.join(first, "track_id", "left")
    credited = joined.withColumn("touch", F.when(F.col("t.touch_time") <= F.col("order_time"), F.col("t")))
    return _attribution(credited)


def conversion_path_length(spark: SparkSession, root: str) -> DataFrame:
    """Page views and sessions each buyer had before their first order row.

    Views are counted by visitor, session and hour before they meet the buyers, so a very busy
    visitor is no larger than the hours it was there; only the hour of the order is looked at by row.
    """
    buyers = (read_table(spark, root, "conversion").where(F.col("track_id").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy("track_id").agg(F.min("timestamp").alias("first_order_time")))
    hour = lambda c: F.date_trunc("hour", c)
    views = (read_table(spark, root, "page_view").where("track_id is not null and timestamp is not null")
             .select("track_id", "session_id", "timestamp", hour("timestamp").alias("hour")))
    hours = views.groupBy("track_id", "session_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    earlier = hours.join(buyers, "track_id").where(F.col("hour") < hour("first_order_time")).select("track_id", "session_id", "n")
    last = (views.join(buyers.withColumn("hour", hour("first_order_time")), ["track_id", "hour"])
            .where(F.col("timestamp") < F.col("first_order_time")).select("track_id", "session_id", F.lit(1).alias("n")))
    before = (earlier.unionByName(last).groupBy("track_id", "session_id").agg(F.sum("n").alias("n"))
              .groupBy("track_id").agg(F.sum("n").alias("views_before"), F.count("session_id").alias("sessions_before")))
    return (buyers.join(before, "track_id", "left")
            .select("track_id", "first_order_time", F.coalesce("views_before", F.lit(0)).alias("views_before"),
                    F.coalesce("sessions_before", F.lit(0)).alias("sessions_before")))


def daily_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers per day across the four event tables."""
    pv = (with_event_day(read_table(spark, root, "page_view")).groupBy("day")
          .agg(F.count(F.lit(1)).alias("page_views"), F.count_distinct("track_id").alias("visitors")))
    pi = with_event_day(read_table(spark, root, "product_info")).groupBy("day").agg(
        F.count(F.lit(1)).alias("product_events"))
    od = (_orders(spark, root).where(F.col("order_time").isNotNull())
          .groupBy(F.to_date("order_time").alias("day")).agg(F.count(F.lit(1)).alias("orders")))
    ep = with_event_day(read_table(spark, root, "event_performance")).groupBy("day").agg(
        F.count(F.lit(1)).alias("engagements"))
    conv_days = with_event_day(read_table(spark, root, "conversion")).select("day").distinct()
    days = (pv.select("day").unionByName(pi.select("day")).unionByName(conv_days)
            .unionByName(ep.select("day")).distinct())
    out = days
    for part in (pv, pi, od, ep):
        out = out.join(part, "day", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("day", *[F.coalesce(c, zero).alias(c) for c in
                               ("page_views", "visitors", "product_events", "orders", "engagements")])
