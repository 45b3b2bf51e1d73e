"""Reports that follow visitors across the event tables.

Events are reduced to what a report needs before they are joined: one row per visitor and
product, visitor and minute, or event id.  A crawler or a popular page with a large share of the
traffic is therefore combined in many tasks and never gathered in one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.text import url_path
from daylake.plans.audience import identity_link_current
from daylake.session import work_dir
from daylake.sources.tables import read_table


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("track_id").isNotNull() & F.col("timestamp").isNotNull())


def next_step(visitors: DataFrame, since: str, events: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the time of each visitor's first event at or after ``since``.

    Events meet their visitor as one row per minute, so that even the busiest visitor brings few
    rows to the join.
    """
    minutes = (_timed(events).groupBy("track_id", F.date_trunc("minute", "timestamp").alias("_minute"))
               .agg(F.collect_set("timestamp").alias("_times")))
    after = F.array_min(F.filter("_times", lambda t: t >= F.col(since)))
    first = (minutes.join(visitors.where(F.col(since).isNotNull()).select("track_id", since), "track_id")
             .groupBy("track_id").agg(F.min(after).alias(name)))
    return visitors.join(first, "track_id", "left")


def funnel(page_views: DataFrame, products: DataFrame, conversions: DataFrame) -> DataFrame:
    """Visitors by day of their first page view, and how many went on to products, cart and order."""
    steps = _timed(page_views).groupBy("track_id").agg(F.min("timestamp").alias("visited"))
    steps = next_step(steps, "visited", products, "interested")
    steps = next_step(steps, "interested", products.where(F.col("interaction_type") == "add_to_cart"), "carted")
    steps = next_step(steps, "carted", conversions.where(F.col("r42_order_id").isNotNull()), "ordered")
    return steps.groupBy(F.to_date("visited").alias("day")).agg(
        F.count(F.lit(1)).alias("visitors"), *(F.count(c).alias(c) for c in ("interested", "carted", "ordered")))


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """From the first page view to product interest, cart and order."""
    return funnel(*(read_table(spark, root, t) for t in ("page_view", "product_info", "conversion")))


def left_in_cart(products: DataFrame, conversions: DataFrame) -> DataFrame:
    """``track_id, products, last_added``: visitors with products that they added and neither removed nor bought since."""
    kind, time = F.col("interaction_type"), F.col("timestamp")
    moves = (_timed(products).select("track_id", "r42_product_id", F.when(kind == "add_to_cart", time).alias("added"),
                                     F.when(kind == "remove_from_cart", time).alias("ended"))
             .unionByName(_timed(conversions).select("track_id", "r42_product_id", F.lit(None).cast(products.schema["timestamp"].dataType).alias("added"),
                                                     time.alias("ended"))))
    carts = (moves.where(F.col("r42_product_id").isNotNull()).groupBy("track_id", "r42_product_id")
             .agg(F.max("added").alias("added"), F.max("ended").alias("ended"))
             .where(F.col("added").isNotNull() & (F.col("ended").isNull() | (F.col("ended") < F.col("added")))))
    return carts.groupBy("track_id").agg(F.count(F.lit(1)).alias("products"), F.max("added").alias("last_added"))


def write_audience(carts: DataFrame, links: DataFrame, out: str) -> DataFrame:
    """Write one folder ``partner=<key>`` for each partner, with the cookies of the visitors in ``carts``."""
    audience = (carts.join(links.where(F.col("Value").isNotNull()), F.col("track_id") == F.col("UUID"))
                .select("track_id", "key", F.col("Value").alias("cookie"), "products", "last_added").withColumn("partner", F.col("key")))
    audience.hint("rebalance", "partner").write.mode("overwrite").partitionBy("partner").parquet(out)
    return audience.sparkSession.read.schema(audience.schema).parquet(out).drop("partner")


def retargeting_audience(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Visitors with products left in the cart, and the cookies by which each partner can reach them."""
    carts = left_in_cart(read_table(spark, root, "product_info"), read_table(spark, root, "conversion"))
    return write_audience(carts, identity_link_current(spark, root), out or work_dir(spark, "audience"))


def visitor_owners(page_views: DataFrame) -> DataFrame:
    """``track_id, cx_id``: the customer of each visitor's latest page view that names one."""
    known = _timed(page_views).where(F.col("cx_id").isNotNull())
    return known.groupBy("track_id").agg(F.max(F.struct("timestamp", "id", "cx_id")).alias("last")).select("track_id", "last.cx_id")


def customer_orders(conversions: DataFrame) -> DataFrame:
    """``track_id, paid``: each order under the visitor of its first row, with its total if its last status is paid."""
    time, visitor = F.col("timestamp"), F.col("track_id")
    first = F.when(time.isNotNull(), F.struct(time, F.col("id"), visitor.isNull(), visitor.alias("track_id")))
    return (conversions.where(F.col("r42_order_id").isNotNull()).groupBy("r42_order_id")
            .agg(F.min(first).alias("first"), F.max(F.struct(time, F.col("id"), F.col("r42_payment_status").alias("status"))).alias("last"),
                 F.max("r42_total_price").alias("total"))
            .select("first.track_id", F.when(F.col("last.status") == "paid", F.col("total")).alias("paid")))


def customer_profiles(page_views: DataFrame, conversions: DataFrame, engagements: DataFrame) -> DataFrame:
    """One row per customer over all visitor ids that belong to them."""
    owners = visitor_owners(page_views)

    def events(rows: DataFrame, name: str) -> DataFrame:
        per_id = rows.select("track_id", "id").distinct().join(owners, "track_id").select("cx_id", "id").distinct()
        return per_id.groupBy("cx_id").agg(F.count("id").alias(name))

    seen = (page_views.groupBy("track_id").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
            .join(owners, "track_id").groupBy("cx_id")
            .agg(F.count(F.lit(1)).alias("visitors"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen")))
    orders = customer_orders(conversions).join(owners, "track_id").groupBy("cx_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("revenue"))
    joined = (seen.join(events(page_views, "page_views"), "cx_id", "left")
              .join(events(engagements.where(F.col("event_type") == "click"), "ad_clicks"), "cx_id", "left").join(orders, "cx_id", "left"))
    return joined.select("cx_id", "visitors", F.coalesce("page_views", F.lit(0)).alias("page_views"), "first_seen", "last_seen",
                         *(F.coalesce(c, F.lit(0)).alias(c) for c in ("ad_clicks", "orders")),
                         F.coalesce("revenue", F.lit(0)).cast("decimal(24,2)").alias("revenue"))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Traffic, ad clicks, orders and paid revenue of each known customer."""
    return customer_profiles(*(read_table(spark, root, t) for t in ("page_view", "conversion", "event_performance")))


def outcomes(page_views: DataFrame, products: DataFrame, conversions: DataFrame, engagements: DataFrame) -> DataFrame:
    """Events that followed from the views of each page, by ``ref_id``."""
    pages = page_views.select(F.col("id").alias("view"), "site_number", url_path("url").alias("path")).distinct()
    followed = [("product_events", products, "id"), ("orders", conversions, "r42_order_id"), ("engagements", engagements, "id")]
    events = reduce(DataFrame.unionByName, (
        df.where(F.col("ref_id").isNotNull() & F.col(item).isNotNull())
        .select(F.col("ref_id").alias("view"), F.lit(kind).alias("kind"), F.col(item).cast("string").alias("item")).distinct() for kind, df, item in followed))
    page = ["site_number", "path"]
    items = (pages.join(events, "view").select(*page, "kind", "item").distinct()
             .unionByName(pages.select(*page, F.lit("views").alias("kind"), F.col("view").cast("string").alias("item"))))
    return items.groupBy(*page).agg(*(F.count_if((F.col("kind") == k) & F.col("item").isNotNull()).alias(k) for k in ("views", "product_events", "orders", "engagements")))


def page_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What each page led to: product interactions, orders and ad engagements."""
    return outcomes(*(read_table(spark, root, t) for t in ("page_view", "product_info", "conversion", "event_performance")))
