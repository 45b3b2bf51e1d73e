"""Order facts from order lines and payment updates.

An order is a distinct non-null ``r42_order_id``.  Its latest row (greatest
timestamp, then greatest id; null timestamps lowest) gives its status; its
total is the greatest non-null order total; its first row (least non-null
timestamp, then least id) gives the order time, site and visitor.  All of it is
one aggregation with partial (map-side) combining, so a busy order never
gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _latest(ts: str = "timestamp"):
    return F.struct(F.col(ts).isNotNull().alias("has_ts"), F.col(ts).alias("ts"), F.col("id"),
                    F.col("r42_payment_status").alias("status"))


def _first(ts: str = "timestamp"):
    return F.when(F.col(ts).isNotNull(), F.struct(F.col(ts).alias("ts"), F.col("id"),
                                                   F.col("site_number"), F.col("track_id")))


def order_state(conversion: DataFrame) -> DataFrame:
    """Mergeable per-order state (see ``merge_order_state``)."""
    return (conversion.where(F.col("r42_order_id").isNotNull())
            .groupBy("r42_order_id").agg(
                F.max(_latest()).alias("_latest"),
                F.max("r42_total_price").alias("total"),
                F.min(_first()).alias("_first"),
                F.array_sort(F.collect_set("r42_product_id")).alias("_products")))


def merge_order_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert the rows of a load batch into the order state.  Every part is a
    max, min or set union, so merging is order-independent and replaying a
    batch changes nothing."""
    new = order_state(batch)
    if state is None:
        return new
    s, b = state.alias("s"), new.alias("b")
    return s.join(b, "r42_order_id", "full_outer").select(
        "r42_order_id",
        F.greatest("s._latest", "b._latest").alias("_latest"),
        F.greatest("s.total", "b.total").alias("total"),
        F.least("s._first", "b._first").alias("_first"),
        F.array_sort(F.array_union(F.coalesce("s._products", F.array()), F.coalesce("b._products", F.array())))
        .alias("_products"))


def order_facts(state: DataFrame) -> DataFrame:
    """Readable order facts from the state."""
    return state.select(
        "r42_order_id",
        F.col("_latest.status").alias("status"), F.col("_latest.ts").alias("status_time"),
        "total", F.size("_products").cast("bigint").alias("lines"),
        F.col("_first.ts").alias("order_time"), F.col("_first.site_number").alias("site_number"),
        F.col("_first.track_id").alias("track_id"))


def orders(conversion: DataFrame) -> DataFrame:
    return order_facts(order_state(conversion))
