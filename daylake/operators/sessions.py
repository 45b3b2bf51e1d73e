"""Per-visitor ordered operations that stay balanced when one visitor is huge.

A window partitioned by visitor alone sends all of a visitor's rows to one
task; a crawler with a third of the traffic would then stall the job.  These
operators work inside short time slots of a visitor, and carry what crosses a
slot (the open session, the running count, the last touch) through a table with
one row per visitor and active slot, which grows with time and not with traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A view more than this many seconds after the previous one starts a session.
SESSION_GAP_SECONDS = 1800


def _micros(ts: str):
    """Microseconds since the epoch of the wall-clock value; monotonic and
    independent of the session time zone, for numeric range frames."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            F.col(ts).cast("timestamp_ntz"))


def _minute(ts: str):
    """Number of the wall-clock minute, the slot of ordered work."""
    return F.floor(_micros(ts) / F.lit(60_000_000))


def session_rows(views: DataFrame, key: str = "track_id", ts: str = "timestamp",
                 gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per inactivity session: ``key, session_start, session_end, views``.

    ``views`` needs non-null ``key`` and ``ts``.  Views in one slot as wide as the
    gap always share a session, so only slots are put in order.
    """
    gap = gap_seconds * 1_000_000
    slots = (views.select(key, ts, _micros(ts).alias("_us")).groupBy(key, F.floor(F.col("_us") / F.lit(gap)).alias("_slot"))
             .agg(F.min(ts).alias("_from"), F.max(ts).alias("_to"), F.min("_us").alias("_first"), F.max("_us").alias("_last"),
                  F.count(F.lit(1)).alias("_n")))
    in_order = Window.partitionBy(key).orderBy("_slot")
    previous = F.lag("_last").over(in_order)
    slots = slots.withColumn("_start", F.when(previous.isNull() | (F.col("_first") - previous > gap), F.col("_first")))
    return (slots.withColumn("_start", F.max("_start").over(in_order)).groupBy(key, "_start")
            .agg(F.min("_from").alias("session_start"), F.max("_to").alias("session_end"), F.sum("_n").alias("views"))
            .select(key, "session_start", "session_end", "views"))


def sequence_number(rows: DataFrame, key: str, ts: str, *order: str, name: str = "seq") -> DataFrame:
    """Number each key's rows 1, 2, ... in (ts, *order) order.

    Rows are numbered inside (key, minute) windows; each minute's offset is the
    running count of the key's earlier minutes.
    """
    rows = rows.withColumn("_slot", _minute(ts))
    local = F.row_number().over(Window.partitionBy(key, "_slot").orderBy(ts, *order))
    counts = rows.groupBy(key, "_slot").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (rows.withColumn("_local", local).join(offsets.select(key, "_slot", "_offset"), [key, "_slot"])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_slot", "_local", "_offset"))


def latest_touch_at_or_before(events: DataFrame, touches: DataFrame, key: str, ts: str,
                              touch_fields: list[str]) -> DataFrame:
    """As-of join: for each event row, the key's latest touch with time at or
    before the event's ``ts`` (ties: greatest ``id``), as struct ``touch``.

    Events and touches are unioned and scanned in (key, minute) windows; touches
    of earlier minutes arrive through a running maximum over one row per minute.  ``touches`` needs ``key, ts, id`` and ``touch_fields``.
    """
    touch_struct = F.struct(F.col(ts).alias("touch_time"), F.col("id"), *[F.col(f) for f in touch_fields])
    t = touches.select(key, ts, F.lit(0).alias("_kind"), touch_struct.alias("_t"))
    event_cols = [c for c in events.columns if c not in (key, ts)]
    e = events.select(key, ts, F.lit(1).alias("_kind"), F.lit(None).cast(t.schema["_t"].dataType).alias("_t"),
                      *event_cols)
    for c in event_cols:
        t = t.withColumn(c, F.lit(None).cast(events.schema[c].dataType))
    both = t.unionByName(e).withColumn("_slot", _minute(ts))
    in_slot = Window.partitionBy(key, "_slot").orderBy(ts, "_kind").rowsBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("_same_slot", F.max("_t").over(in_slot))
    slots = both.groupBy(key, "_slot").agg(F.max("_t").alias("_slot_last"))
    slots = slots.withColumn("_before", F.max("_slot_last").over(
        Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)))
    out = (both.where(F.col("_kind") == 1).join(slots.select(key, "_slot", "_before"), [key, "_slot"])
           .withColumn("touch", F.coalesce("_same_slot", "_before")))
    return out.select(key, ts, *event_cols, "touch")
