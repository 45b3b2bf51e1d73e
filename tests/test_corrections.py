"""Correcting streams over hand-written rows that arrive in parts, with a stop and a repeated batch."""

import os

from daylake.streaming import corrections, jobs

CLICKS = "track_id string, timestamp timestamp_ntz, id bigint, ad_id bigint, event_type string"
ORDERS = "track_id string, timestamp timestamp_ntz, id bigint, r42_order_id string"


def forget_last_commit(checkpoint):
    """Leave the checkpoint as if the last batch had been stopped after writing."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_late_clicks_correct_credits_across_restarts(spark, scratch_dir):
    def arrive(name, rows, schema):
        columns = [f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[0]}" for c in schema.split(", ")]
        text = ", ".join(f"{c.split()[0]} string" for c in schema.split(", "))
        spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in rows], text).selectExpr(*columns).write.mode("append").parquet(f"{scratch_dir}/{name}")

    def run():
        streams = [jobs.read_stream(spark, f"{scratch_dir}/{n}", s) for n, s in (("clicks", CLICKS), ("orders", ORDERS))]
        got = corrections.click_order_stream(*streams, f"{scratch_dir}/checkpoint", f"{scratch_dir}/out")
        return sorted((r.r42_order_id, r.ad_id) for r in got.collect())

    arrive("clicks", [("a", "2024-01-01 10:00:00", 1, 11, "click"), ("a", "2024-01-02 10:00:00", 2, 12, "view"), ("b", "2024-01-01 00:00:00", 3, 13, "click")], CLICKS)
    arrive("orders", [("a", "2024-01-03 10:00:00", 1, "o1"), ("b", "2024-01-08 00:00:01", 2, "o2")], ORDERS)
    assert run() == [("o1", 11)]
    arrive("clicks", [("a", "2024-01-02 09:00:00", 4, 14, "click"), ("a", "2024-01-02 09:00:00", 4, 14, "click")], CLICKS)
    arrive("orders", [("b", "2024-01-08 00:00:00", 5, "o2")], ORDERS)
    assert run() == [("o1", 14), ("o2", 13)]
    forget_last_commit(f"{scratch_dir}/checkpoint")
    assert run() == [("o1", 14), ("o2", 13)]
