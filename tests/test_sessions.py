"""Ordered work per visitor on small rows written by hand."""

import datetime as dt

from daylake.operators.sessions import latest_touch_at_or_before, sequence_number, session_rows


def at(day, hour, minute, second=0, micro=0):
    return dt.datetime(2024, 1, day, hour, minute, second, micro)


def test_sessions_cross_midnight_and_end_after_more_than_the_gap(spark):
    views = spark.createDataFrame([
        ("a", at(1, 23, 50)), ("a", at(2, 0, 20)), ("a", at(2, 0, 20)),  # exactly the gap: one session
        ("a", at(2, 0, 50, 0, 1)),  # a microsecond more: a new one
        ("b", at(2, 0, 20))], "track_id string, timestamp timestamp_ntz")
    assert sorted(map(tuple, session_rows(views).collect())) == [
        ("a", at(1, 23, 50), at(2, 0, 20), 3), ("a", at(2, 0, 50, 0, 1), at(2, 0, 50, 0, 1), 1), ("b", at(2, 0, 20), at(2, 0, 20), 1)]


def test_sequence_and_last_touch_cross_minutes_and_break_ties_by_id(spark):
    schema = "track_id string, timestamp timestamp_ntz, id long"
    touches = spark.createDataFrame([("a", at(1, 23, 59), 1), ("a", at(1, 23, 59), 2), ("a", at(2, 8, 0), 3)], schema)
    numbered = sequence_number(touches, "track_id", "timestamp", "id")
    assert sorted((r.id, r.seq) for r in numbered.collect()) == [(1, 1), (2, 2), (3, 3)]
    orders = spark.createDataFrame([("a", at(1, 23, 58), "early"), ("a", at(2, 7, 59), "next day"), ("a", at(2, 8, 0), "same time")],
                                   "track_id string, timestamp timestamp_ntz, name string")
    found = latest_touch_at_or_before(orders, touches, "track_id", "timestamp", [])
    assert {r["name"]: r.touch and r.touch.id for r in found.collect()} == {"early": None, "next day": 2, "same time": 3}
