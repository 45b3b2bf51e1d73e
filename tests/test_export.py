import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from daylake.operators.conform import ContractError, conform
from daylake.plans import export, removal
from daylake.plans.retention import expire_stored, store_events
from daylake.sinks.files import write_partitioned
from daylake.sources.tables import TableSource


class BrokenSource(TableSource):
    """Reads like a TableSource but one table lacks a contract column."""

    def read(self, table):
        df = super().read(table)
        return df.drop("site_id") if table == "event_performance" else df


def test_conform_is_idempotent(spark):
    df = conform(TableSource(spark, data_dir("odd")).read("conversion"), "conversion")
    again = conform(df, "conversion")
    assert df.schema == again.schema
    assert df.exceptAll(again).count() == 0


def test_extra_column_passes_through(spark):
    df = TableSource(spark, data_dir("sf0.01")).read("page_view").withColumn("extra", F.lit(7))
    out = conform(df, "page_view")
    assert out.columns == df.columns and dict(out.dtypes)["extra"] == "int"


def test_unknown_table_is_rejected(spark, scratch_dir):
    with pytest.raises(ContractError):
        export.run_daily_export(spark, TableSource(spark, data_dir("sf0.01")), scratch_dir, "2024-01-17",
                                tables=("page_view", "sessions"))


def test_one_failed_table_leaves_the_rest(spark, scratch_dir):
    status = {r.table: (r.rows, r.status) for r in export.run_daily_export(
        spark, BrokenSource(spark, data_dir("sf0.01")), scratch_dir, "2024-01-17").collect()}
    assert status["event_performance"] == (None, "failed")
    assert all(s == "written" for t, (_, s) in status.items() if t != "event_performance")
    assert sorted(os.listdir(scratch_dir)) == ["conversion", "pageview", "productinfo"]


def test_rerun_and_empty_day(spark, scratch_dir):
    source = TableSource(spark, data_dir("sf0.01"))
    first = {r.table: r.rows for r in export.run_daily_export(spark, source, scratch_dir, "2024-01-17").collect()}
    export.run_daily_export(spark, source, scratch_dir, "2024-01-18")
    again = {r.table: r.rows for r in export.run_daily_export(spark, source, scratch_dir, "2024-01-17").collect()}
    assert first == again
    counts = {(r.table, r.partition_date): r.rows for r in export.lake_day_counts(spark, scratch_dir).collect()}
    for table, rows in first.items():
        assert counts[(table, dt.date(2024, 1, 15))] == rows
        assert (table, dt.date(2024, 1, 16)) in counts
    empty = export.run_daily_export(spark, source, scratch_dir, "2030-01-01").collect()
    assert {(r.rows, r.status) for r in empty} == {(0, "empty")}
    assert not any("2029-12-30" in d for t in os.listdir(scratch_dir) for d in os.listdir(os.path.join(scratch_dir, t)))


def test_day_boundaries(spark):
    from daylake.operators.events import filter_event_day
    rows = [(1, dt.datetime(2024, 1, 15)), (2, dt.datetime(2024, 1, 15, 23, 59, 59, 999999)),
            (3, dt.datetime(2024, 1, 16)), (4, None)]
    df = spark.createDataFrame(rows, "id bigint, timestamp timestamp_ntz")
    assert sorted(r.id for r in filter_event_day(df, "2024-01-15").collect()) == [1, 2]


def files_of(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def counts_of(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_retention_laws(spark, scratch_dir):
    source = TableSource(spark, data_dir("odd"))
    store = store_events(source, scratch_dir + "/a")
    before = files_of(store)
    first = counts_of(expire_stored(spark, store, "2024-02-15"))
    assert {f for f in before ^ files_of(store) if "partition_date=2024-01-15" not in f} == set()
    after = files_of(store)
    assert counts_of(expire_stored(spark, store, "2024-02-16", tables=["conversion"]))["conversion"][0] > 0
    for table, (gone, kept) in first.items():
        assert gone > 0 and gone + kept == source.read(table).count()
    second = counts_of(expire_stored(spark, store, "2024-02-15"))
    assert all(second[t] == (0, first[t][1]) for t in first if t != "conversion")
    assert after != before
    through = counts_of(expire_stored(spark, store_events(source, scratch_dir + "/b"), "2024-02-15", "through"))
    later = counts_of(expire_stored(spark, store_events(source, scratch_dir + "/c"), "2024-03-01", "through"))
    assert all(later[t][0] >= through[t][0] for t in later)


def test_erasure_changes_only_days_with_requested_visitors(spark, scratch_dir):
    path = scratch_dir + "/lake"
    rows = [("2024-01-01", " Ann ", 1), ("2024-01-01", "bob", 2), ("2024-01-02", "bob", 3), ("2024-01-03", "ANN", 4), ("2024-01-03", None, 5), ("2024-01-04", "ann", 6)]
    events = spark.createDataFrame(rows, "day string, track_id string, id int").selectExpr("cast(day as date) as partition_date", "track_id", "id")
    write_partitioned(events, f"{path}/conversion")
    links = spark.createDataFrame([("x", "42", "ann"), ("Bob", "42", "y"), ("bob", "7", None)], "UUID string, key string, Value string")
    write_partitioned(links.withColumn("partition_date", F.lit("2024-01-01").cast("date")), f"{path}/identity")
    untouched = {f for f in files_of(path) if "2024-01-02" in f}
    ids = spark.createDataFrame([("Ann  ",), ("ann",), (None,), ("  ",)], "id string")
    assert counts_of(removal.erase_visitors(spark, path, ids, ["conversion"])) == {"conversion": (3, 3), "identity": (1, 2)}
    assert untouched and untouched <= files_of(path)
    left = files_of(path)
    assert counts_of(removal.erase_visitors(spark, path, ids, ["conversion"])) == {"conversion": (0, 3), "identity": (0, 2)}
    assert files_of(path) == left
    assert sorted(r.id for r in spark.read.parquet(f"{path}/conversion").collect()) == [2, 3, 5]


class Events:
    """Page views with the given event and load times."""

    def __init__(self, spark, times):
        columns = TableSource(spark, data_dir("odd")).read("page_view").schema
        rows = spark.createDataFrame([(i, *t) for i, t in enumerate(times)], "id bigint, event string, load string")
        self.rows = rows.select(*(F.lit(None).cast(c.dataType).alias(c.name) if c.name not in ("id", "timestamp", "data_date") else
                                  {"id": F.col("id"), "timestamp": F.col("event").cast(c.dataType), "data_date": F.col("load").cast(c.dataType)}[c.name].alias(c.name)
                                  for c in columns))

    def read(self, table):
        return self.rows


def test_late_rows_are_added_once_by_the_first_run_that_sees_them(spark, scratch_dir):
    source = Events(spark, [("2024-01-01 10:00:00", "2024-01-02 00:00:00"), ("2024-01-01 23:59:59", "2024-01-03 00:00:00"),
                            ("2024-01-01 12:00:00", "2024-01-03 00:00:01"), ("2024-01-01 12:00:00", "2024-01-06 00:00:00"),
                            ("2024-01-02 00:00:00", "2024-01-01 00:00:00"), (None, "2024-01-02 00:00:00")])
    ids = lambda lake: sorted((r.id, str(r.partition_date), str(r.run_date)) for r in spark.read.parquet(f"{lake}/pageview").collect())
    by_day, at_once = scratch_dir + "/days", scratch_dir + "/once"
    for day in (3, 4, 5, 6, 4, 6):  # two runs are repeated
        export.catch_up_export(source, by_day, f"2024-01-0{day}", tables=["page_view"])
    export.catch_up_export(source, at_once, "2024-01-03", "2024-01-06", tables=["page_view"])
    want = [("0", "2024-01-01", "2024-01-03"), ("1", "2024-01-01", "2024-01-03"), ("2", "2024-01-01", "2024-01-04"),
            ("3", "2024-01-01", "2024-01-06"), ("4", "2024-01-02", "2024-01-04")]
    assert ids(by_day) == ids(at_once) == want
    counts = [(str(r.partition_date), r.on_time, r.late, str(r.last_run)) for r in export.catch_up_counts(spark, by_day, ["page_view"]).orderBy("partition_date").collect()]
    assert counts == [("2024-01-01", 2, 2, "2024-01-06"), ("2024-01-02", 1, 0, "2024-01-04")]


def test_month_end_cutoffs():
    from daylake.functions.dates import months_before
    for day in ("2024-03-29", "2024-03-30", "2024-03-31"):
        assert months_before(day) == dt.date(2024, 2, 29)
    assert months_before("2024-01-31") == dt.date(2023, 12, 31)


def test_marking_requested_rows_broadcasts_no_ids(spark):
    requests = spark.createDataFrame([("a",), ("b",)], "id string")
    table = spark.createDataFrame([(" A ", 1), ("c", 2), (None, 3)], "track_id string, n int")
    marked = removal.requested_by(requests, "track_id")(table)
    assert {r.n: r._gone for r in marked.collect()} == {1: True, 2: False, 3: False}
    assert "Broadcast" not in marked._jdf.queryExecution().executedPlan().toString()
