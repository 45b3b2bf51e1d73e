"""Feed lines, campaign lines and day writes with hand-written expected rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daylake.functions.text import is_json_object
from daylake.sinks.files import write_day
from daylake.streaming.jobs import run_identity_ingest


@pytest.mark.parametrize("line, whole", [
    ('{"trackId":"a"}', True), ("{}", True), (' {"a":{"b":[1,2]}} ', True), ('{"a":1,"a":2}', True),
    # Deliberately malformed lines.
    ('{"trackId":"a"}]junk', False), ('{"trackId":"a"}}', False), ("{'trackId':'a'}", False), ('{"a":1} {"b":2}', False),
    ('{"a":1},"b":2', False), ("[1]", False), ('{"a":1', False)])
def test_a_record_is_exactly_one_json_object(spark, line, whole):
    assert spark.createDataFrame([(line,)], "line string").select(is_json_object("line")).first()[0] is whole


CAMPAIGN = [('"' + "x" * 50_000 + '",b', "x" * 50_000, "b"), ('"",b', "", "b"), (",b", None, "b"), ("a", "a", None),
            ('"a ""q"" b", c ,d', 'a "q" b', " c "), ('"a,b","c,d"', "a,b", "c,d")]


def test_replacing_a_day_with_no_rows_clears_it(spark, tmp_path):
    rows, path = spark.createDataFrame([("a",)], "v string"), str(tmp_path / "t")
    for day in ("2024-01-01", "2024-01-02"):
        write_day(rows, path, day)
    write_day(rows.limit(0), path, "2024-01-02", mode="replace")
    left = spark.read.parquet(path).where(F.col("partition_date").isNotNull()).collect()
    assert [(r.v, r.partition_date) for r in left] == [("a", dt.date(2024, 1, 1))]


def test_feed_stream_reads_late_files_once_across_restarts(spark, tmp_path):
    import gzip
    import os
    feed = tmp_path / "feed" / "linkfeed"
    feed.mkdir(parents=True)

    def arrive(day: str, age_days: int = 0) -> None:
        path = feed / f"{day}_0101_n1.json.gz"
        with gzip.open(path, "wt") as f:
            f.write(f'{{"trackId":"t{day}","partnerNumber":4242,"partnerCookie":"c"}}\n')
        stamp = path.stat().st_mtime - 86_400 * age_days
        os.utime(path, (stamp, stamp))

    run = lambda: sorted(r.UUID for r in run_identity_ingest(
        spark, str(tmp_path / "feed"), str(tmp_path / "progress"), str(tmp_path / "table")).collect())
    arrive("20240105")
    assert run() == ["t20240105"]
    arrive("20240104", age_days=10)
    arrive("20240105")  # sent again under its old name
    assert run() == ["t20240104", "t20240105"]


def test_a_repeated_field_counts_once_per_line(spark, tmp_path):
    from daylake.plans.identity import feed_field_profile
    lines = ['{"trackId":"a","trackId":7,"x":null}', '{"trackId":"b"}', '{"trackId":"c"}}', '{"trackId":"d"} {}', "{'trackId':'e'}", ""]
    spark.createDataFrame([("f/20240101.json.gz", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string").write.parquet(f"{tmp_path}/feed_lines.parquet")
    got = {r.field: tuple(r)[1:] for r in feed_field_profile(spark, str(tmp_path)).collect()}
    assert got == {"trackId": (2, 2, ["number", "string"]), "x": (1, 0, [])}
