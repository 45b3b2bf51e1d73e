import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir, duck
from daylake.plans import audit


def test_column_profile_matches_pandas(spark):
    root = data_dir("odd")
    got = {(r.table, r.column): (r.rows, r.nulls, r.blank_texts, r.distinct_values)
           for r in audit.column_quality_profile(spark, root).collect()}
    con = duck(root)
    for table in ("page_view", "conversion"):
        pdf = con.execute(f"SELECT * FROM {table}").df()
        for col in pdf.columns:
            s = pdf[col]
            text = s.dtype == object and s.dropna().map(lambda v: isinstance(v, str)).all()
            blanks = int(s.dropna().map(lambda v: v.strip() == "" if isinstance(v, str) else False).sum()) if text else 0
            want = (len(s), int(s.isna().sum()), blanks, int(s.dropna().nunique()))
            assert got[(table, col)] == want, (table, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folder):
    root = data_dir(folder)
    pv = duck(root).execute("SELECT track_id FROM page_view").df()
    n = len(pv)
    exact = Counter(pv.track_id.dropna())
    got = {r.track_id: r.views_est for r in audit.heavy_hitter_visitors(spark, root).collect()}
    assert len(got) <= 20
    for visitor, views in exact.items():
        if views >= 0.01 * n:
            assert visitor in got
    for visitor, est in got.items():
        assert abs(est - exact[visitor]) <= 0.001 * n and exact[visitor] >= 0.005 * n


def test_too_many_heavy_hitters_are_an_error(spark, scratch_dir):
    views = spark.range(2_100).selectExpr("concat('visitor', id % 21) AS track_id")
    views.write.parquet(f"{scratch_dir}/page_view.parquet")
    with pytest.raises(ValueError, match="more than 20 visitors"):
        audit.heavy_hitter_visitors(spark, scratch_dir)


def test_sample_is_repeatable_sub_multiset(spark):
    root = data_dir("sf0.01")
    full = Counter(map(tuple, spark.read.parquet(root + "/page_view.parquet").collect()))
    a = Counter(map(tuple, audit.sample_page_views(spark, root).collect()))
    b = Counter(map(tuple, audit.sample_page_views(spark, root).collect()))
    n = sum(full.values())
    assert a == b and not (a - full)
    assert abs(sum(a.values()) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def test_approx_unique_visitors_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(root).execute(
        "SELECT site_number, CAST(\"timestamp\" AS DATE), count(*), count(DISTINCT track_id) FROM page_view "
        "WHERE \"timestamp\" IS NOT NULL GROUP BY ALL").fetchall()}
    got = audit.approx_unique_visitors_site_day(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        views, visitors = exact[(r.site_number, r.day)]
        assert r.views == views and abs(r.visitors_est - visitors) <= 0.05 * visitors
