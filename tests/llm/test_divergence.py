"""Source divergence against SQL and with many small blocks."""

import pytest
from conftest import assert_same_rows, data_dir, duck

from daylake.llm import divergence
from daylake.llm.common import reference_sql

SQL = reference_sql("source_divergence")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_values_as_sql(spark, folder):
    assert_same_rows(divergence.document_source_divergence(spark, data_dir(folder)), duck(data_dir(folder)), SQL)


def odd_documents(spark):
    texts = ["Red fox, red sky", "red FOX", "blue sky", "", None, "123 -- 4", "über Füchse über", "fox " * 400_000]
    rows = [(i, texts[i % len(texts)], None if i % 5 == 0 else "ab"[i % 2], None if i % 11 == 0 else f"s{i % 7}") for i in range(120)]
    return spark.createDataFrame([*rows, *rows[:9], (500, "!", "empty", "one"), (501, None, "empty", "two")], "doc_id long, text string, lang string, source string")


def test_odd_rows_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES_AT_ONCE", 2)
    monkeypatch.setattr(divergence, "TERMS_AT_ONCE", 2)
    docs = odd_documents(spark)
    import duckdb
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    clashing = docs.selectExpr("*", "1 as term", "2 as n", "3 as share", "4 as part")
    result = divergence.source_divergence(clashing)
    assert_same_rows(result, con, SQL)
    assert [(r.source, r.item, r.value) for r in result.where("lang = 'empty'").orderBy("source").collect()] == [("one", "two", 0), ("two", "one", 0)]
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_long_texts_are_split_between_terms():
    text = (b"Abc de1f " * 400_000)
    parts = list(divergence._terms(text))
    assert len(parts) > 1 and sum(map(len, parts)) == 1_200_000 and {t for p in parts for t in p} == {b"abc", b"de", b"f"}
