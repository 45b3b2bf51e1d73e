"""The corpus pipeline and its stages on odd rows and on clashing column names."""

import random

import pytest

import corpus_pipeline

# Names that the stages use for columns of their own.
CLASHING = ("doc", "dropped", "removed_lines", "score", "predicted", "statistics", "hits", "items", "n_words", "found", "kept")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small made-up tables; a document's extra columns all hold its id."""
    rng = random.Random(3)
    text = lambda n: " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))
    plain, item = [text(60) for _ in range(8)], text(12)
    near = plain[0].replace(plain[0].split()[30], "changed")
    texts = [*plain, near, f"{text(30)} {item} {text(30)}", None, "", f"{plain[1]}\n{text(50)}", "long " * 50_000]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [rows[3], rows[11], (None, text(40))]
    root = tmp_path_factory.mktemp("tables")
    extra = ", ".join(f"{c} long" for c in CLASHING)
    docs = spark.createDataFrame([(*r, *[r[0]] * len(CLASHING)) for r in rows], f"doc_id long, text string, {extra}")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_stages_keep_every_column_and_value(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        rows = out.collect()
        assert all(r[c] == r.doc_id for r in rows for c in CLASHING), name
        left[name] = [r.doc_id for r in rows]
        assert stage(spark, docs.limit(0), folder).count() == 0
    everything = [*range(14), 3, 11, None]
    by_id = lambda ids: sorted(ids, key=lambda i: (i is None, i))
    assert by_id(left["quality"]) == by_id(everything)
    # The repeated rows are one; document 8 is document 0 with one word changed.
    assert by_id(left["repeated lines"]) == by_id({*everything} - {8})
    # Document 12 holds document 1 and as much again.
    assert by_id(left["near duplicates"]) == by_id({*everything} - {8})
    assert by_id(left["benchmark passages"]) == by_id(i for i in everything if i != 9)


def test_run_applies_all_stages(spark, folder):
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert got.keys() == {*range(14), None} - {8, 9}
    assert got[10].n_tokens == got[11].n_tokens == 0
    assert all(r.n_tokens == len(r.ids) for r in got.values())
    assert 0 < got[12].n_tokens < got[1].n_tokens  # only the second line is left
