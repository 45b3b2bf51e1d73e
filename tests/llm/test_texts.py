"""Decontamination, chat formatting, private data and classifiers."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from daylake.llm import chat, decontaminate, private_data, quality, toxicity


@pytest.mark.parametrize("chars", [20_000_000, 60])
def test_benchmark_passages_are_found(spark, monkeypatch, chars):
    monkeypatch.setattr(decontaminate, "BROADCAST_CHARS", chars)  # 60: several parts
    item = " ".join(f"w{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (None, "clean")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, f"x {item.upper()}! y", 0), (2, "a SHORT, item b", 0), (3, " ".join(item.split()[:9]) + " clean", 0), (4, None, 0), (5, "", 0)],
        "doc_id long, text string, hits int")
    got = {r.doc_id: (r.n_words, len(r.hits), r["items"]) for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert got == {1: (14, 12, ["1"]), 2: (4, 2, ["2"]), 3: (10, 0, []), 4: (0, 0, []), 5: (0, 0, [])}
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [3, 4, 5]


def test_best_branch_of_a_reply_tree(spark):
    # A made-up tree: 1 is answered by 2 and 3, 3 by 4; the parent of 9 is unknown.
    rows = [("c", 1, None, "user", "hi", 0.0), ("c", 2, 1, "assistant", "low", 0.1), ("c", 3, 1, "assistant", "<|end|> <\\|", 0.9),
            ("c", 4, 3, None, None, None), ("d", 9, 8, "user", "x<", 1.0), (None, 1, None, "user", "lost", 0.0)]
    messages = spark.createDataFrame(rows, "conv_id string, node long, parent long, role string, text string, score double")
    got = chat.format_conversations(messages, branches=2).withColumn("turns", chat.parse_turns(F.col("conversation"))).collect()
    turns = {(r.conv_id, r["rank"]): [(t.role, t.text) for t in r.turns] for r in got}
    assert turns == {("c", 1): [("user", "hi"), ("assistant", "<|end|> <\\|"), ("", "")],
                     ("c", 2): [("user", "hi"), ("assistant", "low")], ("d", 1): [("user", "x<")]}
    second = next(r for r in got if (r.conv_id, r["rank"]) == ("c", 2))
    assert [second.conversation[s.begin:s.begin + s.length] for s in second.learn] == ["low"]


def test_cycles_of_replies_are_an_error(spark):
    rows = [("c", 1, 2), ("c", 2, 1)]
    with pytest.raises(ValueError):
        chat.root_to_leaf(spark.createDataFrame(rows, "conv_id string, node long, parent long"))


def test_private_spans(spark):
    # Invented addresses and numbers.
    text = "é mail a.b@x.example.com, 10.0.0.256 or 81.2.3.4; card 4111 1111 1111 1111 tel +1 (555) 010-9999 password=a1b2c3d4e5"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1" * 100_000)], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, text[s.begin:s.end]) for s in r.spans] for r in private_data.find_private_data(docs).collect()}
    assert got[1][:4] == [("email", "a.b@x.example.com"), ("ip", "81.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert got[2] == got[3] == got[4] == []
    assert private_data.find_private_data(docs.limit(0)).count() == 0


def test_labelers_that_agree_are_trusted():
    patterns = np.array([[2, 2, 2], [1, 1, 1], [2, 2, 1], [1, 1, 2]])
    chance = private_data.reliability(patterns, np.array([50, 50, 10, 10]))
    assert chance[0] > 0.9 > 0.5 > 0.1 > chance[1] and chance[2] > 0.5 > chance[3]


def held_out_pairs(spark, scores, label, name):
    """Predicted and true label of the documents that the classifier has not learned from."""
    root = data_dir(name)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", label)
    return [(r[0], r[1]) for r in scores(spark, root).where("held_out").join(labels, "doc_id").select("predicted", label).collect()]


def test_held_out_quality(spark):
    pairs = held_out_pairs(spark, quality.quality_scores, "quality", "sf0.01")
    assert sum(a == b for a, b in pairs) >= 0.95 * len(pairs)


def test_held_out_toxicity(spark):
    pairs = held_out_pairs(spark, toxicity.toxicity_scores, "toxic", "sf0.1")
    found, caught = sum(a for a, _ in pairs), sum(a and b for a, b in pairs)
    assert caught >= 0.7 * sum(b for _, b in pairs) and caught >= 0.85 * found
    assert sum(a == b for a, b in pairs) >= 0.9 * len(pairs)


def test_classifiers_take_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "text"), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    for model in (quality, toxicity):
        scores = [r.score for r in model.score_documents(docs, model.train(docs, labels)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert quality.keep_good(docs, labels).count() == 4


def test_rare_toxic_words_count(spark):
    # Made-up texts: one toxic word in 16 of 2,400 toxic documents and in no other.
    rows = [(i, f"vile{' rareinsult' if i < 16 else ''} text", 1) for i in range(2_400)] + [(i, "plain text", 0) for i in range(2_400, 14_400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert {b"vile", b"rareinsult"} <= model.weights.keys()


def test_terms_are_not_capped(spark):
    # Made-up texts: 900 toxic words in 20 toxic documents each, and in no other.
    rows = [(i, "plain " + " ".join(f"v{(i * 30 + j) % 900}" for j in range(30)), 1) for i in range(600)]
    table = spark.createDataFrame([*rows, *((i, "plain text", 0) for i in range(600, 6_000))], "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert len({t for t in model.weights if t.startswith(b"v")}) > 800


def test_documents_are_learned_from_in_shares(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SHARE", 100)
    docs = spark.range(1_000).selectExpr("id doc_id", "array(cast(id % 2 as int)) terms")
    model = toxicity.fit([np.array([1])] * 20, docs, [b"mild", b"vile"], 0.3)
    assert model.weights[b"vile"] > 0 > model.weights[b"mild"]


def test_quality_is_learned_from_all_labelled_documents(spark):
    docs = spark.range(40_000).selectExpr("id doc_id", "'some text' text")
    n = docs.where(~quality.held_out(F.col("doc_id"))).count()
    model = quality.train(docs, docs.selectExpr("doc_id", "1 quality"))
    # The share of good documents, with nine good ones and a bad one added.
    assert n > 25_000 and abs(model.bias - np.log(n + 9)) < 1e-3


def test_quality_is_learned_in_shares(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARE", 150)
    # Made-up texts: every third document repeats one word.
    text = "if(id % 3 = 0, repeat('spam ', 20 + id % 7), concat_ws(' ', transform(sequence(1, 20 + id % 7), i -> id * i))) text"
    docs = spark.range(800).selectExpr("id doc_id", text)
    model = quality.train(docs, docs.selectExpr("doc_id", "int(doc_id % 3 > 0) quality"))
    wrong = quality.score_documents(docs, model).where("(score > 0.5) != (doc_id % 3 > 0)")
    assert model.rules and wrong.count() == 0


def test_rules_compile_to_the_same_scores(spark):
    rng = random.Random(8)
    x = np.array([[rng.random() for _ in quality.STATISTICS] for _ in range(400)])
    y = ((x[:, 0] > 0.5) & (x[:, 1] > 0.3)).astype(float)
    model = quality.fit_rules(x, y)
    frame = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "i int, s array<double>")
    scores = np.array([r[1] for r in sorted(frame.select("i", model.score(F.col("s"))).collect())])
    assert ((scores > 0.5) == (y == 1)).mean() > 0.95
