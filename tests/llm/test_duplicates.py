"""Near duplicates, repeated lines and embeddings against brute force."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from daylake.llm import  near_duplicates
from daylake.session import saved


def components(ids, linked):
    """Least id reachable over links, for each id."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_documents_group_as_by_comparing_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = []
    for _ in range(6):  # made-up families of edited copies
        base = [word() for _ in range(80)]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(80)] = word()
            texts.append(" ".join(copy))
    texts += ["", None, " \n", "Two words", "two  WORDS", "one", texts[0].upper(), "word " * 30_000]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    want = components(range(len(texts)), links)
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {i: (len(sets[i]), want[i]) for i in want}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(set(want.values())) and len(kept) == len(set(want.values())) + 1
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_kept_or_dropped_by_themselves(spark):
    copied, other, third = (" ".join(f"{name}{i}" for i in range(40)) for name in ("copied", "other", "third"))
    docs = spark.createDataFrame([(1, copied), (2, copied + " end"), (2, other), (3, third), (3, third + " end"), (3, other[::-1])],
                                 "doc_id long, text string")
    groups = sorted((r.doc_id, r.component_id, r.n_shingles) for r in near_duplicates.near_duplicates(docs).collect())
    assert groups == [(1, 1, 36), (2, 1, 37), (2, 2, 36), (3, 3, 36), (3, 3, 36), (3, 3, 37)]
    kept = [r.text for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert len(kept) == 4 and {copied, other, other[::-1]} < set(kept)


def test_each_sketch_coordinate_is_filled():
    for size in (1, 2, 50, 5000):
        coords = near_duplicates.sketch(np.arange(1, size + 1, dtype=np.uint64))
        assert len(coords) == near_duplicates.SKETCH and coords.max() < 2**64 - 1


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes]), pa.array([batch.num_rows])], names=["size", "n"])

    texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    rows = saved(texts.mapInArrow(sizes, "size long, n long"), "sizes").collect()
    assert sum(r.n for r in rows) == 2000 and max(r.size for r in rows) < 5_000_000


def edited_line(rng, line, edits, spread):
    """The line with so many words replaced, added or removed, at even distances or anywhere."""
    out = list(line)
    at = [(i + 1) * len(line) // (edits + 1) for i in range(edits)] if spread else rng.sample(range(len(line)), edits)
    for i in sorted(at, reverse=True):
        kind = "replace" if spread else rng.choice(["replace", "add", "remove"])
        out[i:i + (kind != "add")] = [] if kind == "remove" else [f"new{rng.randrange(10**9)}"]
    return out
