"""Hard negatives against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from daylake.llm import hard_negatives


def brute_force(rows, anchors, positives=5, negatives=3):
    vectors = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows}
    inner = lambda a, b: sum(x * y for x, y in zip(vectors[a][1], vectors[b][1]))
    best = lambda anchor, ids: sorted((-inner(anchor, i), i) for i in ids)
    out = []
    for a in anchors:
        same = [i for i in vectors if i != a and vectors[i][0] == vectors[a][0]]
        for p, positive in best(a, same)[:positives]:
            far = [(n, i) for n, i in best(a, [i for i in vectors if vectors[i][0] != vectors[a][0]]) if -50 * p <= -100 * n <= -95 * p]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(far[:negatives], 1)]
    return sorted(out)


def test_same_rows_as_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 150)
    monkeypatch.setattr(hard_negatives, "SCORED_AT_ONCE", 8)
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(6, 9))
    made = [(i, [float(x) for x in centres[i % 6] + rng.normal(size=9) * 0.4], int(rng.integers(3))) for i in range(400)]
    made += [(i + 400, made[i][1], (made[i][2] + 1) % 3) for i in range(40)]  # copies with another label tie with their originals
    odd = [(None, made[0][1], 1), (900, None, 1), (901, [None] * 9, 1), (902, [float("nan")] * 9, 1), (903, [float("inf")] * 9, 0), (904, made[0][1], None)]
    shorter = [(905, [1.0, 2.0], 1), (906, [], 2)]
    frame = spark.createDataFrame([*made, made[7], *odd, *shorter], "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as vector", "2 as shelf")
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    want = brute_force([(i, [*v, *[0.0] * (9 - len(v))], label) for i, v, label in made + shorter], range(0, 440, 10))
    assert len(want) > 300 and sorted(map(tuple, got.collect())) == want
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(frame, F.lit(False)).count() == 0


def test_cells_are_visited_by_falling_bounds():
    import pyarrow as pa
    rng = np.random.default_rng(3)
    vectors = rng.integers(-200, 200, size=(3000, 8)).astype(float)
    rows = pa.table({"vec_id": np.arange(3000), "label": ["x"] * 3000, "vector": pa.array(vectors.tolist())})
    cells = hard_negatives.Cells(rows, [hard_negatives.fit_codes(vectors[:, :4]), hard_negatives.fit_codes(vectors[:, 4:])])
    anchor, seen = vectors[5], []
    scores = cells.vectors @ anchor
    for found, later in cells.visit(anchor, None):
        seen.extend(found.tolist())
        rest = np.setdiff1d(np.arange(3000), seen)
        assert not len(rest) or scores[rest].max() <= later
    assert sorted(seen) == list(range(3000))
