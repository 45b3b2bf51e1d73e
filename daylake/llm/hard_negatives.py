"""Hard negatives for contrastive training, found with an inverted multi-index.

For an anchor and one of its best matches of the same label, a hard negative is a row of
another label that scores nearly as high, but not so high that it may be a match itself.

The index cuts vectors into two halves and gives each half the nearest of a few codes.  The
pair of codes is a row's cell.  A half's inner product with the anchor is at most that
of its code plus the code's radius times the length of the anchor's half.  A heap visits cells
by the sum of both bounds (multi-sequence algorithm, Babenko and Lempitsky, CVPR 2012) and
stops when no cell left can hold a better row than those found, so results are exact.

Anchors and rows are dealt into blocks, and each pair of blocks is searched by one task.
The best of all blocks give the positives, whose scores set the windows of the second search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daylake.session import saved

SCALE = 256
# Codes of each half and rows that they are fitted on.
CODES, SAMPLE = 16, 4096
# Rows and anchors of a block, and rows scored at once.
ROWS_AT_ONCE, ANCHORS_AT_ONCE, SCORED_AT_ONCE = 200_000, 50_000, 1024


def fit_codes(halves: np.ndarray, steps: int = 10) -> np.ndarray:
    """Centres of k-means over the rows of ``halves``; repeated rows may give fewer than ``CODES``."""
    centres = np.unique(halves, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(CODES, len(centres))).astype(int)]
    for _ in range(steps):
        code = nearest_code(halves, centres)
        centres = np.stack([halves[code == c].mean(axis=0) if (code == c).any() else centres[c] for c in range(len(centres))])
    return centres


def nearest_code(halves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * halves @ centres.T).argmin(axis=1)


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    whole = vectors.combine_chunks()
    return whole.flatten().to_numpy(zero_copy_only=False).reshape(len(whole), size)


class Cells:
    """The rows of a block by cell."""

    def __init__(self, rows: pa.Table, books: list[np.ndarray]):
        half = books[0].shape[1]
        vectors = _matrix(rows["vector"], half + books[1].shape[1])
        codes = [nearest_code(vectors[:, :half], books[0]), nearest_code(vectors[:, half:], books[1])]
        labels = rows["label"].to_numpy()
        self.names = {name: i for i, name in enumerate(sorted(set(labels)))}
        label = np.array([self.names[x] for x in labels])
        order = np.lexsort((label, codes[1], codes[0]))
        self.ids, self.labels, self.vectors = rows["vec_id"].to_numpy()[order], label[order], vectors[order]
        self.half, self.books, self.reach = half, books, []
        for book, code, part in zip(books, codes, (vectors[:, :half], vectors[:, half:])):
            reach = np.zeros(len(book))
            np.maximum.at(reach, code, np.linalg.norm(part - book[code], axis=1))
            self.reach.append(reach)
        places = list(zip(codes[0][order].tolist(), codes[1][order].tolist(), self.labels.tolist()))
        starts = [i for i in range(len(places)) if not i or places[i] != places[i - 1]]
        # Rows of each cell, for each label and for all (None).
        self.spans: dict[int | None, dict[tuple[int, int], range]] = {None: {}}
        for start, end in zip(starts, [*starts[1:], len(places)]):
            *cell, name = places[start]
            self.spans.setdefault(name, {})[tuple(cell)] = range(start, end)
            whole = self.spans[None].get(tuple(cell), range(start, end))
            self.spans[None][tuple(cell)] = range(whole.start, end)

    def visit(self, anchor: np.ndarray, label: int | None) -> Iterator[tuple[np.ndarray, float]]:
        """Rows of the best cells first, and the most that any row of a later cell can score."""
        spans = self.spans.get(label, {})
        bounds = [book @ part + reach * np.linalg.norm(part)
                  for book, reach, part in zip(self.books, self.reach, (anchor[:self.half], anchor[self.half:]))]
        order = [np.argsort(-b).tolist() for b in bounds]
        first, second = ([float(b[i]) for i in o] for b, o in zip(bounds, order))
        heap, seen, held, size, left = [(-first[0] - second[0], 0, 0)], {(0, 0)}, [], 0, len(spans)
        while heap and left:
            _, i, j = heapq.heappop(heap)
            for near in ((i + 1, j), (i, j + 1)):
                if near not in seen and near[0] < len(first) and near[1] < len(second):
                    seen.add(near)
                    heapq.heappush(heap, (-first[near[0]] - second[near[1]], *near))
            span = spans.get((order[0][i], order[1][j]))
            if span:
                held.append(np.arange(span.start, span.stop))
                size, left = size + len(span), left - 1
                if size >= SCORED_AT_ONCE or not left:
                    # Half a point more than the bound covers rounding, as scores are whole numbers.
                    yield np.concatenate(held), (-heap[0][0] + 0.5 if heap and left else -np.inf)
                    held, size = [], 0


def _best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > 4 * most:  # ties with the last one stay in
        near = scores >= np.partition(scores, -most)[-most]
        ids, scores = ids[near], scores[near]
    top = np.lexsort((ids, -scores))[:most]
    return ids[top], scores[top]


def _positives(cells: Cells, anchor_id: int, anchor: np.ndarray, label: str, most: int) -> tuple[np.ndarray, np.ndarray]:
    ids, scores = np.empty(0, np.int64), np.empty(0)
    for rows, later in cells.visit(anchor, cells.names.get(label, -1)):
        rows = rows[cells.ids[rows] != anchor_id]
        ids, scores = _best(np.concatenate([ids, cells.ids[rows]]), np.concatenate([scores, cells.vectors[rows] @ anchor]), most)
        if len(ids) == most and scores[-1] > later:
            break
    return ids, scores


def _negatives(cells: Cells, anchor: np.ndarray, label: str, windows: list[tuple[float, float]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window, given in hundredths, the best rows of other labels within it."""
    found = [(np.empty(0, np.int64), np.empty(0))] * len(windows)
    own = cells.names.get(label, -1)
    for rows, later in cells.visit(anchor, None):
        rows = rows[cells.labels[rows] != own]
        scores, done = cells.vectors[rows] @ anchor, True
        for w, (low, high) in enumerate(windows):
            inside = (100 * scores >= low) & (100 * scores <= high)
            ids, best = found[w] = _best(np.concatenate([found[w][0], cells.ids[rows[inside]]]), np.concatenate([found[w][1], scores[inside]]), most)
            done &= 100 * later < low or (len(ids) == most and best[-1] > later)
        if done:
            break
    return found


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """Mine negatives for the anchors among all rows.

    Reads ``vec_id``, ``embedding`` and ``label``.  Components become ``floor(256 * x)`` and a score is
    their inner product, exact below 2^53.  An anchor's positives are its best other rows of the
    same label; for each, the best rows of other labels that score ``low_percent`` to ``high_percent``
    of the positive are returned: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Ties go to the smaller id.

    Rows with a null id or label, or a vector that is null or holds null or non-finite parts, take
    no part.  Shorter vectors count as padded with zeros.  Of rows that share an id, the least by
    label and vector counts.  No rows or no anchors give an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    infinite = F.lit(float("inf"))
    rows = (rows.where("vec_id is not null and label is not null and vector is not null")
            .where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite)))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("vec_id", "row.*"))
    rows = saved(rows, "vectors")
    count, anchors, size = rows.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector"))).first()
    size = max(size or 0, 2)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))
    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").collect()]).reshape(-1, size)
    books = [fit_codes(half) for half in (sample[:, :size // 2], sample[:, size // 2:])] if count else []

    shelves = max(1, -(-count // ROWS_AT_ONCE))
    blocks = max(1, min(anchors, spark.sparkContext.defaultParallelism), -(-anchors // ANCHORS_AT_ONCE))
    dealt = lambda column, parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(column)
    each = lambda column, parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(column)
    right = rows.select("vec_id", "label", "vector", dealt("shelf", shelves), each("block", blocks)).groupBy("shelf", "block")
    left = saved(rows.where("anchor").select("vec_id", "label", "vector"), "anchors").select("*", dealt("block", blocks), each("shelf", shelves))

    def match(one: pa.Table, two: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(one) and len(two):
            cells = Cells(two, books)
            for i, label, vector in zip(one["vec_id"].to_pylist(), one["label"].to_pylist(), _matrix(one["vector"], size)):
                ids, scores = _positives(cells, i, vector, label, positives)
                out += [(i, x, int(s)) for x, s in zip(ids.tolist(), scores.tolist())]
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    matches = (left.groupBy("shelf", "block").cogroup(right).applyInArrow(match, "anchor_id long, positive_id long, positive_score long")
               .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives))
    found = saved(matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")

    def mine(one: pa.Table, two: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(one) and len(two):
            cells = Cells(two, books)
            for i, label, vector, pairs in zip(one["vec_id"].to_pylist(), one["label"].to_pylist(), _matrix(one["vector"], size), one["positives"].to_pylist()):
                windows = [(low_percent * p["positive_score"], high_percent * p["positive_score"]) for p in pairs]
                for p, (ids, scores) in zip(pairs, _negatives(cells, vector, label, windows, negatives)):
                    out += [(i, p["positive_id"], x, p["positive_score"], int(s)) for x, s in zip(ids.tolist(), scores.tolist())]
        return _table(out, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (left.join(found, "vec_id").groupBy("shelf", "block").cogroup(right)
            .applyInArrow(mine, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})
