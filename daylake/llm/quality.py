"""Quality classifier from a sparse ensemble of rules.

Small boosted trees are grown on text statistics of all labelled documents, which are
summed up for each level of a tree.  Every path from a root becomes a rule, a conjunction
of comparisons.  A logistic regression with an L1 penalty weighs the rules and drops most,
after "Predictive Learning via Rule Ensembles" (Friedman, Popescu 2008).  It is fitted on
shares of the documents, and the weights are averaged.  The rules left compile into one
Spark column expression over the statistics.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.common import free_names, held_out, map_column, read, word_hashes
from daylake.session import Steps

STATISTICS = ("words", "word_length", "capitals", "symbol_runs", "bars", "repeats", "distinct", "known_triples", "top_word")
ACCEPT = 0.7
# Labelled documents of a share.
SHARE = 20_000
TREES, DEPTH, BINS = 24, 3, 32
PENALTY = 2e-3
# Residuals are summed in such parts: whole numbers give one sum in any order.
PARTS = 2**20

# Printable ASCII characters other than letters and digits.
_IS_SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, above, threshold), the threshold by its number while fitting
# Adds up what a function returns for the bins and labels of each share of the documents.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for one text; zeros for a text without words."""
    raw = (text or "").encode()
    words = raw.lower().split()
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    letters = np.frombuffer(raw, np.uint8)
    count = np.bincount(letters, minlength=256)
    capital, small = count[65:91].sum(), count[97:123].sum()
    symbol = _IS_SYMBOL[letters]
    runs = (symbol[1:] & (letters[1:] == letters[:-1])).sum()
    codes = word_hashes(words)
    _, each = np.unique(codes, return_counts=True)
    triples = codes[:-2] * np.uint64(3) + codes[1:-1] * np.uint64(5) + codes[2:] * np.uint64(7)
    return [float(np.log1p(n)), sum(map(len, words)) / n, capital / max(1, capital + small), runs / n, count[124] / n, float((codes[1:] == codes[:-1]).sum()) / n, len(each) / n,
            1 - len(np.unique(triples)) / max(1, len(triples)) if len(triples) else 0.0, each.max() / n]


def add_statistics(docs: DataFrame, name: str = "statistics") -> DataFrame:
    """Add the array column of text statistics."""
    made = lambda texts: pa.array([statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))
    return map_column(docs, "text", name, "array<double>", made)


def _holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return functools.reduce(operator.and_, ((x[:, s] > t) == above for s, above, t in rule), np.ones(len(x), bool))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class RuleModel:
    """Weighted rules; ``score`` compiles them into a column expression."""

    bias: float
    rules: list[tuple[float, Rule]]

    def score(self, stats: Column) -> Column:
        total = F.lit(self.bias)
        for weight, rule in self.rules:
            tests = [stats[s] > t if above else stats[s] <= t for s, above, t in rule]
            total = total + F.when(functools.reduce(operator.and_, tests), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _edges(quantiles: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Thresholds of each statistic, at quantiles and at equal steps: rare kinds of text lie far out on few statistics."""
    return np.sort(np.concatenate([quantiles, np.linspace(low, high, BINS // 2 + 1)[1:-1]]), axis=0).T


def _binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, col, side="left") for e, col in zip(edges, x.T)], axis=1).astype(np.uint8)


def _node_sums(bins: np.ndarray, y: np.ndarray, leaves: list[tuple[float, Rule]], nodes: list[Rule]) -> np.ndarray:
    """Documents and residuals by node, statistic and bin, after the trees with these ``leaves``."""
    fit = np.zeros(len(y))
    for value, rule in leaves:
        fit[_holds(rule, bins)] += value
    residuals = np.round((y - _sigmoid(fit)) * PARTS)
    sums = np.zeros((len(nodes), 2, len(STATISTICS), BINS))
    for node, out in zip(nodes, sums):
        rows = _holds(node, bins)
        for s, column in enumerate(bins[rows].T):
            out[0, s] = np.bincount(column, minlength=BINS)
            out[1, s] = np.bincount(column, weights=residuals[rows], minlength=BINS)
    return sums


def _grow_rules(total: Total) -> list[Rule]:
    """The paths of all trees, each grown on what the ones before it leave unexplained."""
    leaves: list[tuple[float, Rule]] = []
    rules: set[Rule] = set()
    for _ in range(TREES):
        nodes: list[Rule] = [()]
        ends: dict[Rule, float] = {}
        for _ in range(DEPTH):
            if not nodes:
                break
            below = []
            for node, (number, amount) in zip(nodes, total(functools.partial(_node_sums, leaves=leaves, nodes=nodes))):
                n, whole = number[0].sum(), amount[0].sum() / PARTS
                number, amount = np.cumsum(number, axis=1)[:, :-1], np.cumsum(amount, axis=1)[:, :-1] / PARTS
                usable = (number >= 5) & (n - number >= 5)
                gain = np.where(usable, amount**2 / np.maximum(number, 1) + (whole - amount)**2 / np.maximum(n - number, 1), 0) - whole**2 / n
                s, b = map(int, np.unravel_index(gain.argmax(), gain.shape))
                if gain[s, b] <= 1e-9:
                    continue
                ends.pop(node, None)
                low, high = (*node, (s, False, b)), (*node, (s, True, b))
                ends |= {low: amount[s, b] / number[s, b], high: (whole - amount[s, b]) / (n - number[s, b])}
                below += [low, high]
            nodes = below
            rules.update(below)
        leaves += [(2 * value, rule) for rule, value in ends.items()]
    return sorted(rules, key=lambda r: (len(r), r))


def _weigh(bins: np.ndarray, y: np.ndarray, rules: list[Rule]) -> np.ndarray:
    """Weight of each rule, and last the bias."""
    columns: dict[bytes, int] = {}
    for i, rule in enumerate(rules):
        held = _holds(rule, bins)
        if 0 < held.sum() < len(y):
            columns.setdefault(np.packbits(held).tobytes(), i)
    used = list(columns.values())
    r = np.stack([_holds(rules[i], bins) for i in used], axis=1).astype(np.float32) if used else np.zeros((len(y), 0), np.float32)
    # Accelerated proximal gradient for the L1-penalised logistic loss.
    rate = 4 * len(y) / ((np.linalg.norm(r, 2) ** 2 if used else 0) + len(y))
    w, bias = np.zeros(r.shape[1]), _log_odds(y.sum(), len(y))
    ahead, ahead_bias, t = w, bias, 1.0
    for _ in range(400):
        slope = (_sigmoid(r @ ahead.astype(np.float32) + ahead_bias) - y) / len(y)
        moved = ahead - rate * (r.T @ slope.astype(np.float32))
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * PENALTY, 0)
        new_bias = ahead_bias - rate * slope.sum()
        further = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_bias = new + (t - 1) / further * (new - w), new_bias + (t - 1) / further * (new_bias - bias)
        w, bias, t = new, new_bias, further
    out = np.zeros(len(rules) + 1)
    out[used], out[-1] = w, bias
    return out


def _log_odds(good: float, n: int) -> float:
    share = (good + 9) / (n + 10)
    return float(np.log(share / (1 - share + 1e-9)))


def _fit(total: Total, n: int, edges: np.ndarray) -> RuleModel:
    rules = _grow_rules(total)
    # Each share counts by its documents.
    weights = total(functools.partial(_weigh_share, rules=rules)) / n
    return RuleModel(float(weights[-1]), [(float(w), tuple((s, above, float(edges[s, b])) for s, above, b in rule))
                                          for w, rule in zip(weights, rules) if w])


def _weigh_share(bins: np.ndarray, y: np.ndarray, rules: list[Rule]) -> np.ndarray:
    return len(y) * _weigh(bins, y, rules)


def fit_rules(x: np.ndarray, y: np.ndarray) -> RuleModel:
    """Fit the ensemble on one share.  With one class only, the model is that class's smoothed share."""
    if len(set(y.tolist())) < 2:
        return RuleModel(_log_odds(y.sum(), len(y)), [])
    edges = _edges(np.quantile(x, np.linspace(0, 1, BINS // 2 + 1)[1:], axis=0), x.min(axis=0), x.max(axis=0))
    bins = _binned(x, edges)
    return _fit(lambda function: function(bins, y), len(y), edges)


def _total_of(shares: DataFrame) -> Total:
    """Sums over a table with the ``bins`` and labels (``good``) of one share in each row."""
    def total(function: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [function(np.frombuffer(bins, np.uint8).reshape(-1, len(STATISTICS)), np.frombuffer(good, np.uint8).astype(float))
                     for batch in batches for bins, good in zip(*(batch.column(c).to_pylist() for c in ("bins", "good")))]
            if found:
                sums = np.sum(found, axis=0)
                yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()]), pa.array([list(sums.shape)])], names=["sums", "shape"])

        return sum(np.frombuffer(r.sums).reshape(r.shape) for r in shares.mapInArrow(add, "sums binary, shape array<long>").collect())
    return total


def train(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """Fit on all labelled documents outside the held-out quarter."""
    steps = Steps(docs.sparkSession)
    usable = lambda df: df.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = usable(labels).where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    described = add_statistics(usable(docs.select("doc_id", "text"))).select("doc_id", "statistics")
    rows = steps.saved(described.join(known, "doc_id"), "statistics")
    each = [F.col("statistics")[s] for s in range(len(STATISTICS))]
    # Values are rounded to three digits or so, which bounds the number that quantiles are counted by.
    rounded = [F.round(x * F.pow(F.lit(2.0), 10 - F.floor(F.log2(x)))) / F.pow(F.lit(2.0), 10 - F.floor(F.log2(x))) for x in each]
    at = F.array(*(F.lit(i / (BINS // 2)) for i in range(1, BINS // 2 + 1)))
    found = rows.agg(F.count(F.lit(1)), F.sum("quality"), F.array(*map(F.min, each)), F.array(*map(F.max, each)),
                     F.array(*(F.percentile(F.when(x > 0, r).otherwise(0.0), at) for x, r in zip(each, rounded)))).first()
    n, good = found[0], found[1] or 0
    if good in (0, n):
        steps.remove()
        return RuleModel(_log_odds(good, n), [])
    edges = _edges(np.array(found[4]).T, np.array(found[2]), np.array(found[3]))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(_binned(np.array(batch.column("statistics").to_pylist()), edges), batch.column("quality").to_numpy().astype(np.uint8))
                 for batch in batches if batch.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(c).tobytes()]) for c in zip(*parts)], names=["bins", "good"])

    # Documents are dealt in turn, so that repeated ones do not gather in one share.
    dealt = rows.repartition(math.ceil(n / SHARE)).sortWithinPartitions(F.xxhash64("doc_id"), "statistics", "quality")
    model = _fit(_total_of(steps.saved(dealt.mapInArrow(pack, "bins binary, good binary"), "shares")), n, edges)
    steps.remove()
    return model


def score_documents(docs: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``ACCEPT`` on).

    Every row comes back, null texts scored as empty ones.  Columns of ``docs`` with the
    added names are replaced.
    """
    (stats,) = free_names(docs, "statistics")
    scored = add_statistics(docs, stats).withColumn("score", model.score(F.col(stats))).drop(stats)
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns.

    Null texts are judged as empty ones.  Without usable labels every row is accepted.
    """
    (stats,) = free_names(docs, "statistics")
    return add_statistics(docs, stats).where(train(docs, labels).score(F.col(stats)) >= ACCEPT).select(docs.columns)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every row of ``documents``."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = score_documents(docs, train(docs, read(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
