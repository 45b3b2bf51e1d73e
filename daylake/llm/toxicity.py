"""Toxicity classifier learned from positive and unlabelled texts.

Only confirmed toxic documents are labelled; the rest of the corpus is unlabelled and
holds toxic texts too.  The risk of calling unlabelled text clean is therefore
corrected by the share of toxic text (the class prior), and kept from going negative,
as in "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (Kiryo, Niu, du
Plessis, Sugiyama 2017).  All unlabelled documents take part: they are dealt into shares, a few
linear models are trained in numpy on each share, and the average of all is the classifier
("Parallelized Stochastic Gradient Descent", Zinkevich, Weimer, Li, Smola 2010).

Terms are words and their first letters, so that inflected forms count together.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.common import held_out, map_column, read, slices
from daylake.llm.decontaminate import words
from daylake.session import saved

TOXIC = 0.3
# Confirmed toxic documents that the model is fitted on, at most.
TOXIC_ROWS = 10_000
# Unlabelled documents of a share.
SHARE = 20_000
STEMS = (4, 5, 6)
# The least evidence for a term of the model (log-likelihood in its favour).
LEAST_SUPPORT = 15.0
# Confirmed toxic documents that a term has to occur in.
LEAST_DOCUMENTS = 3
MODELS, STEPS, RATE, DECAY = 3, 1500, 0.1, 1e-5
# Share of a step that is taken back where the risk of clean text is negative.
STEP_BACK = 0.01
# Toxic and unlabelled documents of one step.
TOXIC_BATCH, UNLABELLED_BATCH = 256, 1024


def terms(text: str | None) -> set[bytes]:
    """Distinct words of a text and, marked by ``*``, their first 4 to 6 bytes."""
    found = set(words(text))
    return found | {w[:n] + b"*" for n in STEMS for w in found if len(w) > n}


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class ToxicityModel:
    """Weights of telling terms."""

    def __init__(self, weights: dict[bytes, float], bias: float):
        self.weights, self.bias = weights, bias
        self._stems = {t[:-1]: w for t, w in weights.items() if t.endswith(b"*")}

    def score(self, text: str | None) -> float:
        found = set(words(text))
        known = found & self.weights.keys()
        stems = {w[:n] for n in STEMS for w in found if len(w) > n} & self._stems.keys() if self._stems else ()
        return float(_sigmoid(np.float64(self.bias + sum(self.weights[t] for t in known) + sum(self._stems[t] for t in stems))))


def count_terms(docs: DataFrame, wanted: Iterable[bytes] | None = None) -> DataFrame:
    """Number of documents ``n`` that hold each ``term``, of those ``wanted`` if given."""
    shared = None if wanted is None else docs.sparkSession.sparkContext.broadcast(frozenset(wanted))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared and shared.value
        for batch in batches:
            texts = batch.column("text")
            for part in slices(map(len, (t or "" for t in texts.to_pylist()))):
                each = (terms(t) for t in texts[part.start:part.stop].to_pylist())
                found = Counter(itertools.chain.from_iterable(each if known is None else (t & known for t in each)))
                yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                                 names=["term", "n"])

    return docs.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _term_numbers(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id`` and, as ``terms``, the places in ``vocabulary`` of the terms that a document holds."""
    place = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def find(texts: pa.Array) -> pa.Array:
        known = place.value
        return pa.array([sorted(known[t] for t in terms(text) & known.keys()) for text in texts.to_pylist()], pa.list_(pa.int32()))

    return map_column(docs.select("doc_id", "text"), "text", "text", "array<int>", find).withColumnRenamed("text", "terms")


def telling_terms(toxic: dict[bytes, int], toxic_rows: int, everywhere: dict[bytes, int], rows: int, prior: float) -> list[bytes]:
    """The terms with enough evidence, from the numbers of toxic and of all documents that hold each."""
    vocabulary = sorted(toxic)
    n = np.array([toxic[t] for t in vocabulary], np.float64)
    # A term found in toxic texts only is 1 / prior times as frequent there as in the corpus.
    ratio = n / max(toxic_rows, 1) / ((np.array([everywhere.get(t, 0) for t in vocabulary], np.float64) + 1) / (rows + 1))
    support = n * np.log(ratio)
    return [vocabulary[t] for t in np.flatnonzero((ratio >= 0.5 / _bounded(prior)) & (support >= LEAST_SUPPORT))]


def _bounded(prior: float) -> float:
    return min(max(prior, 1e-3), 0.9)


class _Batches:
    """Documents as lists of term numbers, in random order, dealt into batches that are used in turn."""

    def __init__(self, docs: list[np.ndarray], size: int, width: int, rng: np.random.Generator):
        order = rng.permutation(len(docs))
        self.width, self.parts = width, []
        for start in range(0, len(docs), size):
            chosen = [docs[i] for i in order[start:start + size]]
            owner = np.repeat(np.arange(len(chosen)), [len(d) for d in chosen])
            self.parts.append((len(chosen), owner, np.concatenate(chosen).astype(np.int64)))

    def scores(self, step: int, w: np.ndarray) -> np.ndarray:
        n, owner, found = self.parts[step % len(self.parts)]
        return _sigmoid(np.bincount(owner, w[found], n) + w[-1])

    def slope(self, step: int, s: np.ndarray) -> np.ndarray:
        """Mean over the documents of ``s`` times the terms and the constant."""
        n, owner, found = self.parts[step % len(self.parts)]
        return np.append(np.bincount(found, s[owner], self.width), s.sum()) / n


def train_linear(toxic: list[np.ndarray], unlabelled: list[np.ndarray], width: int, prior: float, seed: int) -> np.ndarray:
    """Weights of ``width`` terms, and last the bias, that minimise the non-negative risk, by Adam.

    Both lists hold the term numbers of documents, and ``prior`` is the share of toxic ones in the corpus.
    """
    rng = np.random.default_rng(seed)
    p, u = _Batches(toxic, TOXIC_BATCH, width, rng), _Batches(unlabelled, UNLABELLED_BATCH, width, rng)
    w = np.zeros(width + 1)
    w[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        sp, su = p.scores(step, w), u.scores(step, w)
        # Logistic losses: -log(s) for toxic, -log(1 - s) for clean.
        clean_risk = -np.log1p(-su + 1e-12).mean() + prior * np.log1p(-sp + 1e-12).mean()
        clean_slope = u.slope(step, su) - prior * p.slope(step, sp)
        slope = prior * p.slope(step, sp - 1) + clean_slope if clean_risk >= 0 else -STEP_BACK * clean_slope
        slope[:-1] += DECAY * w[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        # The rate falls to nothing, as steps of one size would swing around the best weights.
        rate = RATE * (1 - step / (STEPS + 1))
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def fit(toxic: list[np.ndarray], unlabelled: DataFrame, vocabulary: list[bytes], prior: float) -> ToxicityModel:
    """Train on the term numbers of confirmed toxic documents and of all others (``doc_id, terms``)."""
    prior, width = _bounded(prior), len(vocabulary)
    shared = unlabelled.sparkSession.sparkContext.broadcast(toxic)
    shares = max(1, math.ceil(unlabelled.count() / SHARE))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = [d for batch in batches for d in batch.column("terms").to_numpy(zero_copy_only=False)]
        if docs:
            w = np.mean([train_linear(shared.value, docs, width, prior, seed) for seed in range(MODELS)], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(w), pa.array(np.full(width + 1, len(docs)))],
                                             names=["place", "weight", "n"])

    # Documents are dealt in turn, so that repeated ones do not gather in one share.
    dealt = unlabelled.repartition(shares).sortWithinPartitions(F.xxhash64("doc_id"), "terms").select("terms")
    mean = (dealt.mapInArrow(learn, "place long, weight double, n long").groupBy("place")
            .agg((F.sum(F.col("weight") * F.col("n")) / F.sum("n")).alias("weight")))
    weights = dict(map(tuple, mean.collect()))
    return ToxicityModel({t: weights[i] for i, t in enumerate(vocabulary)}, weights[width])


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Choose terms by their frequency in all documents outside the held-out quarter, and fit
    their weights on these documents and at most ``TOXIC_ROWS`` confirmed toxic ones, chosen by
    a hash of the id.  Without telling terms the model scores every text with the share of
    toxic labels."""
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    prior = usable.agg(F.avg("toxic")).first()[0] or 0.0
    chosen = usable.where("toxic = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TOXIC_ROWS)
    toxic = saved(docs.join(chosen, "doc_id", "left_semi"), "toxic")
    counts = lambda found: {bytes(term): n for term, n in found.collect()}
    candidates = counts(count_terms(toxic).where(F.col("n") >= LEAST_DOCUMENTS))
    everywhere = counts(count_terms(docs, candidates)) if candidates else {}
    vocabulary = telling_terms(candidates, toxic.count(), everywhere, docs.count(), prior)
    if not vocabulary:
        prior = _bounded(prior)
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))
    return fit(list(_term_numbers(toxic, vocabulary).toPandas()["terms"]), saved(_term_numbers(docs, vocabulary), "terms"), vocabulary, prior)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from ``TOXIC`` on).

    Every row comes back, null texts scored as empty ones.  Columns of ``docs`` with the
    added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = lambda texts: pa.array([shared.value.score(t) for t in texts.to_pylist()], pa.float64())
    return map_column(docs, "text", "score", "double", score).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every row of ``documents``."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = score_documents(docs, train(docs, read(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
