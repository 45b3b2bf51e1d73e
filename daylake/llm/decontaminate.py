"""Find passages of benchmark items in training documents.

The windows of ten consecutive words of every benchmark item form a hash set that
is broadcast to the scans of the documents.  A scan turns words into numbers of
the benchmark's vocabulary, looks up the windows made of known words only, and
verifies every hit word by word.  The set consists of flat arrays.  A benchmark too large
for one broadcast is dealt into parts of bounded size that are scanned one after the other.
"""

from __future__ import annotations

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.common import free_names, map_column, mix, read
from daylake.session import saved

WINDOW_WORDS = 10
# Characters of benchmark text in one broadcast set, which takes at most about 20 bytes for each.
BROADCAST_CHARS = 5_000_000

# Bytes of words keep their value, with A-Z in lower case; other ASCII characters separate words.
_WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_PLACES = np.random.default_rng(10).integers(1, 2**63, WINDOW_WORDS, dtype=np.uint64) | np.uint64(1)
_FOUND = "struct<n_words: bigint, hits: array<int>, items: array<string>>"


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (in lower case), ASCII digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _hash(ids: np.ndarray, turn: int) -> np.ndarray:
    return mix((ids.astype(np.uint64) * _PLACES[:ids.shape[1]]).sum(axis=1, dtype=np.uint64) + np.uint64(turn))


class WindowSet:
    """The distinct word windows of benchmark items, by window length."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.items = np.array([item for item, _ in items], dtype=object)
        self.vocabulary: dict[bytes, int] = {}
        texts = []
        for _, text in items:
            found = words(text)
            texts.append(np.fromiter((self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in found), np.int32, len(found)))
        self.ids = np.concatenate([np.empty(0, np.int32), *texts])
        lengths = np.array([len(t) for t in texts], np.int64)
        begins = np.cumsum(lengths) - lengths
        sizes = np.minimum(lengths, WINDOW_WORDS)
        self.by_size = {int(size): self._windows(int(size), np.flatnonzero(sizes == size), begins, lengths)
                        for size in np.unique(sizes[sizes > 0])}

    def _windows(self, size: int, items: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple:
        """Hashes of the distinct windows, in order, where each begins in ``ids``, and the items that hold it."""
        number = lengths[items] - size + 1
        owner = np.repeat(items, number)
        start = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + np.repeat(begins[items], number)
        rows, first, window = np.unique(self.ids[start[:, None] + np.arange(size)], axis=0, return_index=True, return_inverse=True)
        turn = 0
        while len(np.unique(hashes := _hash(rows, turn))) < len(rows):  # two windows share a hash
            turn += 1
        order = np.argsort(hashes)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        held = np.unique(np.stack([place[window.ravel()], owner], axis=1), axis=0)
        ends = np.searchsorted(held[:, 0], np.arange(len(order) + 1)).astype(np.int32)
        return turn, hashes[order], start[first[order]].astype(np.int32), ends, held[:, 1].astype(np.int32)

    def scan(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, positions of the words inside windows, and the items they belong to."""
        found = words(text)
        ids = np.fromiter(map(self.vocabulary.get, found, itertools.repeat(0)), np.int32, len(found))
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        hit, items = np.zeros(len(ids) + 1, np.int64), set()
        for size, (turn, hashes, begins, ends, owners) in self.by_size.items():
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            if not len(starts):
                continue
            seen = ids[starts[:, None] + np.arange(size)]
            sought = _hash(seen, turn)
            at = np.minimum(np.searchsorted(hashes, sought), len(hashes) - 1)
            likely = np.flatnonzero(hashes[at] == sought)
            real = likely[(self.ids[begins[at[likely], None] + np.arange(size)] == seen[likely]).all(axis=1)]
            np.add.at(hit, starts[real], 1)
            np.add.at(hit, starts[real] + size, -1)
            for window in np.unique(at[real]):
                items.update(self.items[owners[ends[window]:ends[window + 1]]])
        return len(ids), np.flatnonzero(np.cumsum(hit[:-1]) > 0), items


def _scanned(docs: DataFrame, items: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` of what is found of ``items``."""
    windows = docs.sparkSession.sparkContext.broadcast(WindowSet([tuple(r) for r in items.collect()]))

    def scan(texts: pa.Array) -> pa.Array:
        found = [windows.value.scan(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.list_(pa.int32())),
             pa.array([sorted(f[2]) for f in found], pa.list_(pa.string()))], names=["n_words", "hits", "items"])

    return map_column(docs, "text", name, _FOUND, scan)


def _with_findings(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a new column of word number, hits and items, and the name of that column."""
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(chars / BROADCAST_CHARS))
    part = lambda i: items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i)
    name, digest, more = free_names(docs, "found", "digest", "more")
    scanned = _scanned(docs, part(0), name)
    if parts == 1:
        return scanned, name
    # The other parts leave only the texts with hits, once each.
    texts = docs.select(F.sha2("text", 256).alias(digest), "text")
    hits = [saved(_scanned(texts, part(i), more).where(F.size(f"{more}.hits") > 0).select(digest, more).dropDuplicates([digest]), "hits")
            for i in range(1, parts)]
    found = functools.reduce(DataFrame.union, hits).groupBy(digest).agg(F.collect_list(more).alias(more))
    union = lambda field: F.array_sort(F.array_distinct(F.concat(
        F.col(name)[field], F.coalesce(F.flatten(F.col(more)[field]), F.col(name)[field])))).alias(field)
    return (scanned.withColumn(digest, F.sha2("text", 256)).join(found, digest, "left")
            .withColumn(name, F.struct(F.col(name)["n_words"].alias("n_words"), union("hits"), union("items"))).select(*docs.columns, name)), name


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to documents.

    ``hits`` lists the positions of the words that lie inside an occurrence of a
    benchmark window, ``items`` the ``item_id`` of those windows as text.  An item
    of fewer than ten words is one window.  Null texts have no words, items
    without an id are ignored, and columns of ``docs`` with the added names are
    replaced.
    """
    found, name = _with_findings(docs.drop("n_words", "hits", "items"), benchmark)
    return found.select("*", f"{name}.*").drop(name)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    found, name = _with_findings(docs, benchmark)
    return found.where(F.size(f"{name}.hits") == 0).select(docs.columns)


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every row of ``documents``."""
    found = find_passages(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
