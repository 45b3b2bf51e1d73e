"""Near-duplicate documents by MinHash sketches and exact verification.

Documents are compared as sets of word shingles.  The sketch follows "Fast
Similarity Sketching" (Dahlgaard, Knudsen, Thorup, FOCS 2017): in each round a
fresh hash places every shingle in one of ``SKETCH`` bins and a bin keeps the
least value of the earliest round that reached it.  After ``SKETCH`` rounds of
random placement each further round is aimed at one bin, so every coordinate is
filled, while large sets are done after one pass.  Two sketches agree in a
coordinate with a probability equal to the sets' Jaccard similarity.

Exact copies collapse first.  Sketches are cut into bands, documents that share
a band are candidates, and the full shingle sets decide.  Before that, an odd
sketch (Mitzenmacher, Pagh, Pham, WWW 2014) sorts out pairs in a large group of edited
copies that are not similar enough: each shingle flips one bit, so two sketches never
differ in more bits than the sets do in shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.buckets import similar_groups
from daylake.llm.common import free_names, listed, mix, read, word_hashes
from daylake.session import saved

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# 32 bands of 4 coordinates miss a pair at similarity 0.75 about 5 times in a million.
SKETCH, BAND = 128, 4
# Two bits per coordinate: a pair at 0.75 differs in 32 bits on average (standard
# deviation 6.3), unrelated documents in 128.
MAX_BITS_APART = 64
# Bits of the odd sketch.
PARITIES = 1024

_RANDOM = np.random.default_rng(20170707)
_PLACES = _RANDOM.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_ROUNDS = _RANDOM.integers(1, 2**63, 2 * SKETCH, dtype=np.uint64)
_COORDS = _RANDOM.integers(1, 2**63, BAND, dtype=np.uint64) | np.uint64(1)
_BANDS = np.arange(1, SKETCH // BAND + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(2**64 - 1)


def shingle_set(text: str | None) -> np.ndarray:
    """Distinct hashes of the runs of five words; of the whole text if it is shorter.

    Words are runs of non-space characters with A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(_PLACES[:len(words)]):
        total += hashes[i:i + n] * factor
    return np.unique(mix(total))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The ``SKETCH`` coordinates of a non-empty set."""
    bins = np.full(SKETCH, _EMPTY)
    for r, seed in enumerate(_ROUNDS):
        if r and bins.max() != _EMPTY:
            break
        x = mix(shingles ^ seed)
        value = (x >> np.uint64(16)) | np.uint64(r << 48)
        if r < SKETCH:
            np.minimum.at(bins, (x % np.uint64(SKETCH)).astype(np.intp), value)
        else:
            bins[r - SKETCH] = min(bins[r - SKETCH], value.min())
    return bins


def parities(shingles: np.ndarray) -> np.ndarray:
    """The odd sketch of a set as 64-bit integers: each shingle flips one of ``PARITIES`` bits."""
    flips = np.bincount((shingles % np.uint64(PARITIES)).astype(np.intp), minlength=PARITIES)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, doc_id, text in zip(batch["doc"], batch["doc_id"], batch["text"]):
            s = shingle_set(text)
            if not len(s):
                rows.append((doc, doc_id, 0, 0, 0, None, None))
                continue
            coords = sketch(s)
            bands = mix((coords.reshape(-1, BAND) * _COORDS).sum(axis=1, dtype=np.uint64) + _BANDS)
            bits = np.packbits((mix(coords)[:, None] >> np.arange(2, dtype=np.uint64) & np.uint64(1)).astype(np.uint8))
            rows.append((doc, doc_id, len(s), int(s.sum(dtype=np.uint64).view(np.int64)),
                         int(mix(s).sum(dtype=np.uint64).view(np.int64)), bands.view(np.int64), np.concatenate([bits.view(np.int64), parities(s)])))
        yield pd.DataFrame(rows, columns=["doc", "doc_id", "n_shingles", "sum1", "sum2", "bands", "bits"]).astype({"doc_id": "Int64"})


def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    out, last, left = [], None, None
    for x, y in zip(a, b):
        if x != last:
            last, left = x, shingle_set(x)
        right = shingle_set(y)
        both = len(np.intersect1d(left, right, assume_unique=True))
        out.append(100 * both >= SIMILARITY_PERCENT * (len(left) + len(right) - both))
    return pd.Series(out, dtype=bool)


def _plausible(x: Column, y: Column) -> Column:
    """Sketches close enough and sets (their sizes come last) not too unequal."""
    size = SKETCH // 32 + PARITIES // 64
    apart = [F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(size)]
    coordinates, flipped = apart[:SKETCH // 32], apart[SKETCH // 32:]
    # Of two sets with similarity p/100, (100 - p) / (100 + p) of all shingles are in one set only.
    return ((100 * F.least(x[size], y[size]) >= SIMILARITY_PERCENT * F.greatest(x[size], y[size]))
            & (sum(coordinates[1:], coordinates[0]) <= MAX_BITS_APART)
            & ((100 + SIMILARITY_PERCENT) * sum(flipped[1:], flipped[0]) <= (100 - SIMILARITY_PERCENT) * (x[size] + y[size])))


def _key() -> Column:
    """A key of id and text, as different texts may share an id."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _grouped(docs: DataFrame) -> DataFrame:
    """The columns of ``near_duplicates`` and the key ``doc`` for each row."""
    docs = docs.select(_key().alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = saved(docs.mapInPandas(
        _features, "doc long, doc_id long, n_shingles long, sum1 long, sum2 long, bands array<long>, bits array<long>"), "sketches")
    same_set = ["n_shingles", "sum1", "sum2"]
    first = F.struct("doc_id", "doc")
    classes = saved(features.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                    .agg(F.min(first).alias("first"), F.min_by(F.struct("bands", "bits"), first).alias("s"))
                    .withColumn("node", F.col("first.doc")), "classes")
    rows = classes.select(F.explode("s.bands").alias("key"), "node")
    sketches = classes.select("node", F.array_append("s.bits", F.col("n_shingles")).alias("sketch"))

    def texts(nodes: DataFrame) -> DataFrame:
        return listed(docs.select(F.col("doc").alias("node"), "text"), nodes, ["node"])

    groups = similar_groups(rows, sketches, _plausible, texts, _similar)
    keepers = groups.join(classes.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("keep"))
    labelled = (classes.join(groups.join(keepers, "component").select("node", "keep"), "node", "left")
                .select(*same_set, F.coalesce("keep", "first").alias("keep")))
    return (features.select("doc", "doc_id", *same_set).join(labelled, same_set, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("keep.doc_id", "doc_id")))
            .select("doc", "doc_id", "n_shingles", "component_id",
                    (F.col("doc_id").isNull() | F.coalesce(F.col("doc") == F.col("keep.doc"), F.lit(True))).alias("kept")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Reads ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (least ``doc_id`` reachable over links) and
    ``kept`` (true for that document).  Texts that are null or hold no word link
    with nothing.  Rows that share an id are grouped by their own texts, and one text of
    each group is kept.  A row without an id links with nothing, has no ``component_id``
    and is kept.
    """
    return _grouped(docs).drop("doc")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    Rows that repeat both the id and the text of a kept document are reduced to one; rows
    without an id all stay.
    """
    (doc,) = free_names(docs, "doc")
    kept = _grouped(docs).where("kept and doc_id is not null").select(F.col("doc").alias(doc)).distinct()
    return (docs.where("doc_id is not null").withColumn(doc, _key()).join(kept, doc, "left_semi").dropDuplicates([doc]).select(docs.columns)
            .unionByName(docs.where(F.col("doc_id").isNull())))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``."""
    return near_duplicates(read(spark, root, "documents"))
