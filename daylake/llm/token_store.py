"""Token ids of documents in flat binary files with a keyed index.

A store holds shards, files of nothing but token ids (16 bits each where the
vocabulary allows, else 32, little-endian) in ascending order of document id, and
an index that finds a document in constant time.  The index is a set of minimal
perfect hash functions, one per bucket of keys: at each level the keys that hash to
a place of their own settle there and the rest go on to the next level, and a
key's slot is the number of settled places before its own.  Slots hold a shard,
an offset, a length and a fingerprint of the key, by which unknown keys are told.

Files are written and read through ``pyarrow.fs``, on local disks and on the
stores it supports.  Every attempt of a task writes a file of its own, and the
index names those of the attempts that Spark accepted.
"""

from __future__ import annotations

import functools
import math
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.llm.common import mix, read, slices
from daylake.llm.pieces import PieceEncoder, special_tokens
from daylake.session import saved, work_dir

KEYS_PER_BUCKET = 50_000
PLACES_PER_KEY = 2
PARTS_AT_ONCE = 20_000
_ENTRY = "doc_id long, copy long, part int, shard string, offset long, n_tokens long"


def _open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    for scheme in ("s3a://", "s3n://"):
        path = path.replace(scheme, "s3://", 1) if path.startswith(scheme) else path
    return pafs.FileSystem.from_uri(path)


@functools.lru_cache(maxsize=2)
def _library_encoder(tokenizer_json: str) -> PieceEncoder:
    """An encoder that leaves the parts of a text to the tokenizers library."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    vocabulary = tokenizer.get_vocab()
    # Tokens are written with one character for each byte.
    size = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
    size[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(parts: list[str]) -> Iterator[bytes]:
        return (np.array(e.ids, np.uint32).tobytes() for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False))

    def encode_later(parts: list[str]) -> Iterator[bytes]:
        # Each part starts a piece wherever it stands, so many go through the library as one text and are told apart by their length.
        for start in range(0, len(parts), PARTS_AT_ONCE):
            some = parts[start:start + PARTS_AT_ONCE]
            ids = np.array(tokenizer.encode_batch_fast(["".join(some)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            ends, reached = np.cumsum([len(p.encode()) for p in some]), np.cumsum(size[ids])
            last = np.searchsorted(reached, ends)
            if last[-1] != len(ids) - 1 or (reached[last] != ends).any():  # not a byte-level vocabulary
                yield from encode(some)
                continue
            cuts, raw = (4 * (last + 1)).tolist(), ids.tobytes()
            for begin, end in zip([0, *cuts], cuts):
                yield raw[begin:end]

    return PieceEncoder(encode, special_tokens(tokenizer_json), encode_later)


def build_slots(keys: np.ndarray, seconds: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Minimal perfect hash of 64-bit keys: bits of each level, and the slot of each key.

    Among billions of documents some share a key.  ``seconds``, another hash of each, tells
    these apart from the second level on; without it, keys have to be distinct.
    """
    levels, rest = [], np.arange(len(keys))
    where = np.zeros(len(keys), np.int64)
    base = 0
    while len(rest):
        size = PLACES_PER_KEY * len(rest) + 1
        place = _place(keys[rest], seconds if seconds is None else seconds[rest], len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        settled = alone[place]
        where[rest[settled]] = base + np.cumsum(alone)[place[settled]] - 1
        base += int(alone.sum())
        levels.append(alone)
        rest = rest[~settled]
    return levels, where


def _place(keys: np.ndarray, seconds: np.ndarray | None, level: int, size: int) -> np.ndarray:
    if level and seconds is not None:
        keys = keys ^ seconds
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def find_slots(keys: np.ndarray, levels: list[np.ndarray], seconds: np.ndarray | None = None) -> np.ndarray:
    """Slot of each key; -1 for a key that settles on no level."""
    slot, base = np.full(len(keys), -1, np.int64), 0
    for level, alone in enumerate(levels):
        open_ = np.flatnonzero(slot < 0)
        place = _place(keys[open_], seconds if seconds is None else seconds[open_], level, len(alone))
        settled = alone[place]
        slot[open_[settled]] = base + np.cumsum(alone)[place[settled]] - 1
        base += int(alone.sum())
    return slot


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)


class TokenStore:
    """Folder of the shards, type of their ids and the index table of one store."""

    def __init__(self, folder: str, dtype: str, entries: DataFrame, index: DataFrame, buckets: int):
        self.folder, self.dtype, self.entries, self.index, self.buckets = folder, dtype, entries, index, buckets

    def _bucketed(self, keys: DataFrame) -> DataFrame:
        return (keys.withColumns({"key": F.xxhash64("doc_id", "copy"), "second": F.xxhash64(F.lit(1), "doc_id", "copy")})
                .withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(self.buckets))))

    def locate(self, keys: DataFrame) -> DataFrame:
        """Find ``doc_id, copy`` in the index; keys that are not stored are left out."""

        def look_up(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
            if not len(asked) or not len(index):
                return pd.DataFrame(columns=["doc_id", "copy", "shard", "offset", "n_tokens", "start"])
            row = index.iloc[0]
            keys, seconds = (asked[c].to_numpy().view(np.uint64) for c in ("key", "second"))
            levels = [np.unpackbits(np.frombuffer(b, np.uint8))[:n].astype(bool) for b, n in zip(row["levels"], row["sizes"])]
            slot = find_slots(keys, levels, seconds)
            known = (slot >= 0) & (np.frombuffer(row["fingerprints"], np.uint32)[slot] == _fingerprints(seconds))
            at = slot[known]
            return asked.loc[known, ["doc_id", "copy"]].assign(
                shard=row["shards"][np.frombuffer(row["shard"], np.int32)[at]],
                **{c: np.frombuffer(row[c], np.int64)[at] for c in ("offset", "n_tokens", "start")})

        # Ids pass through pandas as text, which has room for nulls and for large numbers.
        asked = self._bucketed(keys).withColumn("doc_id", F.col("doc_id").cast("string"))
        return (asked.groupBy("bucket").cogroup(self.index.groupBy("bucket"))
                .applyInPandas(look_up, "doc_id string, copy long, shard string, offset long, n_tokens long, start long")
                .withColumn("doc_id", F.col("doc_id").cast("long")))

    def read(self, keys: DataFrame) -> DataFrame:
        """Token ids of the documents ``doc_id, copy``.

        Returns ``doc_id``, ``copy``, ``start`` (ids of all documents before it),
        ``n_tokens`` and ``ids`` (binary, little-endian unsigned 32-bit integers).
        """
        folder, dtype = self.folder, np.dtype(self.dtype)
        found = self.locate(keys).repartition("shard").sortWithinPartitions("shard", "offset")

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files, root = _open_folder(folder)
            name, file = None, None
            for batch in batches:
                for run in slices(batch.column("n_tokens").to_pylist()):
                    part, ids = batch.slice(run.start, run.stop - run.start), []
                    for shard, offset, n in zip(*(part.column(c).to_pylist() for c in ("shard", "offset", "n_tokens"))):
                        if shard != name:
                            name, file = shard, files.open_input_file(f"{root}/{shard}")
                        raw = file.read_at(n * dtype.itemsize, offset * dtype.itemsize)
                        ids.append(np.frombuffer(raw, dtype).astype("<u4").tobytes())
                    kept = ["doc_id", "copy", "start", "n_tokens"]
                    yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(ids, pa.binary())], names=[*kept, "ids"])

        return found.mapInArrow(fetch, "doc_id long, copy long, start long, n_tokens long, ids binary")


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> TokenStore:
    """Encode ``text`` and write the ids, each document closed by ``end_id``, in order of ``doc_id``.

    Null texts count as empty.  Rows that share a ``doc_id`` are told apart by
    ``copy`` (0, 1, ...), in order of their text; a null id sorts first.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as f:
        text = f.read()
    content = spark.sparkContext.broadcast(text)
    from tokenizers import Tokenizer
    dtype = np.dtype("<u2" if max(Tokenizer.from_str(text).get_vocab().values()) < 2**16 and end_id < 2**16 else "<u4")
    end = np.array([end_id], np.uint32)
    files, root = _open_folder(folder)
    files.create_dir(root, recursive=True)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _library_encoder(content.value), TaskContext.get().partitionId()
        shard = f"{part:06d}-{uuid.uuid4().hex}.ids"
        files, root = _open_folder(folder)
        offset, last, copy = 0, (), 0
        with files.open_output_stream(f"{root}/{shard}") as out:
            for batch in batches:
                ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
                for run in slices(pc.binary_length(texts).to_pylist()):
                    rows = []
                    for doc_id, tokens in zip(ids[run], encoder.encode(texts[run.start:run.stop].to_pylist())):
                        copy = copy + 1 if last == (doc_id,) else 0
                        last = (doc_id,)
                        out.write(np.concatenate([tokens, end]).astype(dtype).tobytes())
                        rows.append((doc_id, copy, part, shard, offset, len(tokens) + 1))
                        offset += len(tokens) + 1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                        names=["doc_id", "copy", "part", "shard", "offset", "n_tokens"])

    entries = saved(ordered.mapInArrow(write, _ENTRY), "entries")
    # One row per shard: the running total over them is small at any size.
    totals = entries.groupBy("part", "shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start"))
    store = TokenStore(folder, dtype.str, entries, entries, max(1, math.ceil(entries.count() / KEYS_PER_BUCKET)))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        levels, slot = build_slots(*(rows[c].to_numpy().view(np.uint64) for c in ("key", "second")))
        rows = rows.iloc[np.argsort(slot)]
        shard, names = pd.factorize(rows["shard"])
        return pd.DataFrame([{
            "bucket": rows["bucket"].iloc[0], "levels": [np.packbits(x).tobytes() for x in levels], "sizes": [len(x) for x in levels],
            "fingerprints": _fingerprints(rows["second"].to_numpy().view(np.uint64)).tobytes(),
            "shard": shard.astype(np.int32).tobytes(), "shards": list(names),
            **{c: rows[c].to_numpy(np.int64).tobytes() for c in ("offset", "n_tokens", "start")}}])

    placed = store._bucketed(entries.join(starts, "shard").withColumn("start", F.col("shard_start") + F.col("offset")))
    store.index = saved(placed.select("bucket", "key", "second", "shard", "offset", "n_tokens", "start").groupBy("bucket").applyInPandas(
        build, "bucket long, levels array<binary>, sizes array<long>, fingerprints binary, shard binary, shards array<string>, "
               "offset binary, n_tokens binary, start binary"), "index")
    return store


def stored_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` to a store and read each document back by its key."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = write_store(read(spark, root, "documents"), work_dir(spark, "tokens"), tokenizer)
    return store.read(store.entries.select("doc_id", "copy")).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
