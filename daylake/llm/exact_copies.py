"""Exact copies of documents, found in compressed radix tries.

Texts are equal if they are identical after each run of white space became one space.
A text whose length and content hash occur once has no copy.  The others are dealt out
by length and hash, and each task inserts them whole into a Patricia trie: an edge holds
all bytes up to the next branch, and a terminal node holds the least id and the number of
documents.  Each task first does so with its own documents, so a text with very many
copies travels once per task and not once per document.

Length and hash lead each key.  A trie that grows too large gives up its least subtree;
as keys arrive in order in the last pass, that subtree is complete by then.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.common import free_names, listed, read
from daylake.session import saved

# Bytes of length and hash before each text.
LEAD = 16
# Bytes of text that a trie holds before it gives up a subtree.
TRIE_BYTES = 64_000_000
# Groups larger than one in so many of all documents are joined by broadcast; there are fewer of them than that.
HOT_SHARE = 10_000

Found = tuple[bytes, int | None, int]


class Trie:
    """A compressed radix trie from byte strings to the least id and a count."""

    def __init__(self) -> None:
        # A node is [children by first byte, least id, count]; a child is (edge, node).
        self.root: list = [{}, None, 0]
        self.size = 0

    def insert(self, key: bytes, least: int | None, count: int) -> None:
        """Add ``count`` documents with the text ``key``, of which ``least`` is the smallest id."""
        node, at = self.root, 0
        while at < len(key):
            child = node[0].get(key[at])
            if child is None:
                leaf = [{}, None, 0]
                node[0][key[at]] = (key[at:], leaf)
                self.size += len(key) - at
                node = leaf
                break
            edge, below = child
            if key.startswith(edge, at):
                node, at = below, at + len(edge)
                continue
            shared = len(os.path.commonprefix([edge, key[at:at + len(edge)]]))
            fork = [{edge[shared]: (edge[shared:], below)}, None, 0]
            node[0][key[at]] = (edge[:shared], fork)
            node, at = fork, at + shared
        node[1] = least if node[1] is None or (least is not None and least < node[1]) else node[1]
        node[2] += count

    def pop(self, prefix: bytes = b"", node: list | None = None) -> Iterator[Found]:
        """Remove and return all texts below a node; of the whole trie by default."""
        stack = [(prefix, node or self.root)]
        while stack:
            start, (children, least, count) = stack.pop()
            if count:
                yield start, least, count
            for edge, below in children.values():
                self.size -= len(edge)
                stack.append((start + edge, below))
            children.clear()
        if node is None:
            self.root = [{}, None, 0]

    def spill(self) -> Iterator[Found]:
        """Remove the subtree with the least keys, if there are several lengths or hashes."""
        node, prefix = self.root, b""
        while len(node[0]) == 1 and not node[2]:
            (edge, node), = node[0].values()
            prefix += edge
        if node[0] and len(prefix) < LEAD:
            edge, below = node[0].pop(min(node[0]))
            self.size -= len(edge)
            yield from self.pop(prefix + edge, below)


def _owners(batches: Iterator[pa.RecordBatch], most: int = TRIE_BYTES) -> Iterator[pa.RecordBatch]:
    """One row per text of the task: ``text_key``, the least id and the number of documents."""
    trie = Trie()

    def rows(found: Iterator[Found]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for one in found:
            held.append(one)
            size += len(one[0])
            if size > 4_000_000:
                yield _batch(held)
                held, size = [], 0
        if held:
            yield _batch(held)

    for batch in batches:
        for key, least, count in zip(*(batch.column(c) for c in ("text_key", "least", "n"))):
            trie.insert(key.as_py(), least.as_py(), count.as_py())
            while trie.size > most:
                before = trie.size
                yield from rows(trie.spill())
                if trie.size == before:
                    break
    yield from rows(trie.pop())


def _batch(found: list[Found]) -> pa.RecordBatch:
    keys, least, counts = zip(*found)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(least, pa.int64()), pa.array(counts, pa.int64())],
                                      names=["text_key", "least", "n"])


def _same_text(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _normalised(docs: DataFrame) -> DataFrame:
    """``docs`` with ``same_text``, ``n_bytes`` and ``content`` (a hash of the text)."""
    return (docs.withColumn("same_text", _same_text(F.col("text")))
            .withColumn("n_bytes", F.octet_length("same_text").cast("long")).withColumn("content", F.xxhash64("same_text")))


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group documents with equal texts.

    Reads ``doc_id`` and ``text`` and returns one row per input row: ``doc_id``, ``keep_id``
    (the least id of its group), ``group_size``, ``kept`` (true for the row with that id) and
    ``text_sha256`` of the normalised text.  A null text counts as empty.  Null ids are never
    the least; in a group without any id ``keep_id`` is null and all its rows are kept.
    Rows that repeat an id and a text are all kept or all dropped.
    """
    texts = _normalised(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    rows = saved(texts.select("doc_id", "n_bytes", "content", F.unhex(F.sha2("same_text", 256)).alias("digest")), "texts")
    key = ["n_bytes", "content"]
    repeated = saved(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key), "repeated")
    lead = F.unhex(F.concat(*(F.lpad(F.hex(c), 16, "0") for c in key)))
    found = listed(texts, repeated, key).select(F.concat(lead, F.col("same_text").cast("binary")).alias("text_key"),
                                                F.col("doc_id").alias("least"), F.lit(1).cast("long").alias("n"))
    kind = "text_key binary, least long, n long"
    dealt = found.mapInArrow(_owners, kind).withColumn("lead", F.substring("text_key", 1, LEAD)).repartition("lead")
    owners = dealt.sortWithinPartitions("lead").select("text_key", "least", "n").mapInArrow(_owners, kind)
    groups = saved(owners.where("n > 1").select(F.unhex(F.sha2(F.expr(f"substring(text_key, {LEAD + 1})"), 256)).alias("digest"),
                                                F.col("least").alias("keep_id"), F.col("n").alias("group_size")), "groups")
    hot = F.col("group_size") > rows.count() / HOT_SHARE
    large = F.broadcast(groups.where(hot))
    joined = (rows.join(large, "digest").select("doc_id", "digest", "keep_id", "group_size")
              .unionByName(rows.join(large, "digest", "left_anti").join(groups.where(~hot), "digest", "left")
                           .select("doc_id", "digest", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                                   F.coalesce("group_size", F.lit(1)).alias("group_size"))))
    return joined.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of equal texts, the one with the least id, with all its columns."""
    digest, keep = free_names(docs, "digest", "keep_id")
    groups = saved(exact_groups(docs).where("group_size > 1").groupBy(F.col("text_sha256").alias(digest))
                   .agg(F.min("keep_id").alias(keep)), "kept")
    keyed = docs.withColumn(digest, F.sha2(_same_text(F.col("text")), 256))
    first = keyed.join(groups, digest).where(F.col("doc_id").cast("long").eqNullSafe(F.col(keep))).dropDuplicates([digest])
    return keyed.join(groups, digest, "left_anti").select(docs.columns).unionByName(first.select(docs.columns))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of equal texts of every row of ``documents``."""
    return exact_groups(read(spark, root, "documents"))
