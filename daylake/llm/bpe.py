"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

A piece of text starts as one token per byte.  The leaves of a segment tree hold,
for each adjacent pair of tokens, the pair's merge rank and position; the root is
their minimum, hence the leftmost pair of the lowest rank.  A merge changes at
most three leaves, so only their paths to the root are updated.  Merging goes on
until the root finds no mergeable pair.  Pieces of similar length are kept as the
rows of one matrix and merge side by side.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm.common import map_column, read
from daylake.llm.pieces import PieceEncoder, special_tokens

# The split pattern of the byte-level vocabulary.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NO_PAIR = np.int64(2**62)
_SHIFT = np.int64(2**21)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    shown = {b: chr(b) for r in (range(33, 127), range(161, 173), range(174, 256)) for b in r}
    hidden = [b for b in range(256) if b not in shown]
    return shown | {b: chr(256 + i) for i, b in enumerate(hidden)}


class MergeTree:
    """Merge rules of a vocabulary and the batched segment tree that applies them."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocab = model["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        codes = np.array([vocab[a] * int(_SHIFT) + vocab[b] for a, b in pairs], dtype=np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(codes, kind="stable")
        self._codes, self._ranks, self._merged = codes[order], order, merged
        self._byte_ids = np.array([vocab[c] for _, c in sorted(byte_characters().items())], dtype=np.int64)

    def _keys(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of each pair as one number; ``_NO_PAIR`` if no rule merges it."""
        code = left * _SHIFT + right
        at = np.minimum(np.searchsorted(self._codes, code), len(self._codes) - 1)
        found = (self._codes[at] == code) & (left >= 0) & (right >= 0)
        return np.where(found, self._ranks[at] * width + position, _NO_PAIR)

    def _merge_rows(self, ids: np.ndarray) -> None:
        """Merge each row of ``ids`` in place; -1 marks places without a token."""
        rows, width = len(ids), ids.shape[1] - 1
        tree = np.full((rows, 2 * width), _NO_PAIR)
        tree[:, width:] = self._keys(ids[:, :-1], ids[:, 1:], np.arange(width), width)
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        following = np.tile(np.arange(1, width + 2), (rows, 1))
        preceding = np.tile(np.arange(-1, width), (rows, 1))
        live = np.arange(rows)
        while True:
            root = tree[live, 1]
            live, root = live[root < _NO_PAIR], root[root < _NO_PAIR]
            if not len(live):
                return
            rank, at = np.divmod(root, width)
            gone = following[live, at]
            after = following[live, gone]
            before = preceding[live, at]
            ids[live, at] = self._merged[rank]
            ids[live, gone] = -1
            following[live, at] = after
            preceding[live, np.minimum(after, width)] = at
            tree[live, width + gone] = _NO_PAIR
            tree[live, width + at] = self._keys(ids[live, at], ids[live, np.minimum(after, width)], at, width)
            some = before >= 0
            early, before = live[some], before[some]
            tree[early, width + before] = self._keys(ids[early, before], ids[early, at[some]], before, width)
            row = np.concatenate([live, live, early])
            node = width + np.concatenate([gone, at, before])
            while node[0] > 1:
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def encode(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Token ids of each piece as unsigned 32-bit integers."""
        out = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece:
                by_width.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = max(1, 2**18 // width)
            for start in range(0, len(members), step):
                part = members[start:start + step]
                raw = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in part), np.uint8).reshape(-1, width)
                length = np.array([len(pieces[i]) for i in part])
                ids = np.full((len(part), width + 1), -1, dtype=np.int64)
                ids[:, :-1] = np.where(np.arange(width) < length[:, None], self._byte_ids[raw], -1)
                self._merge_rows(ids)
                left = ids >= 0
                flat, ends = ids[left].astype(np.uint32).tobytes(), (4 * np.cumsum(left.sum(axis=1))).tolist()
                for i, begin, end in zip(part, [0, *ends], ends):
                    out[i] = flat[begin:end]
        return out


class BpeCodec:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        specials = special_tokens(tokenizer_json)
        self._tree = MergeTree(tokenizer_json)
        self._encoder = PieceEncoder(self._encode_parts, specials)
        byte_of = {c: b for b, c in byte_characters().items()}
        vocab = json.loads(tokenizer_json)["model"]["vocab"]
        self._bytes = [b""] * (max([*vocab.values(), *specials.values()]) + 1)
        for token, i in vocab.items():
            self._bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in specials.items():
            self._bytes[i] = token.encode()

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        cut = [SPLIT.findall(p) for p in parts]
        pieces = list(set().union(*cut))
        ids = dict(zip(pieces, self._tree.encode([p.encode() for p in pieces])))
        return [b"".join([ids[p] for p in c]) for c in cut]

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        return self._encoder.encode(texts)

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode("utf-8", errors="replace")


@functools.lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> BpeCodec:
    return BpeCodec(tokenizer_json)


def default_tokenizer() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of the column ``text`` as an array column ``ids``.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers library,
    read on the driver.  Special tokens inside a text are recognised, none are
    added.  A null or empty text gives an empty array.  A column that already has
    the name ``ids`` is replaced.
    """
    with open(tokenizer, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(texts: pa.Array) -> pa.Array:
        made = _codec(content.value).encode(texts.to_pylist())
        offsets = np.cumsum([0, *map(len, made)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(made).astype(np.int32))

    return map_column(docs, text, ids, "array<int>", encode)


def decode_documents(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace or add the column ``text`` by decoding the array column ``ids``.

    A null array gives an empty text.
    """
    with open(tokenizer, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def decode(arrays: pa.Array) -> pa.Array:
        codec = _codec(content.value)
        ids, lengths = arrays.flatten().to_numpy().tolist(), pc.fill_null(pc.list_value_length(arrays), 0).to_pylist()
        ends = list(itertools.accumulate(lengths))
        return pa.array([codec.decode(ids[end - n:end]) for n, end in zip(lengths, ends)], pa.string())

    return map_column(docs, ids, text, "string", decode)


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    tokenizer = tokenizer or default_tokenizer()
    encoded = encode_documents(read(spark, root, "documents").select("doc_id", "text"), tokenizer).select("doc_id", "ids")
    return decode_documents(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
