"""BPE codec and token store against the tokenizers library."""

import json
import random
import zlib

import numpy as np
import pytest

from daylake.llm import bpe, token_store

# Made-up texts: odd white space, contractions, special tokens, long and empty texts.
PARTS = [" ", "  ", "\n", "\t", "\xa0", "a", "B", "é", "ß", "中", "9", "½", "!", "'s", "'", "\U0001f600", "the", "ing", "<|endoftext|>"]
TEXTS = ["", None, " ", "a   b", "don't we'll ", "z" * 3000, *("".join(random.Random(i).choices(PARTS, k=12)) for i in range(3000))]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(bpe.default_tokenizer())


def test_codec_equals_the_library(library):
    with open(bpe.default_tokenizer(), encoding="utf-8") as f:
        codec = bpe.BpeCodec(f.read())
    for text, ids in zip(TEXTS, codec.encode(TEXTS)):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert codec.decode(ids.tolist()) == (text or "")
    broken = [random.Random(i).choices(range(50_000), k=9) for i in range(300)]
    assert [codec.decode(ids) for ids in broken] == library.decode_batch(broken, skip_special_tokens=False)


def test_documents_survive_a_round_trip(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS[:50])], "doc_id long, text string, ids int")
    encoded = bpe.encode_documents(docs, bpe.default_tokenizer())
    back = bpe.decode_documents(encoded.drop("text"), bpe.default_tokenizer()).collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in enumerate(TEXTS[:50])}
    assert bpe.encode_documents(docs.limit(0), bpe.default_tokenizer()).count() == 0


def test_store_returns_every_document_by_key(spark, library, tmp_path):
    rows = [(i, TEXTS[i]) for i in range(40)] + [(3, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    store = token_store.write_store(docs, str(tmp_path / "store"), bpe.default_tokenizer())
    asked = store.entries.select("doc_id", "copy").unionByName(spark.createDataFrame([(999, 0)], "doc_id long, copy long"))
    got = {(r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in store.read(asked).collect()}
    want, start = set(), 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], (r[1] or "").encode())):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want.add((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_white_space_at_the_end_stays_one_piece():
    from tokenizers import Tokenizer
    with open(bpe.default_tokenizer(), encoding="utf-8") as f:
        content = json.load(f)
    # A made-up token for a line end and a space.
    content["model"]["vocab"] |= {"<|endoftext|>": 50_256, "\u010a\u0120": 50_257}
    content["model"]["merges"].append(["\u010a", "\u0120"] if isinstance(content["model"]["merges"][0], list) else "\u010a \u0120")
    changed = json.dumps(content)
    texts = ["one two\n ", "one\n two ", *(t or "" for t in TEXTS)]
    want = [e.ids for e in Tokenizer.from_str(changed).encode_batch(texts, add_special_tokens=False)]
    assert 50_257 in want[0]
    for encoder in (token_store._library_encoder(changed), bpe.BpeCodec(changed)):
        assert [ids.tolist() for ids in encoder.encode(texts)] == want


def test_minimal_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64)
    levels, slots = token_store.build_slots(keys)
    assert sorted(slots.tolist()) == list(range(5000))
    assert (token_store.find_slots(keys, levels) == slots).all()


def test_documents_with_one_key_get_slots_of_their_own():
    keys, seconds = np.array([7, 7, 7, 9], np.uint64), np.array([1, 2, 3, 1], np.uint64)
    levels, slots = token_store.build_slots(keys, seconds)
    assert sorted(slots.tolist()) == [0, 1, 2, 3]
    assert (token_store.find_slots(keys, levels, seconds) == slots).all()
