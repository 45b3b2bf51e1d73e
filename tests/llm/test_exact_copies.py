"""Exact copies against SQL, hand-written rows and the trie by itself."""

import random

import pytest
from conftest import assert_same_rows, data_dir, duck

from daylake.llm import exact_copies
from daylake.llm.common import listed, reference_sql
from daylake.session import saved

SQL = reference_sql("exact_copies")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_groups_as_sql(spark, folder):
    assert_same_rows(exact_copies.document_copies(spark, data_dir(folder)), duck(data_dir(folder)), SQL)


def test_odd_rows(spark):
    long = "many words " * 300_000
    rows = [(5, "a  b", "x"), (2, "a\n\tb", "y"), (2, "a b", "z"), (9, "a b ", "end counts"), (3, None, "empty"), (4, "", "empty"), (7, long, "long"),
            (6, long.replace(" ", "\n"), "long"), (None, long, "no id"), (None, "alone", "no id"), (None, "alone", "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").selectExpr("*", "1 as keep_id", "2 as n")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_groups(docs).collect()), key=str)
    assert got == sorted([(5, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True), (9, 9, 1, True), (3, 3, 2, True), (4, 3, 2, False), (7, 6, 3, False),
                          (6, 6, 3, True), (None, 6, 3, False), (None, None, 2, True), (None, None, 2, True)], key=str)
    left = exact_copies.drop_exact_copies(docs)
    assert left.columns == docs.columns
    kept = left.collect()
    assert sorted(((r.doc_id, r.digest) for r in kept if r.digest not in "yz"), key=str) == [(3, "empty"), (6, "long"), (9, "end counts"), (None, "no id")]
    assert len(kept) == 5 and {(r.keep_id, r.n) for r in kept} == {(1, 2)}
    assert exact_copies.exact_groups(docs.limit(0)).count() == 0 and exact_copies.drop_exact_copies(docs.limit(0)).count() == 0


def test_trie_returns_each_text_once_with_least_id_and_count():
    rng = random.Random(13)
    keys = [bytes(rng.choices(b"ab", k=rng.randrange(8))) for _ in range(3000)]
    trie, want = exact_copies.Trie(), {}
    for i, key in enumerate(keys):
        trie.insert(key, i, 1)
        least, n = want.get(key, (i, 0))
        want[key] = least, n + 1
    found = list(trie.pop())
    assert {k: (least, n) for k, least, n in found} == want and len(found) == len(want) and trie.size == 0


def test_a_full_trie_gives_up_its_least_subtree():
    trie = exact_copies.Trie()
    lead = lambda n: n.to_bytes(exact_copies.LEAD, "big")
    for n in (1, 2, 300):
        trie.insert(lead(n) + b"text", n, 1)
        trie.insert(lead(n) + b"test", n, 1)
    order = []
    while found := list(trie.spill()):
        order.append({least for _, least, _ in found})
    # The greatest key may still get texts and stays.
    assert order == [{1, 2}] or order == [{1}, {2}]
    assert {least for _, least, _ in trie.pop()} == {300} and trie.size == 0


def test_long_lists_keep_the_same_rows_as_short_ones(spark):
    rows = spark.range(5000).selectExpr("id as a", "-id as b")
    wanted = saved(rows.where("a % 7 = 0"), "wanted")
    for short in (0, 10_000):
        assert {r.a for r in listed(rows, wanted, ["a", "b"], short).collect()} == set(range(0, 5000, 7))
