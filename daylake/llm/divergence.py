"""How the sources of a language differ in their words.

Every pair of sources of a language is compared over all terms, which is a product of
three axes: sources, sources and terms.  The product is cut into cells of one block of
sources, another such block and one block of terms.  A task owns a cell, gets the slices
of the counts that it needs and returns its part of each divergence; the parts are then
added up along the axis of terms.  Terms that no source of a cell uses are not dealt out:
their share is the same for all of them and is added at the end.

Shares are whole numbers (billionths, smoothed by one), so results do not depend on how
the work is cut.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.llm.common import read
from daylake.session import saved

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
# Sources and terms of a block.
SOURCES_AT_ONCE, TERMS_AT_ONCE = 64, 2048
# Different terms that a task counts before it passes them on, and bytes of text it splits at once.
TERMS_HELD, TEXT_AT_ONCE = 400_000, 1_000_000

# Letters and bytes of non-ASCII characters stay, with A-Z in lower case; the rest parts terms.
_TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in several lists."""
    plain, start = text.translate(_TO_TERMS), 0
    while start < len(plain):
        end = plain.find(b" ", start + TEXT_AT_ONCE)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            # The empty term stands for the source itself.
            found = [b"", *terms]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array([source] * len(found)), pa.array(found, pa.binary()).cast(pa.string()),
                 pa.array([0, *terms.values()], pa.int64()), pa.array([0, *map(documents[lang, source].get, terms)], pa.int64())],
                names=["lang", "source", "term", "n", "documents"])
        counts.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
            seen: set[bytes] = set()
            for terms in _terms(text.as_py()):
                counts[lang, source].update(terms)
                seen.update(terms)
            counts[lang, source].update(())
            documents[lang, source].update(seen)
        if sum(map(len, counts.values())) > TERMS_HELD:
            yield from held()
    yield from held()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (count + 1) / (total + terms))``, exactly."""
    up = (count + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", up, F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Partial divergences between the sources of two blocks over one block of terms."""
    heads = rows[rows["term"] == ""].drop_duplicates("source")
    body = rows[rows["term"] != ""]
    names, blocks, rest = heads["source"].to_numpy(), heads["block"].to_numpy(), heads["share"].to_numpy(np.int64)
    place = pd.Series(np.arange(len(names)), index=names)
    term, terms = pd.factorize(body["term"])
    shares = np.repeat(rest[:, None], len(terms), axis=1)
    shares[place[body["source"]].to_numpy(), term] = body["share"].to_numpy(np.int64)
    low, high = rows["low"].iloc[0], rows["high"].iloc[0]
    right = np.flatnonzero(blocks == high)
    out = []
    for i in np.flatnonzero(blocks == low):
        others = right[right != i]
        both = [(i, others, _apart(shares[i], shares[others]), _apart(rest[i], rest[others]))]
        if low != high:
            both.append((others, i, _apart(shares[others], shares[i]), _apart(rest[others], rest[i])))
        for a, b, parts, unseen in both:
            out.append(pd.DataFrame({"source": names[a], "item": names[b], "part": parts.sum(axis=1), "unseen": unseen}, index=range(len(others))))
    made = pd.concat(out) if out else pd.DataFrame(columns=["source", "item", "part", "unseen"])
    return made.assign(lang=rows["lang"].iloc[0], seen=len(terms), terms=heads["terms"].iloc[0])[
        ["lang", "source", "item", "part", "unseen", "seen", "terms"]]


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language with one another and with the language.

    Reads ``text``, ``lang`` and ``source``; nulls count as empty.  Terms are runs of letters
    and non-ASCII characters, and those in fewer than ``least_documents`` documents of a language
    are left out.  With p and q the smoothed shares of a term, its difference is
    ``floor((p - q)^2 / q)``.  Returns ``lang, source, part, item, value, rank``:

    * part ``pair``: every other source of the language with the sum over all its terms;
    * part ``term``: the ``top_terms`` terms that the source uses more than the language does.

    Ranks start at one, greatest value first and ties by item.  Without documents there are no
    rows; a source without terms is still compared.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    counts = saved(texts.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
                   .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "counts")
    kept = saved(counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
                 .where(F.col("documents") >= least_documents).select("lang", "term", "lang_n"), "terms")
    used = saved(counts.where("term != ''").select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "used")
    langs = (counts.where("term = ''").groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
             .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total")), "lang", "left")
             .fillna(0, ["terms", "lang_total"]))
    block = F.pmod(F.xxhash64("source"), F.ceil(F.col("sources") / SOURCES_AT_ONCE)).cast("int")
    groups = saved(counts.where("term = ''").select("lang", "source").join(langs, "lang")
                   .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
                   .withColumn("block", block).withColumn("blocks", F.ceil(F.col("sources") / SOURCES_AT_ONCE).cast("int"))
                   .withColumn("slices", F.greatest(F.ceil(F.col("terms") / TERMS_AT_ONCE), F.lit(1)).cast("int")), "groups")
    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))

    columns = ["lang", "source", "block", "blocks", "terms", "slice", "term", "share"]
    heads = (groups.withColumn("share", _share(F.lit(0), F.col("total"), F.col("terms"))).withColumn("term", F.lit(""))
             .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(columns))
    body = shares.withColumn("slice", F.pmod(F.xxhash64("term"), "slices").cast("int")).select(columns)
    cells = (heads.unionByName(body).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks"))
    parts = cells.groupBy("lang", "low", "high", "slice").applyInPandas(
        _cell, "lang string, source string, item string, part long, unseen long, seen long, terms long")
    pairs = (parts.groupBy("lang", "source", "item")
             .agg((F.sum("part") + (F.max("terms") - F.sum("seen")) * F.max("unseen")).alias("value")).withColumn("part", F.lit("pair")))

    usual = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    difference = (F.col("share") - F.col("usual")).cast("decimal(19,0)")
    terms = (shares.withColumn("usual", usual).where("share > usual")
             .select("lang", "source", F.col("term").alias("item"), F.call_function("div", difference * difference, F.col("usual").cast("decimal(19,0)")).alias("value"),
                     F.lit("term").alias("part")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    return (pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the sources of ``documents``."""
    return source_divergence(read(spark, root, "documents"))
