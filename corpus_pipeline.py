"""A training corpus from raw documents in five stages.

Each stage reads what the one before it kept and is written as Parquet in the shared
work folder.  All but the last return the columns of ``documents``; the last returns
the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.llm import bpe, decontaminate, lines, near_duplicates, quality
from daylake.llm.common import free_names, read
from daylake.session import saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read(spark, root, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep each line once; documents of which no words are left go."""
    (removed,) = free_names(docs, "removed_lines")
    left = lines.drop_repeated_lines(docs, removed)
    return left.where((F.col(removed) == 0) | F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode_documents(docs.select("doc_id", "text"), bpe.default_tokenizer()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder ``root``.

    Null and empty texts go where the quality classifier rejects empty ones, and are encoded as
    no ids otherwise.  Of rows that repeat both id and text one is left.  An empty table gives
    an empty result.
    """
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
