"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.session import table_path

# Text or ids handled at once inside a task.
BYTES_AT_ONCE = 2_000_000
# Keys of a list that Spark may send to all tasks; longer lists are filtered by a bitmap first.
SHORT_LIST = 300_000
# Bits of that bitmap, which takes 16 MB.
LIST_BITS = 2**27


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the folder ``root``."""
    return spark.read.parquet(table_path(root, table))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Each name, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def slices(sizes: Iterable[int], most: int = BYTES_AT_ONCE) -> Iterable[slice]:
    """Consecutive runs of rows whose ``sizes`` add up to about ``most``."""
    start, total, end = 0, 0, 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= most:
            yield slice(start, end)
            start, total = end, 0
    if start < end:
        yield slice(start, end)


def map_column(df: DataFrame, source: str, target: str, kind: str,
               function: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` with the column ``target`` made by ``function(values of source)``, a few rows at a time."""
    others = [c for c in df.columns if c != target]
    schema = df.select(*others, F.lit(None).cast(kind).alias(target)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = pc.fill_null(pc.binary_length(batch.column(source)) if pa.types.is_string(batch.column(source).type)
                                   else pc.list_value_length(batch.column(source)), 0).to_pylist()
            for part in slices(weights):
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in others] + [function(rows.column(source))],
                                                 names=others + [target])

    return df.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_hashes(words: list) -> np.ndarray:
    """A 64-bit hash per word (str or bytes)."""
    values = np.empty(len(words), dtype=object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def listed(df: DataFrame, wanted: DataFrame, on: list[str], short: int = SHORT_LIST) -> DataFrame:
    """The rows of ``df`` whose columns ``on`` are in ``wanted``, a table already written.

    A short list goes to every task, so the rows of ``df`` stay where they are.  For a long
    one, a bitmap of fixed size drops most other rows during the scan, and only what is left
    is shuffled.
    """
    if wanted.count() > short:
        place = F.pmod(F.xxhash64(*on), F.lit(LIST_BITS)) + 1
        bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
        bits = wanted.groupBy(bucket.alias("list_bucket")).agg(F.bitmap_construct_agg(bit).alias("list_bits"))
        byte = F.conv(F.hex(F.substring(F.col("list_bits"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1
        df = df.join(F.broadcast(bits), (bucket == F.col("list_bucket")) & is_set, "left_semi")
    return df.join(wanted.select(*on), on, "left_semi")


def reference_sql(name: str) -> str:
    """SQL that states the result of a query, kept beside the operators."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()
