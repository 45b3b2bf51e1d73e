"""The identity-link feed: gzip JSON Lines files, one object per line.

Each line links a site visitor (``trackId``) to a partner (``partnerNumber``)
and the partner's cookie (``partnerCookie``).  Lines are parsed with a fixed
schema, so no inference pass is made; a field given as a JSON number is kept as
the text of its literal, so ``4242.0`` and ``"04242"`` stay distinguishable.

The feed can come from real files (``read_feed_files``) or from a table of
lines with ``file_name``, ``line_no`` and ``line`` columns; both yield the same
lines DataFrame, which ``parse_feed_lines`` turns into classified records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daylake.functions.dates import date_from_name, yyyymmdd
from daylake.functions.text import is_blank, is_json_object

# The three feed fields the identity table is built from, read as text.
FEED_FIELDS = ("trackId", "partnerNumber", "partnerCookie")
FEED_SCHEMA = "trackId string, partnerNumber string, partnerCookie string"

# Line classes.
EMPTY, MALFORMED, RECORD = "empty", "malformed", "record"


class FeedError(RuntimeError):
    """The feed for a day is missing or unusable."""


def read_feed_files(spark: SparkSession, root: str, day: dt.date | str | None = None) -> DataFrame:
    """Read feed files below ``root`` (``<root>/<prefix>/<yyyyMMdd>...json.gz``)
    as lines.  With ``day`` only that day's files are listed and read.

    ``file_name`` is the object name relative to ``root`` (``<prefix>/<file>``).
    Gzip files cannot be split, so each file is read by one task in line order,
    which gives ``line_no``; later shuffles spread the lines over the cluster.
    """
    base = root.rstrip("/")
    pattern = f"{base}/*/{yyyymmdd(day)}*.json.gz" if day is not None else f"{base}/*/*.json.gz"
    raw = spark.read.text(pattern).select(
        F.substring_index(F.col("_metadata.file_path"), "/", -2).alias("file_name"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_pos"))
    w = Window.partitionBy("file_name").orderBy("_pos")
    return raw.select("file_name", F.row_number().over(w).cast("bigint").alias("line_no"), "line")


def name_day_text(file_name: str = "file_name"):
    """The 8 characters after the first '/' of an object name (null without '/')."""
    pos = F.instr(F.col(file_name), "/")
    return F.when(pos > 0, F.substring(F.col(file_name), pos + 1, 8))


def select_day(lines: DataFrame, day: dt.date | str) -> DataFrame:
    """Lines of the files whose name holds ``yyyyMMdd`` of ``day`` in the 8
    characters after its first '/'."""
    return lines.where(name_day_text() == F.lit(yyyymmdd(day)))


def latest_files_only(lines: DataFrame) -> DataFrame:
    """Keep, for each group of files equal once a ``_resend`` before ``.json.gz``
    is removed, only the file whose name sorts last: the resend if present.

    The file list is aggregated to one row per file and joined back, so no
    group of lines is ever gathered in one place."""
    files = lines.select("file_name").distinct().withColumn(
        "_base", F.regexp_replace("file_name", r"_resend(\.json\.gz)$", "$1"))
    latest = files.groupBy("_base").agg(F.max("file_name").alias("file_name")).select("file_name")
    return lines.join(latest, "file_name", "left_semi")


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Classify each line and read its three fields as text.

    Adds ``status`` ('empty', 'malformed' or 'record') and the fields
    ``trackId``, ``partnerNumber``, ``partnerCookie`` (null unless a record).
    A line is a record when it is exactly one JSON object.
    """
    status = (F.when(F.col("line").isNull() | is_blank("line"), F.lit(EMPTY))
              .when(is_json_object("line"), F.lit(RECORD))
              .otherwise(F.lit(MALFORMED)))
    parsed = lines.withColumn("status", status).withColumn(
        "_j", F.when(F.col("status") == RECORD, F.from_json("line", FEED_SCHEMA)))
    return parsed.select(*[c for c in lines.columns], "status",
                         *[F.col(f"_j.{f}").alias(f) for f in FEED_FIELDS])


def feed_day(file_name: str = "file_name"):
    """The feed day of a file, from the ``yyyyMMdd`` after the first '/'."""
    return date_from_name(file_name)
