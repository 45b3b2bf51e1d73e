"""Writers for the lake and the report folders.

``write_partitioned`` is the lake sink: Parquet partitioned by
``partition_date``.  ``append`` adds files and never rewrites existing ones;
``replace`` overwrites only the partitions present in the written rows
(dynamic partition overwrite), so other days stay untouched and a rerun of a
day is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMN = "partition_date"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API (works
    for local, HDFS and object-store paths alike)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_partitioned(df: DataFrame, path: str, mode: str = "replace", rebalance: bool = False,
                      observation: Observation | None = None, below: tuple[str, ...] = ()) -> None:
    """Write rows to a Parquet table partitioned by ``partition_date``, then by the columns ``below``.

    ``mode`` is ``append`` or ``replace`` (dynamic partition overwrite).
    ``rebalance`` asks adaptive execution to size output tasks evenly per
    partition value, for writes spanning many days.  An ``observation`` collects
    metrics (such as the row count) during the write itself.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"unknown write mode {mode!r}")
    out = df.hint("rebalance", PARTITION_COLUMN) if rebalance else df
    if observation is not None:
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    (out.write.mode("append" if mode == "append" else "overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COLUMN, *below).parquet(path))


def write_day(df: DataFrame, path: str, day: dt.date | str, mode: str = "error",
              observation: Observation | None = None) -> None:
    """Write all rows into the one partition ``partition_date=day``.

    ``error`` fails when that partition already exists (other days do not
    matter); ``replace`` overwrites it, also with no rows; ``append`` adds to it.
    """
    day_text = str(day)
    if mode == "error":
        if path_exists(df.sparkSession, f"{path.rstrip('/')}/{PARTITION_COLUMN}={day_text}"):
            raise FileExistsError(f"partition {PARTITION_COLUMN}={day_text} already exists in {path}")
        mode = "append"
    if mode == "replace":
        # Dynamic overwrite leaves a partition alone that gets no rows.
        rows = df.observe(observation, F.count(F.lit(1)).alias("rows")) if observation is not None else df
        (rows.drop(PARTITION_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(f"{path.rstrip('/')}/{PARTITION_COLUMN}={day_text}"))
        return
    rows = df.withColumn(PARTITION_COLUMN, F.lit(day_text).cast("date"))
    write_partitioned(rows, path, mode, observation=observation)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a folder with headerless CSV part files.

    Null is written as nothing and empty text as ``""``.  Outer spaces of
    values are written as they are, so text keys survive a round trip.
    """
    (df.write.mode("overwrite")
     .option("header", False)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(path))
