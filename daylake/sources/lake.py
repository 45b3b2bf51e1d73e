"""Reading the date-partitioned Parquet lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def lake_folder(table: str) -> str:
    """Lake folder name of an event table: the name without underscores."""
    return table.replace("_", "")


def scan_parquet_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake table; ``partition_date`` is recovered from folder names."""
    return (spark.read.option("basePath", path).parquet(path))


def read_lake_table(spark: SparkSession, lake: str, table: str) -> DataFrame:
    return scan_parquet_partitioned(spark, f"{lake.rstrip('/')}/{lake_folder(table)}")


def read_lake_partition(spark: SparkSession, lake: str, table: str, day) -> DataFrame:
    """Read one ``partition_date`` partition, keeping the partition column."""
    base = f"{lake.rstrip('/')}/{lake_folder(table)}"
    return spark.read.option("basePath", base).parquet(f"{base}/partition_date={day}")
