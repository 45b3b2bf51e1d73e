"""Source event tables.

The shop's tracking database holds four event tables that share a seven-column
envelope.  A ``TableSource`` reads them from a folder of Parquet files named
``<table>.parquet``; ``daylake.sources.jdbc.JdbcSource`` reads the same tables
straight from the database.  Both return plain DataFrames, so every job works
with either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daylake.session import table_path

# The four event tables exported every day, in export order.
EVENT_TABLES = ("product_info", "conversion", "event_performance", "page_view")


class TableSource:
    """Event tables stored as ``<root>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, table))

    def __repr__(self) -> str:
        return f"TableSource({self.root!r})"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table ``<root>/<table>.parquet``."""
    return spark.read.parquet(table_path(root, table))
