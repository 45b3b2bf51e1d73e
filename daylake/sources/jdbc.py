"""Event tables read from the source database over JDBC.

A daily export reads one event day per table.
Here the day filter is a half-open timestamp range applied to the relation,
which Spark pushes into the generated SQL, and large tables can be read in
parallel slices of a numeric column.  Credentials travel as connection
properties, never inside the URL, so they do not appear in logs or status rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
                    partitioning: dict[str, object] | None = None) -> DataFrame:
    """Read the result of a SQL subquery (or a table name) from a database.

    ``partitioning`` may give ``column``, ``lower``, ``upper`` and ``num`` to
    split the read into parallel range queries; the bounds only shape the
    slices and never filter rows.
    """
    reader = spark.read.format("jdbc").option("url", url)
    text = query.strip()
    reader = reader.option("dbtable", f"({text}) src" if text.lower().startswith("select") else text)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    reader = reader.option("fetchsize", (properties or {}).get("fetchsize", "10000"))
    if partitioning:
        reader = (reader.option("partitionColumn", partitioning["column"])
                  .option("lowerBound", str(partitioning["lower"]))
                  .option("upperBound", str(partitioning["upper"]))
                  .option("numPartitions", str(partitioning.get("num", 8))))
    return reader.load()


class JdbcSource:
    """Event tables read from a database; ``read(table)`` returns the whole
    relation lazily, and day filters applied later reach the database."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 schema: str | None = None, partitioning: dict[str, dict[str, object]] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.schema = schema
        self.partitioning = partitioning or {}

    def read(self, table: str) -> DataFrame:
        name = f"{self.schema}.{table}" if self.schema else table
        return scan_jdbc_query(self.spark, self.url, name, self.properties, self.partitioning.get(table))

    def __repr__(self) -> str:
        return f"JdbcSource({self.url.split(';')[0]!r})"
