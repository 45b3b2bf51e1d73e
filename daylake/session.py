"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that must materialise intermediate results (lake writes, iterative graph
algorithms, lineage cuts) put them under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``.  On a cluster that setting must be given; on
a local master a private temporary folder is created when it is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting, broadcast demotion) and a fixed session time zone so that dates
# derived from wall-clock timestamps do not depend on the host.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Removes the shuffle files of a query at its end; otherwise they stay until the JVM collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Bytes of a batch of rows for Python.  Each task holds some batches outside the heap and more in its Python process.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(app_name: str = "daylake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the master is local, a private temporary folder is
    created and registered; on a cluster an unset value is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or None
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; daylake needs a shared folder "
            "visible to every executor for its intermediate results")
    local = tempfile.mkdtemp(prefix="daylake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/") if hasattr(sc, "getCheckpointDir") else local


_SESSION_FOLDERS: dict[str, str] = {}


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    All paths of one application share a parent folder made here, which the
    driver's file system client deletes when the application ends.
    """
    app = f"{spark.sparkContext.applicationId}@{checkpoint_root(spark)}"
    if app not in _SESSION_FOLDERS:
        parent = f"{checkpoint_root(spark)}/daylake-work/{uuid.uuid4().hex}"
        path = spark._jvm.org.apache.hadoop.fs.Path(parent)
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        _SESSION_FOLDERS[app] = parent
    return f"{_SESSION_FOLDERS[app]}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside remove their shuffle files when they end."""
    return _setting(spark, SHUFFLE_CLEANUP, "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries that run inside hand rows to Python in batches of a few megabytes, however long their texts are."""
    return _setting(spark, BATCH_BYTES, "4m")


def saved(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage: later steps read the written columns they need, and a
    lost executor costs a reread instead of a recomputation.  No later step needs
    the shuffle files of the write, so Spark removes them when it is done.
    The new folder is added to ``made``.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    if made is not None:
        made.append(path)
    with short_lived_shuffles(spark), small_batches(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Steps:
    """Intermediate tables of one job, which are removed before the application ends."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[str] = []

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """As the function ``saved``."""
        return saved(df, name, self._made)

    def remove(self) -> None:
        """Delete the tables saved here; no later step may read them."""
        while self._made:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop())
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def table_path(root: str, name: str) -> str:
    """Location of a source table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
