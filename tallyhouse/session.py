"""Session settings and shared working folders.

The warehouse keeps all times in UTC.  Jobs that write intermediate tables
put them under the folder the cluster names in ``spark.checkpoint.dir``, so
that every executor can reach them and a lost executor loses nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a deployment of the warehouse should run with.  Adaptive execution
# re-plans joins from real shuffle sizes and splits skewed join partitions,
# which matters because a single web store or guest account can hold a large
# share of all sales lines.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tallyhouse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: feed times and dates are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_scans(spark: SparkSession) -> None:
    """Read feed files in parts of at most 32 MB, unless the deployment sets a size of its own.

    Feed text grows some twelvefold when read, and every task sorts its part before the shuffle, so
    the size of a part, not that of the feed, sets how much memory a task needs.
    """
    if spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    ``spark.checkpoint.dir`` names it (or the context's checkpoint folder);
    without either, a folder in the session's warehouse, which every
    executor can reach as well, serves and is registered with the context.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_working"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A new shared folder that is deleted with all it holds when the block ends, also after a failure."""
    path = scratch_dir(spark, purpose)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
