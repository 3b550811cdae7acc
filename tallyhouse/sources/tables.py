"""Reading and writing warehouse tables.

Tables are folders of Parquet files.  A write is complete when Spark's
committer has left its ``_SUCCESS`` marker; readers refuse folders without
it, so a write that stopped part-way is never read as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Feed text and hashed keys take about a quarter less room than with Spark's default.
COMPRESSION = "zstd"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed table is stored at ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath.suffix("/" + SUCCESS_MARKER)))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a completed table."""
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no completed table at {path}")
    return spark.read.format(fmt).load(path)


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> None:
    """Replace a table's rows and schema."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Add rows to a table, refusing rows whose schema differs from the stored one."""
    spark = df.sparkSession
    if table_exists(spark, path):
        stored = spark.read.format(fmt).load(path).schema
        have = [(f.name, f.dataType.simpleString()) for f in df.schema]
        want = [(f.name, f.dataType.simpleString()) for f in stored]
        if have != want:
            raise ValueError(f"schema {have} does not match table at {path}: {want}")
    df.write.mode("append").format(fmt).save(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def subfolders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the folders directly under ``root`` that start with ``prefix``, sorted."""
    fs, hpath = _fs_and_path(spark, root)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def completed_children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of completed tables directly under ``root`` whose name starts with ``prefix``, sorted."""
    return [name for name in subfolders(spark, root, prefix) if table_exists(spark, f"{root}/{name}")]


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint root and read it back.

    Used for a dimension-sized table that feeds a join: the stored copy
    carries no partitioning, so the join shuffles it and adaptive execution
    can split a hot key's partition; it also cuts the lineage.
    """
    from tallyhouse.session import scratch_dir

    spark = df.sparkSession
    path = f"{scratch_dir(spark, purpose)}/table"
    overwrite_table(df, path)
    return read_table(spark, path)
