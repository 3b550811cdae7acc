"""Landing raw feeds in bronze.

Bronze keeps every received row as it came, repeats and NULLs included, and
adds lineage: when the row was ingested, the file it came from, the batch's
run time as text, and a soft-delete flag that starts false.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.sources.tables import overwrite_table

LINEAGE = ["_bronze_ingested_at", "_source_file", "_batch_run_ts", "_is_deleted"]


def with_lineage(feed: DataFrame, batch_run_ts: str | Column) -> DataFrame:
    """Feed rows unchanged plus the four bronze lineage columns."""
    run = F.lit(batch_run_ts) if isinstance(batch_run_ts, str) else batch_run_ts
    return feed.select(
        "*",
        F.current_timestamp().alias("_bronze_ingested_at"),
        F.col("source_file").alias("_source_file"),
        run.cast("string").alias("_batch_run_ts"),
        F.lit(False).alias("_is_deleted"),
    )


def write_counted(df: DataFrame, path: str, name: str = "rows",
                  partition_by: list[str] | None = None) -> int:
    """Overwrite a table and return the number of rows written, counted in the same pass."""
    obs = Observation(name)
    overwrite_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by=partition_by)
    return int(obs.get["rows"])


def ingest_bronze(feed: DataFrame, path: str, run_ts: str) -> int:
    """Land one feed in its bronze table (overwriting it); returns rows written."""
    return write_counted(with_lineage(feed, run_ts), path)


def copy_feed(feed: DataFrame, path: str) -> int:
    """Copy a feed unchanged, with no lineage columns; returns rows written."""
    return write_counted(feed, path)
