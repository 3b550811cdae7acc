"""Reading a feed as a stream of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import bound_scans
from tallyhouse.sources.feeds import feed_path, feed_schema
from tallyhouse.sources.tables import is_directory


def feed_stream(spark: SparkSession, feed_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one feed, oldest first.

    The feed is a folder that files land in, or a single Parquet file, which
    is then read as a one-file stream.
    """
    bound_scans(spark)
    path = feed_path(feed_dir, name)
    reader = spark.readStream.schema(feed_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A single file: glob its name and anchor partition discovery at its folder.
    return reader.option("basePath", feed_dir).parquet(path[:-1] + f"[{path[-1]}]")
