"""Landing the transaction feed in bronze continuously.

Rows go through Spark's Parquet file sink, whose commit log under the
output folder records which files each micro-batch committed: a batch that
was cut off mid-write is redone on restart and its stray files are never
read, so every feed row lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import use_utc
from tallyhouse.sources.bronze import with_lineage
from tallyhouse.streaming.feeds import feed_stream


def start_bronze_stream(spark: SparkSession, feed_dir: str, bronze_path: str, checkpoint: str,
                        name: str = "transaction_feed", available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending landed feed files to the bronze table.

    ``_batch_run_ts`` is the micro-batch's start time, which Spark fixes for
    all rows of a batch.
    """
    use_utc(spark)
    stream = feed_stream(spark, feed_dir, name, max_files_per_trigger)
    landed = with_lineage(stream, F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss"))
    writer = (landed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start(bronze_path)


def run_bronze_stream(spark: SparkSession, feed_dir: str, bronze_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed file, then return the bronze table as committed."""
    start_bronze_stream(spark, feed_dir, bronze_path, checkpoint,
                        max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return spark.read.parquet(bronze_path)
