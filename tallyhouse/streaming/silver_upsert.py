"""Keeping silver transactions current from the transaction stream.

Each micro-batch is typed and validated like the batch job.  Failing rows
go to the quarantine table, in a folder named by the batch id.  Passing rows
are merged with the stored versions: per transaction id the latest received
row wins (ties by the raw text of the other columns), which is an order-free
rule, so merging a batch twice gives the same table.  A merge rewrites only
the sales months that its rows touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.silver_state import SilverState
from tallyhouse.plans import silver
from tallyhouse.session import use_utc
from tallyhouse.sources.tables import overwrite_table, read_table
from tallyhouse.streaming.feeds import feed_stream

class SilverUpsert:
    """``foreachBatch`` writer that upserts valid lines and quarantines the rest."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.state = SilverState(spark, f"{out_dir}/silver_state")
        self.valid_root = f"{out_dir}/valid"
        self.quarantine_root = f"{out_dir}/quarantine"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        typed = silver._typed_with_raw(batch).withColumn("reason", silver.reject_reason())
        rejected = typed.filter(F.col("reason").isNotNull()).select(
            "transaction_id", "source_file", "received_at", "reason")
        overwrite_table(rejected, f"{self.quarantine_root}/batch_id={batch_id}")
        # Stored once, since the merge reads the rows more than once.
        overwrite_table(typed.filter(F.col("reason").isNull()).drop("reason"), f"{self.valid_root}/batch_id={batch_id}")
        self.state.upsert(read_table(self.spark, f"{self.valid_root}/batch_id={batch_id}"), f"{batch_id:012d}")

    def silver(self, run_ts: str) -> DataFrame:
        """The silver transactions table as of the last merged batch."""
        if self.state.table.last_tag() is None:
            raise FileNotFoundError("no batch has been merged yet")
        return silver.enrich_transactions(self.state.rows(), run_ts)

    def quarantine(self) -> DataFrame:
        return self.spark.read.option("basePath", self.quarantine_root).parquet(
            f"{self.quarantine_root}/batch_id=*")


def run_silver_upsert(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                      run_ts: str, max_files_per_trigger: int | None = None) -> SilverUpsert:
    """Process every landed transaction file through the upsert; returns the writer."""
    use_utc(spark)
    upsert = SilverUpsert(spark, out_dir)
    (feed_stream(spark, feed_dir, "transaction_feed", max_files_per_trigger)
     .writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return upsert
