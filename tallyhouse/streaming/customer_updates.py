"""Applying customer update files to the type-2 dimension as they arrive.

Landed update rows are kept per micro-batch in a pending folder.  An update
batch (all rows of one ``update_date``) is applied once it is complete: its
file arrives the day after its date, so the batch is complete when the
stream clock (the latest arrival seen) reaches the end of that day, or when
the stream has drained the feed.  Complete batches are applied in date
order, each writing the whole next dimension to ``dim_customer/d=<date>``;
a batch whose version folder exists is never applied twice.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import history
from tallyhouse.plans import silver
from tallyhouse.session import use_utc
from tallyhouse.sources.feeds import FEED_COLUMNS, LINEAGE_COLUMNS
from tallyhouse.sources.tables import completed_children, overwrite_table, read_table
from tallyhouse.streaming.feeds import feed_stream

INITIAL_VERSION = "d=0000-00-00"


class CustomerUpdateApplier:
    """``foreachBatch`` writer that applies complete update batches in date order."""

    def __init__(self, spark: SparkSession, feed_dir: str, out_dir: str):
        self.spark, self.feed_dir = spark, feed_dir
        self.pending_root = f"{out_dir}/pending"
        self.dim_root = f"{out_dir}/dim_customer"

    def _versions(self) -> list[str]:
        return completed_children(self.spark, self.dim_root, "d=")

    def ensure_initial(self) -> None:
        if not self._versions():
            overwrite_table(history.initial_dimension(self.spark, self.feed_dir),
                            f"{self.dim_root}/{INITIAL_VERSION}")

    def _pending(self) -> DataFrame | None:
        parts = completed_children(self.spark, self.pending_root, "batch_id=")
        if not parts:
            return None
        return self.spark.read.option("basePath", self.pending_root).parquet(
            *[f"{self.pending_root}/{p}" for p in parts])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        overwrite_table(batch, f"{self.pending_root}/batch_id={batch_id}")
        self.apply_due(flush=False)

    def apply_due(self, flush: bool) -> None:
        """Apply, in date order, every complete batch not yet applied."""
        self.ensure_initial()
        pending = self._pending()
        if pending is None:
            return
        applied = {v[2:] for v in self._versions()}
        # The stream clock as UTC epoch seconds, independent of the local time zone.
        clock = pending.agg(F.unix_timestamp(F.max("received_at")).alias("clock")).first()["clock"]
        dates = [r[0] for r in pending.select("update_date").distinct().orderBy("update_date").collect()]
        for day in dates:
            if day in applied:
                continue
            complete_at = calendar.timegm((dt.date.fromisoformat(day) + dt.timedelta(days=2)).timetuple())
            if not flush and (clock is None or clock < complete_at):
                break
            raw = pending.filter(F.col("update_date") == F.lit(day)).select(
                *FEED_COLUMNS["customer_feed"], *LINEAGE_COLUMNS)
            run_ts = history.batch_run_ts(day)
            batch = silver.clean_customers(raw, run_ts)
            current = read_table(self.spark, f"{self.dim_root}/{self._versions()[-1]}")
            overwrite_table(history.apply_batch(current, batch, run_ts), f"{self.dim_root}/d={day}")

    def dimension(self) -> DataFrame:
        return read_table(self.spark, f"{self.dim_root}/{self._versions()[-1]}")


def run_customer_updates(spark: SparkSession, feed_dir: str, out_dir: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the update feed through the stream, apply what is left, return the dimension."""
    use_utc(spark)
    applier = CustomerUpdateApplier(spark, feed_dir, out_dir)
    applier.ensure_initial()
    (feed_stream(spark, feed_dir, "customer_update_feed", max_files_per_trigger)
     .writeStream.foreachBatch(applier).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    applier.apply_due(flush=True)
    return applier.dimension()
