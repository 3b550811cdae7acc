"""Windowed revenue from the first arrival of each sales line.

A line may be re-sent later; only its earliest received valid version
counts.  Each micro-batch keeps, per transaction id, its earliest row in the
batch (ties by the raw text of the other columns) and drops ids counted by
an earlier batch, then stores the counted rows in a folder named by its
batch id.  Whether a row is on time depends only on its own sale and arrival
times against the window's deadline, so the result does not depend on how
the feed was cut into batches.  When the stream clock (the latest arrival
seen) passes a window's deadline, the window is closed and its figures are
emitted once; rows arriving after that are late and go to a side table.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import keep_first_of_resent
from tallyhouse.plans import silver
from tallyhouse.session import use_utc
from tallyhouse.sources.feeds import FEED_COLUMNS
from tallyhouse.sources.tables import overwrite_table, read_table
from tallyhouse.streaming.feeds import feed_stream


def earliest_version_order() -> list[Column]:
    """Earliest received first; ties by the raw text of the other feed columns, NULLs last."""
    others = [c for c in FEED_COLUMNS["transaction_feed"] if c != "transaction_id"]
    raw = [f"raw_{c}" if c in silver._RAW_TYPED else c for c in others] + ["source_file"]
    return [F.col("received_at").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in raw]


@dataclass
class WindowSpec:
    """How a first-arrival stream groups and closes its rows.

    ``rows`` selects the candidate rows of typed, valid lines; ``keys`` are
    the output group columns; ``deadline`` is the time after which a row of
    the group is late and the group is closed; ``summarize`` turns counted
    rows (with an ``on_time`` flag) into output rows per group.
    """

    rows: Callable[[DataFrame], DataFrame]
    keys: list[Column]
    deadline: Column
    summarize: Callable[[DataFrame], DataFrame]


class FirstArrivalWindows:
    """``foreachBatch`` writer that counts first arrivals and closes windows."""

    def __init__(self, spark: SparkSession, out_dir: str, spec: WindowSpec):
        self.spark, self.spec = spark, spec
        self.counted_root = f"{out_dir}/counted"
        self.late_root = f"{out_dir}/late"
        self.emitted_root = f"{out_dir}/emitted"
        self.clock_root = f"{out_dir}/clock"

    def _read_parts(self, root: str, before: int | None = None) -> DataFrame | None:
        from tallyhouse.sources.tables import completed_children

        parts = completed_children(self.spark, root, "batch_id=")
        if before is not None:
            parts = [p for p in parts if int(p.split("=")[1]) < before]
        if not parts:
            return None
        return self.spark.read.option("basePath", root).parquet(*[f"{root}/{p}" for p in parts])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        typed = silver._typed_with_raw(batch).filter(silver.reject_reason().isNull())
        candidates = self.spec.rows(typed)
        first = keep_first_of_resent(candidates, ["transaction_id"], earliest_version_order())
        earlier = self._read_parts(self.counted_root, before=batch_id)
        if earlier is not None:
            first = first.join(earlier.select("transaction_id"), "transaction_id", "left_anti")
        keyed = first.select(*[k for k in self.spec.keys], "transaction_id", "status",
                             "total_amount", "received_at",
                             self.spec.deadline.alias("deadline"))
        counted = keyed.withColumn("on_time", F.col("received_at") < F.col("deadline"))
        part = f"batch_id={batch_id}"
        overwrite_table(counted, f"{self.counted_root}/{part}")
        stored = read_table(self.spark, f"{self.counted_root}/{part}")
        overwrite_table(stored.filter(~F.col("on_time")), f"{self.late_root}/{part}")
        self._emit_closed(batch, batch_id, part)

    def _emit_closed(self, batch: DataFrame, batch_id: int, part: str) -> None:
        """Emit the windows whose deadline the stream clock passed in this batch.

        The clock is the latest arrival of any row seen, valid or not; each
        batch records its own, so a replayed batch sees the same clocks.
        """
        overwrite_table(batch.agg(F.max("received_at").alias("clock")), f"{self.clock_root}/{part}")
        clocks = self._read_parts(self.clock_root, before=batch_id + 1)
        now = clocks.agg(F.max("clock")).first()[0]
        earlier = self._read_parts(self.clock_root, before=batch_id)
        clock_before = None if earlier is None else earlier.agg(F.max("clock")).first()[0]
        clock_now = now
        if clock_now is None:
            return
        counted = self._read_parts(self.counted_root, before=batch_id + 1)
        closing = counted.filter(F.col("deadline") <= F.lit(clock_now))
        if clock_before is not None:
            closing = closing.filter(F.col("deadline") > F.lit(clock_before))
        overwrite_table(self.spec.summarize(closing), f"{self.emitted_root}/{part}")

    def result(self) -> DataFrame:
        """Figures per group over every counted row so far."""
        counted = self._read_parts(self.counted_root)
        if counted is None:
            raise FileNotFoundError("no batch has been processed yet")
        return self.spec.summarize(counted.drop("batch_id"))

    def emitted(self) -> DataFrame | None:
        return self._read_parts(self.emitted_root)


def run_first_arrival(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                      spec: WindowSpec, max_files_per_trigger: int | None = None) -> FirstArrivalWindows:
    use_utc(spark)
    writer = FirstArrivalWindows(spark, out_dir, spec)
    (feed_stream(spark, feed_dir, "transaction_feed", max_files_per_trigger)
     .writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return writer


def not_returned() -> Column:
    """Status is anything but exactly ``Returned`` (NULL included)."""
    return ~F.col("status").eqNullSafe(F.lit("Returned"))


def daily_store_spec(close_after_days: int = 3) -> WindowSpec:
    """Daily revenue per store; a day closes ``close_after_days`` after it starts at 00:00 UTC."""
    deadline = F.to_timestamp(F.date_add(F.col("transaction_date"), close_after_days))

    def summarize(counted: DataFrame) -> DataFrame:
        on_time_sale = F.col("on_time") & not_returned()
        return (counted.groupBy("transaction_date", "store_id")
                .agg(F.sum(F.when(on_time_sale, F.col("total_amount"))).cast("decimal(22,2)")
                     .alias("revenue"),
                     F.count_if(on_time_sale).alias("lines"),
                     F.count_if(~F.col("on_time")).alias("late_lines")))

    return WindowSpec(rows=lambda t: t.filter(F.col("transaction_date").isNotNull()),
                      keys=[F.col("transaction_date"), F.col("store_id")],
                      deadline=deadline, summarize=summarize)


# Sources of web and app sales.
WEB_SOURCES = ["WebApp", "MobileApp"]


def web_hourly_spec(allowance_hours: int = 1) -> WindowSpec:
    """Hourly web and app revenue; an hour closes ``allowance_hours`` after it ends."""
    window_start = F.date_trunc("hour", F.col("transaction_ts"))

    def summarize(counted: DataFrame) -> DataFrame:
        return (counted.groupBy("window_start", "source_system")
                .agg(F.count_if(F.col("on_time")).alias("lines"),
                     F.sum(F.when(F.col("on_time") & not_returned(), F.col("total_amount")))
                     .cast("decimal(22,2)").alias("revenue"),
                     F.count_if(~F.col("on_time")).alias("late_lines"))
                .select("window_start",
                        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "source_system", "lines", "revenue", "late_lines"))

    return WindowSpec(
        rows=lambda t: t.filter(F.col("source_system").isin(*WEB_SOURCES)
                                & F.col("transaction_ts").isNotNull()),
        keys=[window_start.alias("window_start"), F.col("source_system")],
        deadline=window_start + F.expr(f"INTERVAL {allowance_hours + 1} HOURS"),
        summarize=summarize)
