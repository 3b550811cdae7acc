"""Named streaming queries: each drains the landed feed files and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.warehouse import DEFAULT_RUN_TS
from tallyhouse.session import scratch_dir
from tallyhouse.streaming import first_arrival
from tallyhouse.streaming.bronze import run_bronze_stream
from tallyhouse.streaming.customer_updates import run_customer_updates
from tallyhouse.streaming.silver_upsert import run_silver_upsert


def stream_bronze_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    out = scratch_dir(spark, "stream-bronze")
    return run_bronze_stream(spark, feed_dir, f"{out}/bronze", f"{out}/checkpoint")


def stream_ingest_restart(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Run the bronze stream, then restart it on the same checkpoint and table."""
    out = scratch_dir(spark, "stream-bronze")
    run_bronze_stream(spark, feed_dir, f"{out}/bronze", f"{out}/checkpoint")
    return run_bronze_stream(spark, feed_dir, f"{out}/bronze", f"{out}/checkpoint")


def stream_silver_transactions_upsert(spark: SparkSession, feed_dir: str,
                                      run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    out = scratch_dir(spark, "stream-silver")
    return run_silver_upsert(spark, feed_dir, out, f"{out}/checkpoint", run_ts).silver(run_ts)


def stream_daily_store_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    out = scratch_dir(spark, "stream-daily-store")
    return first_arrival.run_first_arrival(spark, feed_dir, out, f"{out}/checkpoint",
                                           first_arrival.daily_store_spec()).result()


def stream_web_hourly_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    out = scratch_dir(spark, "stream-web-hourly")
    return first_arrival.run_first_arrival(spark, feed_dir, out, f"{out}/checkpoint",
                                           first_arrival.web_hourly_spec()).result()


def stream_customer_updates_scd2(spark: SparkSession, feed_dir: str) -> DataFrame:
    out = scratch_dir(spark, "stream-customers")
    return run_customer_updates(spark, feed_dir, out, f"{out}/checkpoint")
