"""Streams over feeds landed as several files, compared with the batch jobs."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import history
from tallyhouse.plans import silver
from tallyhouse.sources.feeds import read_feed
from tallyhouse.streaming import first_arrival
from tallyhouse.streaming.bronze import run_bronze_stream
from tallyhouse.streaming.customer_updates import run_customer_updates
from tallyhouse.streaming.silver_upsert import run_silver_upsert
from tests.compare import assert_same_rows, rows_of_spark

RUN = "2022-01-01 00:00:00"


def land(src_dir: str, dst_dir: str, name: str, parts: int, only: slice = slice(None)) -> None:
    """Copy a feed as ``parts`` files in arrival order, oldest file written first."""
    table = pq.read_table(f"{src_dir}/{name}.parquet").sort_by("received_at")
    os.makedirs(f"{dst_dir}/{name}.parquet", exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in list(range(parts))[only]:
        pq.write_table(table.slice(i * step, step), f"{dst_dir}/{name}.parquet/part-{i:03d}.parquet")
        time.sleep(0.05)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tallyhouse-stream-")


def test_bronze_stream_lands_each_row_once_across_restarts(spark, small_dir, work):
    land(small_dir, work, "transaction_feed", 4, slice(0, 2))
    run_bronze_stream(spark, work, f"{work}/bronze", f"{work}/cp", max_files_per_trigger=1)
    land(small_dir, work, "transaction_feed", 4, slice(2, 4))
    run_bronze_stream(spark, work, f"{work}/bronze", f"{work}/cp", max_files_per_trigger=1)
    bronze = run_bronze_stream(spark, work, f"{work}/bronze", f"{work}/cp")
    feed = read_feed(spark, small_dir, "transaction_feed")
    cols = feed.columns
    assert_same_rows(rows_of_spark(bronze.select(*cols))[1], rows_of_spark(feed)[1])
    assert bronze.filter(F.col("_source_file") != F.col("source_file")).count() == 0
    assert bronze.select("_is_deleted").distinct().collect()[0][0] is False


def test_silver_upsert_over_batches_equals_the_batch_job(spark, small_dir, work):
    land(small_dir, work, "transaction_feed", 5)
    upsert = run_silver_upsert(spark, work, f"{work}/out", f"{work}/cp", RUN, max_files_per_trigger=1)
    got = rows_of_spark(upsert.silver(RUN))[1]
    want = rows_of_spark(silver.silver_transactions(read_feed(spark, small_dir, "transaction_feed"), RUN))[1]
    assert_same_rows(got, want)
    quarantined = upsert.quarantine().count()
    assert quarantined == silver.transaction_quarantine(read_feed(spark, small_dir, "transaction_feed")).count()


@pytest.mark.parametrize("spec", ["daily", "hourly"])
def test_first_arrival_windows_do_not_depend_on_batching(spark, small_dir, work, spec):
    make = first_arrival.daily_store_spec if spec == "daily" else first_arrival.web_hourly_spec
    land(small_dir, f"{work}/many", "transaction_feed", 6)
    many = first_arrival.run_first_arrival(spark, f"{work}/many", f"{work}/o1", f"{work}/c1", make(),
                                           max_files_per_trigger=1)
    one = first_arrival.run_first_arrival(spark, small_dir, f"{work}/o2", f"{work}/c2", make())
    assert_same_rows(rows_of_spark(many.result())[1], rows_of_spark(one.result())[1])
    emitted = many.emitted()
    keys = ["transaction_date", "store_id"] if spec == "daily" else ["window_start", "source_system"]
    assert emitted.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0


def test_daily_store_revenue_against_brute_force(spark, small_dir, work):
    got = first_arrival.run_first_arrival(spark, small_dir, f"{work}/o", f"{work}/c",
                                          first_arrival.daily_store_spec()).result()
    typed = silver._typed_with_raw(read_feed(spark, small_dir, "transaction_feed")) \
        .filter(silver.reject_reason().isNull() & F.col("transaction_date").isNotNull())
    pdf = typed.toPandas()
    raw = ["customer_id", "product_id", "store_id", "raw_transaction_date", "raw_transaction_time",
           "raw_quantity", "raw_unit_price", "raw_discount_pct", "raw_total_amount", "payment_method",
           "status", "source_system", "source_file"]
    # Earliest arrival per id; NULLs sort last like the streaming tie rule.
    pdf = pdf.sort_values(["received_at"] + raw, na_position="last", kind="mergesort")
    first = pdf.drop_duplicates("transaction_id", keep="first").copy()
    import pandas as pd
    deadline = pd.to_datetime(first["transaction_date"]) + pd.Timedelta(days=3)
    first["on_time"] = first["received_at"].dt.tz_localize(None) < deadline
    first["sale"] = first["on_time"] & (first["status"] != "Returned")
    want = []
    for (d, s), g in first.groupby(["transaction_date", first["store_id"].fillna("<no store>")], dropna=False):
        sale = g[g["sale"]]
        want.append((d.isoformat(), None if s == "<no store>" else s,
                     round(float(sale["total_amount"].sum()), 6) if len(sale) else None,
                     float(len(sale)), float((~g["on_time"]).sum())))
    assert_same_rows(rows_of_spark(got)[1], want)


def test_customer_update_stream_equals_the_replay(spark, small_dir, work):
    land(small_dir, work, "customer_update_feed", 4)
    for name in ("customer_feed",):
        land(small_dir, work, name, 1)
    streamed = run_customer_updates(spark, work, f"{work}/out", f"{work}/cp", max_files_per_trigger=1)
    replayed = history.replay_history(spark, small_dir, f"{work}/replay").dimension
    assert_same_rows(rows_of_spark(streamed)[1], rows_of_spark(replayed)[1])
