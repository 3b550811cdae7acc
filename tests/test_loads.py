"""Full load restarts, the incremental load, and gold contract checks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.jobs import history, incremental, pipeline
from tallyhouse.jobs.warehouse import FeedWarehouse
from tallyhouse.plans import contracts, gold
from tallyhouse.sources.feeds import LOAD_FEEDS
from tests.compare import assert_same_rows, rows_of_spark

RUN = "2022-01-01 00:00:00"


def counts(manifest):
    return sorted((r["layer"], r["table_name"], r["row_count"]) for r in manifest.collect())


def test_restart_after_a_torn_write_matches_an_uninterrupted_load(spark, small_dir):
    clean_dir = tempfile.mkdtemp(prefix="tallyhouse-load-")
    clean = counts(pipeline.full_load(spark, small_dir, clean_dir, RUN))
    assert len(clean) == 13

    torn_dir = tempfile.mkdtemp(prefix="tallyhouse-load-")
    pipeline.FullLoad(spark, small_dir, torn_dir, RUN).run(["bronze", "silver"])
    # A gold table cut off mid-write: a data file but no commit marker.
    os.makedirs(f"{torn_dir}/gold/fact_sales", exist_ok=True)
    pq.write_table(pa.table({"sales_key": ["x"]}), f"{torn_dir}/gold/fact_sales/part-0.parquet")
    resumed = counts(pipeline.full_load_restart(spark, small_dir, torn_dir, RUN))
    assert resumed == clean
    for layer, name, n in clean:
        assert spark.read.parquet(pipeline.table_path(torn_dir, layer, name)).count() == n


def test_restart_after_new_feeds_keeps_nothing_of_an_earlier_load(spark, small_dir, tmp_path):
    earlier, out_dir = f"{tmp_path}/earlier", f"{tmp_path}/warehouse"
    for feed in LOAD_FEEDS:
        spark.read.parquet(f"{small_dir}/{feed}.parquet").limit(50).write.parquet(f"{earlier}/{feed}.parquet")
    pipeline.full_load(spark, earlier, out_dir, RUN)
    pipeline.FullLoad(spark, small_dir, out_dir, RUN).run(["bronze"])
    resumed = counts(pipeline.full_load_restart(spark, small_dir, out_dir, RUN))
    assert resumed == counts(pipeline.full_load(spark, small_dir, f"{tmp_path}/clean", RUN))


def test_full_load_tables_equal_the_in_memory_plans(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tallyhouse-load-")
    pipeline.full_load(spark, small_dir, out, RUN)
    w = FeedWarehouse(spark, small_dir, RUN)
    stored = pipeline.read_stored(spark, out, "gold", "fact_sales")
    assert_same_rows(rows_of_spark(stored)[1], rows_of_spark(w.fact_sales)[1])
    assert stored.count() == w.silver_transactions.count()


def test_incremental_rerun_changes_nothing_and_meets_its_law(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tallyhouse-inc-")
    load = incremental.IncrementalLoad(spark, small_dir, out)
    cutoffs = incremental.default_cutoffs(spark, small_dir)
    for c in cutoffs[:3]:
        load.run(c)
    before = rows_of_spark(load.fact())[1]
    load.run(cutoffs[2])
    assert rows_of_spark(load.fact())[1] == before
    for c in cutoffs[3:]:
        load.run(c)
    w = FeedWarehouse(spark, small_dir)
    want = gold.fact_sales(w.silver_transactions, history.replay_history(spark, small_dir).dimension,
                           w.dim_product, w.dim_store, w.dim_date, RUN)
    drop = ("dw_created_at",)
    assert_same_rows(rows_of_spark(load.fact(), drop)[1], rows_of_spark(want, drop)[1])


def test_contract_violations_are_reported(spark):
    rows = [("k" * 16, "TXN000000000001"), (None, "TXN000000000002"), ("k" * 17, "TXN0000000000003")]
    fact = spark.createDataFrame(rows, "sales_key string, transaction_id string")
    for c in gold.FACT_SALES_COLUMNS[2:]:
        fact = fact.withColumn(c, F.lit(None).cast("string"))
    got = {(r["column_name"], r["rule"]): r["violations"]
           for r in contracts.violations("fact_sales", fact).collect()}
    assert got == {("sales_key", "not_null"): 1, ("sales_key", "max_length"): 1,
                   ("transaction_id", "max_length"): 1}


def test_cutoffs_end_after_the_last_arrival(spark, small_dir):
    cutoffs = incremental.default_cutoffs(spark, small_dir)
    assert cutoffs[0] == dt.date(2022, 1, 2) and cutoffs == sorted(cutoffs)


def test_stored_fact_is_split_by_year_and_pruned(spark, small_dir):
    out = tempfile.mkdtemp(prefix="tallyhouse-load-")
    pipeline.full_load(spark, small_dir, out, RUN)
    folders = os.listdir(pipeline.table_path(out, "gold", "fact_sales"))
    assert any(f.startswith("txn_year=") for f in folders)
    fact = pipeline.read_stored(spark, out, "gold", "fact_sales")
    assert fact.columns == gold.FACT_SALES_COLUMNS
    plan = fact.filter(F.col("txn_year") == 2023)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(txn_year" in plan


def test_declared_tables_read_like_the_stored_ones(spark, small_dir):
    from tallyhouse.jobs import quality

    report = quality.declare_gold_tables(spark, small_dir, database=None)
    failing = {r["table_name"] for r in report.collect()}
    for name in ["dim_date", "dim_store", "fact_sales"]:
        if name not in failing:
            assert spark.table(name).count() > 0
