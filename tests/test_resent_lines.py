"""Only lines that were sent more than once are sorted and shuffled, and every line stays."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyhouse.jobs.warehouse import FeedWarehouse
from tallyhouse.operators.dedupe import keep_first_of_resent, keep_first_per_key, split_repeated
from tallyhouse.plans import quality, reports, silver
from tests.feeds import feed, transactions


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_split_by_whether_their_key_repeats(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("", 3), ("a", 4), ("b", 5), ("b", 6), ("b", 6)], "id string, n int")
    single, repeated = split_repeated(rows, ["id"])
    assert sorted(r.n for r in single.collect()) == [3, 4]
    assert sorted(r.n for r in repeated.collect()) == [1, 2, 5, 6, 6]


def test_first_of_resent_equals_first_of_every_key(spark):
    rows = spark.range(5000).select((F.col("id") % 4000).alias("k"), F.col("id").alias("n"))
    order = [F.desc("n")]
    fast, plain = (keep(rows, ["k"], order) for keep in (keep_first_of_resent, keep_first_per_key))
    assert fast.count() == 4000 and fast.exceptAll(plain).isEmpty()


def test_lines_sent_once_skip_the_sort(spark):
    # Made-up feed: one of 1,000 lines is sent twice.
    lines = transactions(spark, [{"transaction_id": f"TXN{i % 1000:012d}"} for i in range(1001)])
    kept = silver.silver_transactions(lines, "2022-01-01 00:00:00")
    assert kept.count() == 1000
    single, repeated = split_repeated(lines, ["transaction_id"])
    assert (single.count(), repeated.count()) == (999, 2)
    ranked = plan(kept).split("Window [", 1)[1]
    assert "getbit" in ranked


def test_a_report_without_customers_reads_no_customers(spark, small_dir):
    w = FeedWarehouse(spark, small_dir)
    assert "segment" not in plan(reports.category_revenue(w.fact_sales, w.dim_product))
    assert "email" not in plan(reports.category_revenue(w.fact_sales, w.dim_product))
    assert w.fact_sales.filter(F.col("customer_key").isNotNull()).count() > 0


def test_exact_repeats_are_counted_with_nulls(spark):
    # Made-up feed: of six stores one is sent three times and one, without an id, twice.
    sent = [{"store_id": "S1"}] * 3 + [{"store_id": None}] * 2 + [{"store_id": "S2"}]
    report = quality.duplicate_keys(feed(spark, "store_feed", sent), "store_feed", ["store_id"]).first()
    assert (report.rows, report.null_keys, report.distinct_keys, report.repeated_keys, report.exact_repeats) == (6, 2, 2, 1, 3)
    empty = quality.duplicate_keys(feed(spark, "store_feed", sent).limit(0), "store_feed", ["store_id"]).first()
    assert (empty.rows, empty.exact_repeats) == (0, 0)
