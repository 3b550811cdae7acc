"""Laws that tie the queries together, checked on the odd tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.jobs import history, quality, reports
from tallyhouse.plans import silver
from tallyhouse.sources.feeds import read_feed

RUN = "2022-01-01 00:00:00"


def total(df, col="revenue"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_silver_does_not_depend_on_partitioning(spark, odd_dir):
    feed = read_feed(spark, odd_dir, "transaction_feed")
    a = silver.silver_transactions(feed.repartition(7), RUN).collect()
    b = silver.silver_transactions(feed.coalesce(1), RUN).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


def test_revenue_totals_agree_once_orphans_are_added_back(spark, odd_dir):
    kpi = reports.sales_kpis(spark, odd_dir).first()["total_revenue"]
    assert total(reports.quarterly_revenue(spark, odd_dir)) == kpi
    orphans = {r["dimension"]: r["unmatched_revenue"] for r in quality.orphan_key_report(spark, odd_dir).collect()}
    assert total(reports.monthly_revenue(spark, odd_dir)) + orphans["date"] == kpi
    assert total(reports.category_revenue(spark, odd_dir)) + orphans["product"] == kpi
    assert total(reports.channel_revenue(spark, odd_dir)) + orphans["store"] == kpi


def test_quarantine_and_valid_lines_partition_the_feed(spark, odd_dir):
    feed = read_feed(spark, odd_dir, "transaction_feed")
    rejected = silver.transaction_quarantine(feed).count()
    valid = silver.valid_typed_transactions(feed).count()
    assert rejected + valid == feed.count()


def test_history_version_count_law(spark, odd_dir):
    replay = history.replay_history(spark, odd_dir)
    summary = replay.summary.collect()
    initial = spark.read.parquet(replay.steps[0]).count()
    assert replay.dimension.count() == initial + sum(r["changed"] + r["new_customers"] for r in summary)
    for r in summary:
        assert r["changed"] + r["new_customers"] + r["unchanged"] == r["batch_customers"]
    current = replay.dimension.filter("is_current")
    assert current.count() == current.select("customer_id").distinct().count()
