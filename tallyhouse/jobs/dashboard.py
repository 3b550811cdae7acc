"""Refreshing the dashboard's report tables after a load.

The reports read the stored gold tables and nothing else.  Each is written as
a table of its own; a refresh replaces the one before.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import pipeline, reports
from tallyhouse.plans.reports import MONEY_SUM
from tallyhouse.session import scratch_dir
from tallyhouse.sources.tables import overwrite_table, read_table

# Each report with its key columns, its revenue and its number of transactions.
REPORTS = {
    "sales_kpis": (reports.sales_kpis, [], "total_revenue", "total_transactions"),
    "monthly_revenue": (reports.monthly_revenue, ["year_month"], "revenue", "transactions"),
    "quarterly_revenue": (reports.quarterly_revenue, ["txn_year", "txn_quarter"], "revenue", None),
    "category_revenue": (reports.category_revenue, ["category", "price_tier"], "revenue", None),
    "channel_revenue": (reports.channel_revenue, ["store_type", "region"], "revenue", "transactions"),
    "top_customers": (reports.top_customers, ["customer_id"], "lifetime_value", "total_orders"),
    "return_rate": (reports.return_rate, ["category"], None, "total_transactions"),
}


def refresh(spark: SparkSession, load_dir: str, out_dir: str) -> DataFrame:
    """Write every report over the load in ``load_dir`` to ``<out_dir>/<report>``; returns their overview."""
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        writes = [pool.submit(overwrite_table, build(spark, load_dir), f"{out_dir}/{name}") for name, (build, *_) in REPORTS.items()]
        for write in writes:
            write.result()
    return overview(spark, out_dir)


def overview(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per row of each stored report: its first two keys as text, revenue and transactions."""
    def lines(name: str) -> DataFrame:
        _, keys, revenue, transactions = REPORTS[name]
        column = lambda c: F.col(c) if c else F.lit(None)
        first, second = (keys + [None, None])[:2]
        return read_table(spark, f"{out_dir}/{name}").select(
            F.lit(name).alias("report"), column(first).cast("string").alias("group_1"), column(second).cast("string").alias("group_2"),
            column(revenue).cast(MONEY_SUM).alias("revenue"), column(transactions).cast("bigint").alias("transactions"))
    return reduce(DataFrame.unionByName, map(lines, REPORTS))


def dashboard_refresh(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the feeds in full, then refresh the dashboard from the stored gold tables."""
    work = scratch_dir(spark, "dashboard")
    pipeline.full_load(spark, feed_dir, f"{work}/warehouse")
    return refresh(spark, f"{work}/warehouse", f"{work}/reports")
