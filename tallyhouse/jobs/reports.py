"""Named report queries over the warehouse in ``feed_dir``.

Given the output folder of a full load, a report reads the stored tables.
Given a folder of raw feeds, it builds the tables it needs from them, as one
lazily evaluated plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.warehouse import warehouse_at
from tallyhouse.operators.ranking import global_tile
from tallyhouse.plans import monitoring, reports, restatement
from tallyhouse.session import use_utc
from tallyhouse.sources.feeds import read_feed

RFM_AS_OF = dt.date(2026, 1, 1)


def monthly_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.monthly_revenue(w.fact_sales, w.dim_date)


def category_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.category_revenue(w.fact_sales, w.dim_product)


def top_customers(spark: SparkSession, feed_dir: str, n: int = 10) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.top_customers(w.fact_sales, w.dim_customer, n)


def return_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.return_rate(w.fact_sales, w.dim_product)


def channel_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.channel_revenue(w.fact_sales, w.dim_store)


def sales_kpis(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.sales_kpis(warehouse_at(spark, feed_dir).fact_sales)


def quarterly_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.quarterly_revenue(warehouse_at(spark, feed_dir).fact_sales)


def sales_star_view(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.sales_star_view(w.fact_sales, w.dim_date, w.dim_customer, w.dim_product,
                                   w.dim_store)


def daily_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.daily_revenue(w.fact_sales, w.dim_date)


def monthly_revenue_growth(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.monthly_revenue_growth(monthly_revenue(spark, feed_dir))


def running_revenue_by_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.running_revenue_by_store(w.fact_sales, w.dim_store, w.dim_date)


def top_products_per_category(spark: SparkSession, feed_dir: str, k: int = 5) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.top_products_per_category(w.fact_sales, w.dim_product, k)


def revenue_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.revenue_rollup(w.fact_sales, w.dim_store, w.dim_product)


def channel_month_pivot(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.channel_month_pivot(w.fact_sales, w.dim_date)


def payment_method_mix(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.payment_method_mix(warehouse_at(spark, feed_dir).fact_sales)


def weekend_weekday_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.weekend_weekday_revenue(warehouse_at(spark, feed_dir).silver_transactions)


def discount_impact_by_category(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.discount_impact_by_category(w.fact_sales, w.dim_product)


def customer_lifetime_value(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.customer_lifetime_value(w.fact_sales, w.dim_customer)


def signup_cohort_revenue(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.signup_cohort_revenue(w.fact_sales, w.dim_customer)


def repeat_purchase_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.repeat_purchase_rate(w.fact_sales, w.dim_customer)


def product_margin_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.product_margin_report(warehouse_at(spark, feed_dir).silver_products)


def gross_profit_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.gross_profit_report(w.fact_sales, w.dim_product)


def store_return_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.store_return_rate(w.fact_sales, w.dim_store)


def store_revenue_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.store_revenue_rank(w.fact_sales, w.dim_store)


def inactive_customer_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = warehouse_at(spark, feed_dir)
    return reports.inactive_customer_sales(w.fact_sales, w.dim_customer)


def rfm_scores(spark: SparkSession, feed_dir: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary quintiles (5 is best) per buying customer."""
    w = warehouse_at(spark, feed_dir)
    base = reports.rfm_inputs(w.fact_sales, w.dim_customer, as_of)
    cid = F.col("customer_id").asc()
    scored = global_tile(base, [F.col("recency_days").desc(), cid], 5, "r_score")
    scored = global_tile(scored, [F.col("frequency").asc(), cid], 5, "f_score")
    scored = global_tile(scored, [F.col("monetary").asc(), cid], 5, "m_score")
    return scored.select("customer_id", F.col("recency_days").cast("int").alias("recency_days"),
                         "frequency", "monetary", "r_score", "f_score", "m_score")


def product_price_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Changes of list price across the product catalogue files."""
    return monitoring.product_price_changes(read_feed(spark, feed_dir, "product_feed"))


def store_daily_anomalies(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Store days whose net revenue departs from the store's trailing four weeks."""
    w = warehouse_at(spark, feed_dir)
    return monitoring.store_daily_anomalies(w.fact_sales, w.dim_store)


def customer_churn_watch(spark: SparkSession, feed_dir: str, as_of: dt.date = RFM_AS_OF) -> DataFrame:
    """Customers silent for over three times their own median gap between purchase days."""
    w = warehouse_at(spark, feed_dir)
    return monitoring.customer_churn_watch(w.fact_sales, w.dim_customer, as_of)


def revenue_restatement(spark: SparkSession, feed_dir: str, close_day: int = 6) -> DataFrame:
    """Each month's net revenue when its books closed and now."""
    use_utc(spark)
    return restatement.revenue_restatement(read_feed(spark, feed_dir, "transaction_feed"), close_day)
