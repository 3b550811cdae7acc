"""Named approximate, predictive and forecasting queries."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.warehouse import FeedWarehouse
from tallyhouse.plans import approx, forecast
from tallyhouse.plans import return_risk as return_risk_plan
from tallyhouse.session import scratch_dir

log = logging.getLogger(__name__)


def approx_monthly_unique_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = FeedWarehouse(spark, feed_dir)
    return approx.approx_monthly_unique_customers(w.fact_sales, w.dim_date)


def approx_distinct_customers_per_store(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = FeedWarehouse(spark, feed_dir)
    return approx.approx_distinct_customers_per_store(w.fact_sales, w.dim_store)


def approx_order_value_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = FeedWarehouse(spark, feed_dir)
    return approx.approx_order_value_quantiles(w.fact_sales, w.dim_product)


def approx_top_products(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = FeedWarehouse(spark, feed_dir)
    return approx.approx_top_products(w.fact_sales, w.dim_product)


RETURN_MODEL_TRAIN_BEFORE = dt.date(2025, 1, 1)
RETURN_MODEL_SCORE_YEAR = 2025


def return_risk(spark: SparkSession, feed_dir: str, model_path: str | None = None):
    """Train the return-risk model on history and score the latest year; saves the model."""
    w = FeedWarehouse(spark, feed_dir)
    rows = return_risk_plan.model_rows(w.silver_transactions, w.silver_products, w.silver_stores)
    path = model_path or f"{scratch_dir(spark, 'return-risk')}/model"
    result = return_risk_plan.train_and_score(rows, RETURN_MODEL_TRAIN_BEFORE,
                                              RETURN_MODEL_SCORE_YEAR, path)
    log.info("return-risk model saved to %s; area under ROC on the %d lines: %s", path,
             RETURN_MODEL_SCORE_YEAR, result.auc)
    return result


def return_risk_model(spark: SparkSession, feed_dir: str) -> DataFrame:
    return return_risk(spark, feed_dir).scores


def category_demand_forecast(spark: SparkSession, feed_dir: str, horizon: int = 3) -> DataFrame:
    """Next months' net units per product category from the monthly history.

    History ends at the last month with sales that was over when the latest
    file arrived: a month in progress would pass for a weak one, and a sale
    dated later than anything received carries a mistyped year.
    """
    from pyspark.sql import functions as F

    from tallyhouse.functions.calendar import months_index

    w = FeedWarehouse(spark, feed_dir)
    monthly = forecast.monthly_units(w.silver_transactions, w.silver_products)
    arrived = w.feed("transaction_feed").agg(months_index(F.to_date(F.max("received_at")))).first()[0]
    last_sale = monthly.filter(F.col("month_idx") < F.lit(arrived)).agg(F.max("month_idx")).first()[0] \
        if arrived is not None else None
    return forecast.forecast_category_units(monthly, horizon, last_sale)
