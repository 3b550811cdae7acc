"""Approximate reports within their stated error, and held-out model and forecast accuracy."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import analytics, reports
from tallyhouse.jobs.warehouse import FeedWarehouse
from tallyhouse.plans import forecast
from tallyhouse.plans.reports import net


def test_monthly_unique_customers_within_five_percent(spark, odd_dir):
    est = {r["year_month"]: r["est_customers"]
           for r in analytics.approx_monthly_unique_customers(spark, odd_dir).collect()}
    exact = {r["year_month"]: r["unique_customers"]
             for r in reports.monthly_revenue(spark, odd_dir).collect()}
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def test_quantiles_are_values_at_the_right_rank(spark, odd_dir):
    w = FeedWarehouse(spark, odd_dir)
    got = {r["category"]: r for r in analytics.approx_order_value_quantiles(spark, odd_dir).collect()}
    rows = net(w.fact_sales).join(w.dim_product.select("product_key", "category"), "product_key")
    values = {}
    for r in rows.select("category", "total_amount").collect():
        values.setdefault(r["category"], []).append(r["total_amount"])
    for category, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[category]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[category][col]
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_top_products_within_bound(spark, odd_dir):
    w = FeedWarehouse(spark, odd_dir)
    rows = net(w.fact_sales).join(w.dim_product.select("product_key", "product_id"), "product_key")
    exact = {r["product_id"]: r["u"] for r in rows.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(exact.values())
    got = analytics.approx_top_products(spark, odd_dir).collect()
    assert len(got) <= 20
    for r in got:
        assert abs(r["est_units"] - exact[r["product_id"]]) <= 0.005 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    listed = {r["product_id"] for r in got}
    for p, u in exact.items():
        if u > twentieth + 0.01 * total:
            assert p in listed


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_return_model_ranks_and_calibrates_on_the_held_out_year(spark, folder):
    from tests.conftest import data_dir

    result = analytics.return_risk(spark, data_dir(folder))
    assert result.auc is not None and result.auc >= 0.60
    w = FeedWarehouse(spark, data_dir(folder))
    actual = (w.silver_transactions.filter((F.year("transaction_date") == 2025) & F.col("is_returned").isNotNull())
              .agg(F.avg(F.col("is_returned").cast("double"))).first()[0])
    mean_p = result.scores.agg(F.avg("return_probability")).first()[0]
    assert abs(mean_p - actual) <= 0.2 * actual
    assert result.scores.filter((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0


def test_forecast_beats_a_flat_mean_on_held_out_months(spark):
    from tests.conftest import data_dir

    w = FeedWarehouse(spark, data_dir("sf0.01"))
    monthly = forecast.monthly_units(w.silver_transactions, w.silver_products).cache()
    last = monthly.agg(F.max("month_idx")).first()[0]
    held = 3
    fc = forecast.forecast_category_units(monthly, held, last - held).collect()
    actual = {(r["category"], r["month_idx"]): r["units"] for r in monthly.collect()}
    history = {}
    for (cat, m), u in actual.items():
        if m <= last - held:
            history.setdefault(cat, []).append(u)
    err_model = err_flat = 0.0
    for r in fc:
        year, month = map(int, r["forecast_month"].split("-"))
        truth = actual.get((r["category"], year * 12 + month), 0.0)
        err_model += abs(r["forecast_units"] - truth)
        err_flat += abs(sum(history[r["category"]]) / len(history[r["category"]]) - truth)
    assert err_model <= err_flat
