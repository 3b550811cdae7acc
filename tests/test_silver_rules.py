"""Validation, deduplication and report rules on hand-made feed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.plans import gold, reports, silver
from tests.feeds import RECEIVED, customers, transactions

RUN = "2022-01-01 00:00:00"


def test_validation_rules_and_reasons(spark):
    rows = [
        {"transaction_id": "T1", "quantity": "0"},
        {"transaction_id": "T2", "total_amount": "0.00"},
        {"transaction_id": "T3", "total_amount": "-5"},
        {"transaction_id": "T4", "customer_id": None},
        {"transaction_id": "T5", "store_id": None, "transaction_date": None, "status": None},
        {"transaction_id": None},
        {"transaction_id": "T6", "quantity": "abc"},
    ]
    feed = transactions(spark, rows)
    reasons = {r["transaction_id"]: r["reason"] for r in silver.transaction_quarantine(feed).collect()}
    assert reasons == {"T1": "bad_quantity", "T2": "bad_total_amount", "T3": "bad_total_amount",
                       "T4": "missing_customer_id", None: "missing_transaction_id", "T6": "bad_quantity"}
    kept = [r["transaction_id"] for r in silver.silver_transactions(feed, RUN).collect()]
    assert kept == ["T5"]


def test_latest_valid_version_wins(spark):
    later = RECEIVED + dt.timedelta(days=3)
    rows = [
        {"transaction_id": "T1", "total_amount": "10.00"},
        {"transaction_id": "T1", "total_amount": "12.00", "status": "Returned", "received_at": later},
        {"transaction_id": "T2", "total_amount": "10.00"},
        {"transaction_id": "T2", "quantity": "-1", "received_at": later},
        {"transaction_id": "T3", "payment_method": "UPI"},
        {"transaction_id": "T3", "payment_method": "Cash"},
        {"transaction_id": "T3", "payment_method": None},
    ]
    out = {r["transaction_id"]: r for r in silver.silver_transactions(transactions(spark, rows), RUN).collect()}
    assert out["T1"]["total_amount"] == Decimal("12.00") and out["T1"]["is_returned"] is True
    assert out["T2"]["quantity"] == 1
    assert out["T3"]["payment_method"] == "Cash"


def test_customer_cleaning(spark):
    rows = [
        {"customer_id": "C1", "first_name": " aNNa ", "last_name": None, "email": " A@B@C.D ",
         "is_active": "Y", "signup_date": "2021-12-31"},
        {"customer_id": "C1", "first_name": "zed", "received_at": RECEIVED - dt.timedelta(days=1)},
        {"customer_id": None},
        {"customer_id": "c1", "is_active": "maybe", "signup_date": "2021/12/31"},
    ]
    out = {r["customer_id"]: r for r in silver.silver_customers(customers(spark, rows), RUN).collect()}
    assert set(out) == {"C1", "c1"}
    c1 = out["C1"]
    assert (c1["first_name"], c1["full_name"], c1["email"], c1["email_domain"], c1["is_active"],
            c1["customer_tenure_days"]) == ("Anna", "Anna", "a@b@c.d", "c.d", True, 1)
    assert out["c1"]["is_active"] is None and out["c1"]["signup_date"] is None


def _fact(spark, txn_rows, product_ids=("PROD000001",)):
    from tests.feeds import feed

    txn = silver.silver_transactions(transactions(spark, txn_rows), RUN)
    products = gold.dim_product(silver.silver_products(feed(spark, "product_feed", [
        {"product_id": p, "product_name": "thing", "category": "toys", "unit_price": "10.00",
         "cost_price": "5.00", "in_stock": "True", "source_file": "p.csv", "received_at": RECEIVED}
        for p in product_ids]), RUN), RUN)
    stores = gold.dim_store(silver.silver_stores(feed(spark, "store_feed", [
        {"store_id": "STORE0001", "store_type": "Physical", "region": "North", "source_file": "s.csv",
         "received_at": RECEIVED}]), RUN), RUN)
    custs = gold.dim_customer_initial(silver.silver_customers(customers(spark, [{}]), RUN), RUN)
    calendar = gold.dim_date(spark)
    return gold.fact_sales(txn, custs, products, stores, calendar, RUN), products, calendar


def test_unknown_product_keeps_its_line_with_a_null_key(spark):
    fact, products, _ = _fact(spark, [{"transaction_id": "T1"},
                                      {"transaction_id": "T2", "product_id": "PROD999999"}])
    keys = {r["transaction_id"]: r["product_key"] for r in fact.collect()}
    assert keys["T2"] is None and keys["T1"] is not None
    kpis = reports.sales_kpis(fact).first()
    assert kpis["total_transactions"] == 2
    assert reports.category_revenue(fact, products).first()["revenue"] == Decimal("10.00")


def test_date_outside_calendar_counts_by_quarter_not_by_month(spark):
    fact, _, calendar = _fact(spark, [{"transaction_id": "T1"},
                                      {"transaction_id": "T2", "transaction_date": "2031-05-01"}])
    assert reports.monthly_revenue(fact, calendar).count() == 1
    assert reports.quarterly_revenue(fact).count() == 2


def test_return_rate_counts_unknown_flags_in_total_only(spark):
    fact, products, _ = _fact(spark, [{"transaction_id": "T1", "status": "Returned"},
                                      {"transaction_id": "T2"},
                                      {"transaction_id": "T3", "status": None}])
    r = reports.return_rate(fact, products).first()
    assert (r["total_transactions"], r["returned"], r["return_rate_pct"]) == (3, 1, Decimal("33.33"))


def test_kpis_of_no_rows(spark):
    fact, _, _ = _fact(spark, [{"transaction_id": "T1", "status": "Returned"}])
    r = reports.sales_kpis(fact).first()
    assert (r["total_revenue"], r["avg_order_value"], r["unique_customers"], r["total_transactions"]) == \
        (None, None, 0, 0)


def test_top_k_breaks_ties_by_customer_id(spark):
    rows = [{"transaction_id": f"T{i}", "customer_id": f"C{i:09d}"} for i in range(12)]
    txn = silver.silver_transactions(transactions(spark, rows), RUN)
    custs = gold.dim_customer_initial(silver.silver_customers(
        customers(spark, [{"customer_id": f"C{i:09d}"} for i in range(12)]), RUN), RUN)
    fact = gold.fact_sales(txn, custs, txn.limit(0).select(F.lit("x").alias("product_id"),
                                                           F.lit("k").alias("product_key")),
                           txn.limit(0).select(F.lit("x").alias("store_id"), F.lit("k").alias("store_key")),
                           gold.dim_date(spark), RUN)
    top = [r["customer_id"] for r in reports.top_customers(fact, custs, 10).collect()]
    assert top == [f"C{i:09d}" for i in range(10)]
