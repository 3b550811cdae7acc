"""Small feed tables built row by row for tests.

All names, ids, addresses and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.feeds import FEED_COLUMNS, feed_schema

RECEIVED = dt.datetime(2023, 1, 1, 12, 0, 0)

TXN_DEFAULTS = {
    "transaction_id": "TXN000000000001", "customer_id": "C000000001", "product_id": "PROD000001",
    "store_id": "STORE0001", "transaction_date": "2023-07-15", "transaction_time": "14:30:05",
    "quantity": "1", "unit_price": "10.00", "discount_pct": "0.00", "total_amount": "10.00",
    "payment_method": "Cash", "status": "Completed", "source_system": "POS",
    "source_file": "pos_sales_test.csv", "received_at": RECEIVED,
}

CUSTOMER_DEFAULTS = {
    "customer_id": "C000000001", "first_name": "Ada", "last_name": "Testperson",
    "email": "ada@example.test", "city": "Testville", "segment": "Standard",
    "signup_date": "2020-01-01", "is_active": "True", "source_file": "customers_test.csv",
    "received_at": RECEIVED,
}


def feed(spark: SparkSession, name: str, rows: list[dict], defaults: dict | None = None) -> DataFrame:
    defaults = defaults or {}
    cols = FEED_COLUMNS[name] + ["source_file", "received_at"]
    data = [tuple({**defaults, **r}.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, feed_schema(name))


def transactions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return feed(spark, "transaction_feed", rows, TXN_DEFAULTS)


def customers(spark: SparkSession, rows: list[dict], update_date: str | None = None) -> DataFrame:
    defaults = dict(CUSTOMER_DEFAULTS)
    if update_date:
        defaults["update_date"] = update_date
        return feed(spark, "customer_update_feed", rows, defaults)
    return feed(spark, "customer_feed", rows, defaults)
