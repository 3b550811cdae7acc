"""Gold: the star schema.

Dimensions for dates, products, stores and customers (type 2), and one fact
row per silver sales line with surrogate keys to each dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import calendar as cal
from tallyhouse.functions import parse
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.operators.lookup import lookup_date_key, lookup_key, lookup_key_as_of

# Default calendar bounds, both ends included.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

# End date of an open type-2 version.
OPEN_END = dt.date(9999, 12, 31)

DIM_DATE_COLUMNS = [
    "date_key", "full_date", "year", "quarter", "month_num", "month_name", "month_short",
    "week_of_year", "day_of_month", "day_of_week", "day_name", "is_weekend",
    "year_month", "year_quarter",
]

DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "full_name", "first_name", "last_name", "email",
    "email_domain", "city", "segment", "signup_date", "is_active", "customer_tenure_days",
    "effective_start_date", "effective_end_date", "is_current", "dw_created_at", "dw_updated_at",
]

FACT_SALES_TYPES = {
    "sales_key": "string", "transaction_id": "string", "customer_key": "string", "product_key": "string",
    "store_key": "string", "date_key": "int", "transaction_date": "date", "txn_year": "int", "txn_month": "int",
    "txn_quarter": "int", "payment_method": "string", "source_system": "string", "status": "string",
    "is_returned": "boolean", "quantity": "int", "unit_price": "decimal(10,2)", "discount_pct": "decimal(7,4)",
    "discount_amount": "decimal(12,2)", "gross_revenue": "decimal(12,2)", "total_amount": "decimal(12,2)",
    "dw_created_at": "timestamp",
}
FACT_SALES_COLUMNS = list(FACT_SALES_TYPES)
FACT_SALES_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in FACT_SALES_TYPES.items())

# Customer attributes whose change opens a new type-2 version.
TRACKED_CUSTOMER_COLUMNS = ["city", "segment", "is_active"]

CUSTOMER_ATTRIBUTES = [
    "customer_id", "full_name", "first_name", "last_name", "email", "email_domain",
    "city", "segment", "signup_date", "is_active", "customer_tenure_days",
]


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    days = (end - start).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar dimension."""
    d = F.col("full_date")
    return date_spine(spark, start, end).select(
        cal.date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"), F.date_format(d, "MMM").alias("month_short"),
        F.weekofyear(d).alias("week_of_year"), F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        cal.is_weekend(d).alias("is_weekend"),
        cal.year_month(d).alias("year_month"), cal.year_quarter(d).alias("year_quarter"),
    )


def dim_product(silver: DataFrame, run_ts: str) -> DataFrame:
    """Product dimension: silver attributes with a key hashed from the id."""
    return silver.select(
        surrogate_key(F.col("product_id")).alias("product_key"),
        "product_id", "product_name", "category", "sub_category", "unit_price",
        "cost_price", "gross_margin_pct", "price_tier", "supplier", "in_stock",
        parse.utc_timestamp(run_ts).alias("dw_created_at"),
    )


def dim_store(silver: DataFrame, run_ts: str) -> DataFrame:
    """Store dimension: silver attributes with a key hashed from the id."""
    return silver.select(
        surrogate_key(F.col("store_id")).alias("store_key"),
        "store_id", "store_name", "store_type", "city", "region", "open_date",
        "store_age_days", "is_online",
        parse.utc_timestamp(run_ts).alias("dw_created_at"),
    )


def customer_versions(customers: DataFrame, run_ts: str) -> DataFrame:
    """Open type-2 versions, starting on the run date, for cleaned customer rows."""
    stamp = parse.utc_timestamp(run_ts)
    return customers.select(
        surrogate_key(F.col("customer_id"), F.lit(run_ts)).alias("customer_key"),
        *CUSTOMER_ATTRIBUTES,
        parse.date_of(run_ts).alias("effective_start_date"),
        F.lit(OPEN_END).alias("effective_end_date"),
        F.lit(True).alias("is_current"),
        stamp.alias("dw_created_at"), stamp.alias("dw_updated_at"),
    )


def dim_customer_initial(silver: DataFrame, run_ts: str) -> DataFrame:
    """First load of the customer dimension: one open version per customer."""
    return customer_versions(silver, run_ts)


def current_versions(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("is_current"))


def fact_sales(txn: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame,
               calendar: DataFrame, run_ts: str, calendar_start: dt.date = CALENDAR_START,
               calendar_end: dt.date = CALENDAR_END, as_of: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """One fact row per silver sales line with keys to every dimension.

    ``customers`` is the customer dimension.  By default a line gets the key
    of its customer's open version; with ``as_of`` the version valid on the
    sale date.  A key is NULL when the line's id (or, as of a date, the
    date) is NULL or matches no dimension row.  ``carry`` names columns of
    the line to keep after those of the fact.
    """
    return keyed_transactions(txn, customers, products, stores, calendar, calendar_start,
                              calendar_end, as_of).select(*_fact_projection(run_ts), *carry)


def keyed_transactions(txn: DataFrame, customers: DataFrame, products: DataFrame,
                       stores: DataFrame, calendar: DataFrame,
                       calendar_start: dt.date = CALENDAR_START,
                       calendar_end: dt.date = CALENDAR_END, as_of: bool = False) -> DataFrame:
    """Silver sales lines with their four dimension keys attached."""
    if as_of:
        keyed = lookup_key_as_of(txn, customers, "customer_id", "customer_key", "transaction_date")
    else:
        keyed = lookup_key(txn, current_versions(customers), "customer_id", "customer_key")
    keyed = lookup_key(keyed, products, "product_id", "product_key")
    keyed = lookup_key(keyed, stores, "store_id", "store_key")
    return lookup_date_key(keyed, calendar, calendar_start, calendar_end)


def _fact_projection(run_ts: str) -> list:
    return [
        surrogate_key(F.col("transaction_id"), F.col("transaction_date")).alias("sales_key"),
        "transaction_id", "customer_key", "product_key", "store_key", "date_key",
        "transaction_date", "txn_year", "txn_month", "txn_quarter", "payment_method",
        "source_system", "status", "is_returned", "quantity", "unit_price", "discount_pct",
        "discount_amount", "gross_revenue", "total_amount",
        parse.utc_timestamp(run_ts).alias("dw_created_at"),
    ]
