"""The warehouse built from the raw feeds, as lazily evaluated DataFrames.

``FeedWarehouse`` wires the silver and gold builders together for one run
time.  Nothing is computed until a table is used; a report over the gold
tables compiles into one Spark plan from the feed scans to the result.
``StoredWarehouse`` has the same tables as a full load stored them, so a report
over it scans only those it uses.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import gold, silver
from tallyhouse.session import use_utc
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.tables import table_exists

# Run time of the initial load: the customer extract is dated 2022-01-01.
DEFAULT_RUN_TS = "2022-01-01 00:00:00"


class FeedWarehouse:
    """Silver and gold tables of one full load over the feeds in ``feed_dir``."""

    def __init__(self, spark: SparkSession, feed_dir: str, run_ts: str = DEFAULT_RUN_TS,
                 calendar_start: dt.date = gold.CALENDAR_START,
                 calendar_end: dt.date = gold.CALENDAR_END):
        use_utc(spark)
        self.spark = spark
        self.feed_dir = feed_dir
        self.run_ts = run_ts
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, name)

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return silver.silver_transactions(self.feed("transaction_feed"), self.run_ts)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.feed("customer_feed"), self.run_ts)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.feed("product_feed"), self.run_ts)

    @cached_property
    def silver_stores(self) -> DataFrame:
        return silver.silver_stores(self.feed("store_feed"), self.run_ts)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark, self.calendar_start, self.calendar_end)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.silver_products, self.run_ts)

    @cached_property
    def dim_store(self) -> DataFrame:
        return gold.dim_store(self.silver_stores, self.run_ts)

    @cached_property
    def dim_customer(self) -> DataFrame:
        """The initial customer dimension."""
        return gold.dim_customer_initial(self.silver_customers, self.run_ts)

    def fact_sales_with(self, customers: DataFrame) -> DataFrame:
        return gold.fact_sales(self.silver_transactions, customers, self.dim_product,
                               self.dim_store, self.dim_date, self.run_ts,
                               self.calendar_start, self.calendar_end)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.fact_sales_with(self.dim_customer)


class StoredWarehouse:
    """The gold and silver tables that a full load left under ``load_dir``, read back from storage."""

    def __init__(self, spark: SparkSession, load_dir: str):
        use_utc(spark)
        self.spark, self.load_dir = spark, load_dir

    def __getattr__(self, name: str) -> DataFrame:
        from tallyhouse.jobs.pipeline import GOLD_TABLES, SILVER_TABLES, read_stored

        if name in GOLD_TABLES:
            return read_stored(self.spark, self.load_dir, "gold", name)
        if name.startswith("silver_") and name.removeprefix("silver_") in SILVER_TABLES:
            return read_stored(self.spark, self.load_dir, "silver", name.removeprefix("silver_"))
        raise AttributeError(name)


def warehouse_at(spark: SparkSession, folder: str) -> FeedWarehouse | StoredWarehouse:
    """The warehouse in ``folder``: the stored tables of a full load, or else what its feeds give."""
    if table_exists(spark, f"{folder.rstrip('/')}/gold/fact_sales"):
        return StoredWarehouse(spark, folder)
    return FeedWarehouse(spark, folder)
