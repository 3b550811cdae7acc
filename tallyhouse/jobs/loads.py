"""Silver and gold table jobs over the feeds in ``feed_dir``.

Each builds one table, overwrites it at ``out_path`` (by default a fresh
folder under the shared checkpoint root) and returns the stored table, so
what a caller reads is what was committed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.warehouse import DEFAULT_RUN_TS, FeedWarehouse, warehouse_at
from tallyhouse.plans import reports, silver
from tallyhouse.session import scratch_dir
from tallyhouse.sources.bronze import write_counted
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.tables import read_table

log = logging.getLogger(__name__)


def _stored(spark: SparkSession, df: DataFrame, name: str, out_path: str | None) -> DataFrame:
    path = out_path or f"{scratch_dir(spark, name)}/{name}"
    rows = write_counted(df, path)
    log.info("wrote %d rows to %s", rows, path)
    return read_table(spark, path)


def typed_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every feed line under the declared types (a view, nothing is written)."""
    return silver.typed_transactions(read_feed(spark, feed_dir, "transaction_feed"))


def transaction_quarantine(spark: SparkSession, feed_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the lines failing validation, with their first broken rule, to the quarantine table."""
    rejected = silver.transaction_quarantine(read_feed(spark, feed_dir, "transaction_feed"))
    return _stored(spark, rejected, "transaction_quarantine", out_path)


def build_silver_transactions(spark: SparkSession, feed_dir: str, out_path: str,
                              run_ts: str = DEFAULT_RUN_TS) -> tuple[int, int]:
    """Overwrite silver transactions; returns feed rows before and silver rows after cleaning."""
    before = Observation("feed_rows")
    feed = read_feed(spark, feed_dir, "transaction_feed").observe(
        before, F.count(F.lit(1)).alias("rows"))
    after = write_counted(silver.silver_transactions(feed, run_ts), out_path)
    return int(before.get["rows"]), after


def silver_transactions(spark: SparkSession, feed_dir: str, run_ts: str = DEFAULT_RUN_TS,
                        out_path: str | None = None) -> DataFrame:
    path = out_path or f"{scratch_dir(spark, 'silver')}/transactions"
    before, after = build_silver_transactions(spark, feed_dir, path, run_ts)
    log.info("silver transactions: %d feed rows, %d after cleaning", before, after)
    return read_table(spark, path)


def silver_customers(spark: SparkSession, feed_dir: str, run_ts: str = DEFAULT_RUN_TS,
                     out_path: str | None = None) -> DataFrame:
    return _stored(spark, FeedWarehouse(spark, feed_dir, run_ts).silver_customers, "customers", out_path)


def silver_products(spark: SparkSession, feed_dir: str, run_ts: str = DEFAULT_RUN_TS,
                    out_path: str | None = None) -> DataFrame:
    return _stored(spark, FeedWarehouse(spark, feed_dir, run_ts).silver_products, "products", out_path)


def silver_stores(spark: SparkSession, feed_dir: str, run_ts: str = DEFAULT_RUN_TS,
                  out_path: str | None = None) -> DataFrame:
    return _stored(spark, FeedWarehouse(spark, feed_dir, run_ts).silver_stores, "stores", out_path)


def dim_product(spark: SparkSession, feed_dir: str, run_ts: str = DEFAULT_RUN_TS,
                out_path: str | None = None) -> DataFrame:
    return _stored(spark, FeedWarehouse(spark, feed_dir, run_ts).dim_product, "dim_product", out_path)


def dim_store(spark: SparkSession, feed_dir: str, run_ts: str = DEFAULT_RUN_TS,
              out_path: str | None = None) -> DataFrame:
    return _stored(spark, FeedWarehouse(spark, feed_dir, run_ts).dim_store, "dim_store", out_path)


def dim_customer_initial(spark: SparkSession, feed_dir: str, run_ts: str = DEFAULT_RUN_TS,
                         out_path: str | None = None) -> DataFrame:
    return _stored(spark, FeedWarehouse(spark, feed_dir, run_ts).dim_customer, "dim_customer", out_path)


def fact_sales(spark: SparkSession, feed_dir: str, run_ts: str = DEFAULT_RUN_TS,
               out_path: str | None = None) -> DataFrame:
    return _stored(spark, FeedWarehouse(spark, feed_dir, run_ts).fact_sales, "fact_sales", out_path)


def preview_rows(spark: SparkSession, folder: str, n: int = 5, table: str = "silver_transactions",
                 key: str = "transaction_id") -> DataFrame:
    """The first rows of a silver or gold table in key order, from a load's output or a folder of feeds."""
    return reports.preview(getattr(warehouse_at(spark, folder), table), key, n)
