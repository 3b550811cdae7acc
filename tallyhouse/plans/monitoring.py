"""Monitoring reports: catalogue price changes and unusual store days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import parse
from tallyhouse.plans.reports import net

# A store day is unusual when its revenue is this many standard deviations
# from the store's mean over the trailing window, given enough trading days.
ANOMALY_Z = 3.0
TRAILING_DAYS = 28
MIN_TRAILING_DAYS = 14


def product_price_changes(product_feed: DataFrame) -> DataFrame:
    """Every change of a product's list price across the catalogue files, in arrival order.

    Copies of a row within one file count once; a product's first price is
    not a change.  Per product the rows are its catalogue versions, a handful.
    """
    versions = (product_feed.filter(F.col("product_id").isNotNull())
                .select("product_id", "received_at", "source_file",
                        parse.parse_decimal(F.col("unit_price"), 10, 2).alias("unit_price"))
                .dropDuplicates(["product_id", "source_file", "received_at", "unit_price"]))
    w = Window.partitionBy("product_id").orderBy("received_at", "source_file")
    return (versions.select("*", F.lag("unit_price").over(w).alias("old_price"),
                            F.lag(F.lit(1)).over(w).alias("_has_prev"))
            .filter(F.col("_has_prev").isNotNull() & ~F.col("unit_price").eqNullSafe(F.col("old_price")))
            .select("product_id", "received_at", "source_file", "old_price",
                    F.col("unit_price").alias("new_price")))


def store_daily_anomalies(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Each store day's net revenue against the store's trailing 28 days of trading.

    Daily figures are aggregated first, so the window runs over one row per
    store and trading day.
    """
    daily = (net(fact).filter(F.col("transaction_date").isNotNull())
             .join(stores.select("store_key", "store_id"), "store_key")
             .groupBy("store_id", F.col("transaction_date").alias("sale_date"))
             .agg(F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
                  F.count(F.lit(1)).alias("lines")))
    day = F.datediff(F.col("sale_date"), F.lit("1970-01-01").cast("date"))
    trailing = (Window.partitionBy("store_id").orderBy(day)
                .rangeBetween(-TRAILING_DAYS, -1))
    rev = F.col("revenue").cast("double")
    out = daily.select(
        "store_id", "sale_date", "revenue", "lines",
        F.count(F.lit(1)).over(trailing).alias("trailing_days"),
        F.avg(rev).over(trailing).alias("trailing_mean"),
        F.stddev_samp(rev).over(trailing).alias("trailing_std"))
    z = F.when((F.col("trailing_days") >= MIN_TRAILING_DAYS) & (F.col("trailing_std") > 0),
               (F.col("revenue").cast("double") - F.col("trailing_mean")) / F.col("trailing_std"))
    return out.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z_score")) > ANOMALY_Z, F.lit(False)))


# A customer is at risk when the days since the last purchase exceed this
# multiple of the customer's own median gap between purchase days.
CHURN_GAP_MULTIPLE = 3


def customer_churn_watch(fact: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Buying customers whose silence is long against their own buying rhythm.

    Net sales on or before ``as_of`` are reduced to distinct purchase days
    per customer first, so the per-customer window and median see at most
    one row per calendar day, even for a guest account holding many lines.
    """
    current = customers.filter(F.col("is_current")).select("customer_key", "customer_id", "segment")
    days = (net(fact).filter(F.col("transaction_date").isNotNull()
                             & (F.col("transaction_date") <= F.lit(as_of)))
            .join(current, "customer_key")
            .select("customer_id", "segment", "transaction_date").distinct())
    w = Window.partitionBy("customer_id").orderBy("transaction_date")
    gaps = days.withColumn("gap", F.datediff("transaction_date", F.lag("transaction_date").over(w)))
    per = (gaps.groupBy("customer_id", "segment")
           .agg(F.count(F.lit(1)).alias("purchase_days"),
                F.max("transaction_date").alias("last_purchase_date"),
                F.median("gap").cast("double").alias("median_gap_days")))
    since = F.datediff(F.lit(as_of), F.col("last_purchase_date"))
    return per.select(
        "customer_id", "segment", "purchase_days", "last_purchase_date",
        since.cast("int").alias("days_since_last"), "median_gap_days",
        F.coalesce(since > F.col("median_gap_days") * CHURN_GAP_MULTIPLE, F.lit(False)).alias("at_risk"))
