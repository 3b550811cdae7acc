"""Approximate reports for dashboards over long histories.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries, both merged map-side, so no group's values are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.operators.sketches import heavy_hitters
from tallyhouse.plans.reports import _with_calendar, _with_dim, net

# Relative standard deviation of the distinct-count sketches: about 1%, so
# estimates stay well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Counters per partition summary for heavy hitters: error at most total / 1001.
HEAVY_HITTER_COUNTERS = 1000


def approx_monthly_unique_customers(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    rows = _with_calendar(net(fact), calendar, "year_month")
    return (rows.groupBy("year_month")
            .agg(F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double")
                 .alias("est_customers"), F.count(F.lit(1)).alias("lines"))
            .orderBy("year_month"))


def approx_distinct_customers_per_store(fact: DataFrame, stores: DataFrame) -> DataFrame:
    rows = _with_dim(net(fact).filter(F.col("txn_year").isNotNull()), stores, "store_key", "store_id")
    return (rows.groupBy("store_id", "txn_year")
            .agg(F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double")
                 .alias("est_customers"), F.count(F.lit(1)).alias("lines")))


def approx_order_value_quantiles(fact: DataFrame, products: DataFrame) -> DataFrame:
    rows = _with_dim(net(fact), products, "product_key", "category")
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n",
                    *[F.col("_q")[i].cast(DecimalType(12, 2)).alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_top_products(fact: DataFrame, products: DataFrame, top: int = 20) -> DataFrame:
    """The most sold products by units, from mergeable heavy-hitter summaries."""
    rows = _with_dim(net(fact), products, "product_key", "product_id")
    est = heavy_hitters(rows, "product_id", "quantity", HEAVY_HITTER_COUNTERS)
    return (est.select("product_id", F.col("est").alias("est_units"))
            .orderBy(F.col("est_units").desc(), F.col("product_id").asc()).limit(top))
