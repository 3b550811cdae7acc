"""Gold tables bucketed by customer, for joins that move no rows.

Both tables are stored in the same number of buckets by the hash of the
customer id, so matching rows already lie in buckets of the same number.  They
are registered in a database of their own.  A bucket is read by one task; the
bucket of a customer with a large share of all sales is larger than the
others, which reports that need no co-located join avoid by using the plain
gold tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.pipeline import full_load
from tallyhouse.jobs.warehouse import DEFAULT_RUN_TS, StoredWarehouse
from tallyhouse.plans import gold
from tallyhouse.session import scratch_dir
from tallyhouse.sources.tables import COMPRESSION

DATABASE = "tallyhouse_by_customer"
# One task sorts a bucket, so the number of buckets follows that of the sales lines.
BUCKET_LINES, FEWEST_BUCKETS = 1_000_000, 16


def write_bucketed(rows: DataFrame, name: str, buckets: int, folder: str, database: str = DATABASE) -> str:
    """Store ``rows`` under ``folder`` in sorted buckets by customer id and register them; returns the table's name."""
    rows.sparkSession.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.{name}"
    # One task per bucket writes one sorted file, which the join reads without sorting.
    rows.repartition(buckets, "customer_id").write.mode("overwrite").format("parquet") \
        .option("path", f"{folder}/{name}").option("compression", COMPRESSION).bucketBy(buckets, "customer_id").sortBy("customer_id").saveAsTable(table)
    return table


def store_by_customer(spark: SparkSession, load_dir: str, folder: str, buckets: int = 16) -> None:
    """Store the fact and the customer dimension of the load in ``load_dir`` by customer id.

    The fact gains the customer id of its silver transaction.  Earlier tables of the same names are replaced.
    """
    w = StoredWarehouse(spark, load_dir)
    # The stored lines get their keys again from the stored dimensions: dealt out by customer first, they
    # are looked up and written where they lie, while the stored fact would have to be joined to its ids.
    # The filter, which all rows pass, keeps the join from dealing them out anew.
    lines = w.silver_transactions.repartition(buckets, "customer_id").filter(F.spark_partition_id() >= 0)
    fact = gold.fact_sales(lines, w.dim_customer, w.dim_product, w.dim_store, w.dim_date, DEFAULT_RUN_TS, carry=["customer_id", "_silver_updated_at"])
    write_bucketed(fact.withColumn("dw_created_at", F.col("_silver_updated_at")).drop("_silver_updated_at"), "fact_sales", buckets, folder)
    write_bucketed(w.dim_customer, "dim_customer", buckets, folder)


def sales_with_customers(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Every stored sale with its customer's attributes, NULL where no customer has its id."""
    sales, customers = spark.table(f"{database}.fact_sales"), spark.table(f"{database}.dim_customer")
    attributes = gold.current_versions(customers).select("customer_id", "customer_key", "full_name", "city", "segment")
    # Merging the sorted buckets keeps memory flat, however large the dimension.
    return sales.drop("customer_key").join(attributes.hint("merge"), "customer_id", "left").select(
        "transaction_id", "customer_id", "customer_key", "full_name", "city", "segment", "transaction_date", "is_returned", "total_amount")


def bucketed_gold_tables(spark: SparkSession, feed_dir: str, buckets: int | None = None, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Load the feeds, store fact and customers by customer id, and join the two stored tables."""
    work = scratch_dir(spark, "bucketed")
    manifest = full_load(spark, feed_dir, f"{work}/warehouse", run_ts)
    if buckets is None:
        buckets = max(FEWEST_BUCKETS, manifest.filter("table_name = 'fact_sales'").first()["row_count"] // BUCKET_LINES)
    store_by_customer(spark, f"{work}/warehouse", f"{work}/by-customer", buckets)
    return sales_with_customers(spark)
