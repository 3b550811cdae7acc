"""Applying the source's customer deletions: closing versions, flagging bronze rows and erasing names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import parse
from tallyhouse.jobs.history import INITIAL_RUN_TS, replayed_dimension
from tallyhouse.jobs.warehouse import FeedWarehouse
from tallyhouse.operators.scd2 import close_deleted
from tallyhouse.session import passing_folder, scratch_dir, use_utc
from tallyhouse.sources.bronze import with_lineage
from tallyhouse.sources.feeds import read_feed
from tallyhouse.sources.tables import overwrite_table, read_table

# What identifies a person; ids, city and segment stay, so that sales still find their customer.
PERSONAL_COLUMNS = ["full_name", "first_name", "last_name", "email", "email_domain"]


@dataclass
class AppliedDeletions:
    dimension: DataFrame
    bronze: DataFrame


def apply_deletions(spark: SparkSession, feed: DataFrame, dim_path: str, bronze_path: str, out_dir: str) -> AppliedDeletions:
    """Close deleted customers and flag their bronze rows, writing both tables anew under ``out_dir``.

    Rows of the deletion feed without a real ``yyyy-MM-dd`` date, or with an unknown id, change nothing.
    The tables read are never written to, so a stopped run is simply repeated.
    """
    dim = read_table(spark, dim_path)
    deletions = feed.select("customer_id", parse.parse_date(F.col("deleted_on")).alias("deleted_on")).filter("deleted_on IS NOT NULL")
    overwrite_table(close_deleted(dim, deletions, "customer_id"), f"{out_dir}/dim_customer")
    after = read_table(spark, f"{out_dir}/dim_customer")
    open_ids = lambda table: table.filter("is_current").select("customer_id")
    closed = open_ids(dim).join(open_ids(after), "customer_id", "left_anti").withColumnRenamed("customer_id", "_closed")
    bronze = read_table(spark, bronze_path)
    flagged = bronze.join(closed, F.col("customer_id") == F.col("_closed"), "left") \
        .withColumn("_is_deleted", F.col("_is_deleted") | F.col("_closed").isNotNull()).drop("_closed")
    overwrite_table(flagged, f"{out_dir}/bronze_customers")
    return AppliedDeletions(after, read_table(spark, f"{out_dir}/bronze_customers"))


def close_deleted_customers(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """The customer history after all deletions; the flagged bronze rows are stored beside it."""
    use_utc(spark)
    out_dir = out_dir or scratch_dir(spark, "deletions")
    overwrite_table(replayed_dimension(spark, feed_dir), f"{out_dir}/before/dim_customer")
    received = [read_feed(spark, feed_dir, name) for name in ("customer_feed", "customer_update_feed")]
    overwrite_table(with_lineage(received[0].unionByName(received[1].drop("update_date")), INITIAL_RUN_TS), f"{out_dir}/before/bronze_customers")
    return apply_deletions(spark, read_feed(spark, feed_dir, "customer_deletion_feed"), f"{out_dir}/before/dim_customer",
                           f"{out_dir}/before/bronze_customers", f"{out_dir}/after").dimension


def erase_customers(table: DataFrame, dim: DataFrame) -> DataFrame:
    """``table`` without names and email addresses of the customers who have versions in ``dim``, but no open one."""
    gone = dim.groupBy(F.col("customer_id").alias("_gone")).agg(F.max("is_current").alias("_open")).filter("NOT _open").drop("_open")
    known = table.join(gone, F.col("customer_id") == F.col("_gone"), "left")
    return known.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in PERSONAL_COLUMNS else c for c in table.columns])


def erase_deleted_customers(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """The customer history without personal data of deleted customers.

    Customers who came back after a deletion keep theirs.  Dimension, silver and bronze customers are
    each written once, already erased, under ``out_dir``; the tables they are made from lie in a folder
    that goes when the job ends, so no copy of the old values stays.
    """
    out_dir = out_dir or scratch_dir(spark, "erased-customers")
    with passing_folder(spark, "before-erasure") as before:
        close_deleted_customers(spark, feed_dir, before)
        dim, bronze = (read_table(spark, f"{before}/after/{name}") for name in ("dim_customer", "bronze_customers"))
        for name, table in {"gold/dim_customer": dim, "silver/customers": FeedWarehouse(spark, feed_dir).silver_customers,
                            "bronze/customers": bronze}.items():
            overwrite_table(erase_customers(table, dim), f"{out_dir}/{name}")
    return read_table(spark, f"{out_dir}/gold/dim_customer")
