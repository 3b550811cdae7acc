"""The raw retail feeds.

Every business column arrives as text exactly as written in the source CSV
files; ``source_file`` and ``received_at`` record which file a row came from
and when it landed.  A feed is stored as Parquet under ``<feed_dir>/<name>.parquet``
(a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tallyhouse.session import bound_scans

LINEAGE_COLUMNS = ["source_file", "received_at"]

# Business columns of each feed, in feed order.
FEED_COLUMNS = {
    "customer_feed": ["customer_id", "first_name", "last_name", "email", "city",
                      "segment", "signup_date", "is_active"],
    "customer_update_feed": ["customer_id", "first_name", "last_name", "email", "city",
                             "segment", "signup_date", "is_active", "update_date"],
    "product_feed": ["product_id", "product_name", "category", "sub_category",
                     "unit_price", "cost_price", "supplier", "in_stock"],
    "store_feed": ["store_id", "store_name", "store_type", "city", "region", "open_date"],
    "transaction_feed": ["transaction_id", "customer_id", "product_id", "store_id",
                         "transaction_date", "transaction_time", "quantity", "unit_price",
                         "discount_pct", "total_amount", "payment_method", "status",
                         "source_system"],
}

# Feeds beside the warehouse's own five: orders with their lines nested, and deletions at the source.
OTHER_FEEDS = {
    "basket_feed": "order_id string, customer_id string, store_id string, order_date string, "
                   "lines array<struct<product_id: string, quantity: string, total_amount: string, status: string>>, "
                   "source_file string, received_at timestamp",
    "customer_deletion_feed": "customer_id string, deleted_on string, source_file string, received_at timestamp",
}

# Short names of the four load feeds, as the bronze and silver tables are called.
TABLE_NAMES = {
    "customer_feed": "customers",
    "product_feed": "products",
    "store_feed": "stores",
    "transaction_feed": "transactions",
}

LOAD_FEEDS = ["customer_feed", "product_feed", "store_feed", "transaction_feed"]


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def feed_schema(name: str) -> StructType:
    """Declared schema of a feed: text business columns plus lineage."""
    return StructType([StructField(c, StringType()) for c in FEED_COLUMNS[name]]
                      + [StructField("source_file", StringType()),
                         StructField("received_at", TimestampType())])


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Scan one raw feed under its declared schema, columns in feed order.

    The schema is given rather than inferred, so planning reads no file
    footers, and only the columns a query uses are read from storage.
    """
    if name not in FEED_COLUMNS and name not in OTHER_FEEDS:
        raise ValueError(f"unknown feed {name!r}")
    bound_scans(spark)
    return spark.read.schema(OTHER_FEEDS.get(name) or feed_schema(name)).parquet(feed_path(feed_dir, name))


def all_columns(name: str) -> list[str]:
    return FEED_COLUMNS[name] + LINEAGE_COLUMNS
