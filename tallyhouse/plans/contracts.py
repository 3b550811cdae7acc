"""Declared contracts of the gold tables: NOT NULL columns and text length limits.

``violations`` counts breaking rows per (table, column, rule) in one
aggregation per table; ``declare_table`` registers a checked table in the
session catalog with its declared types and comments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared limits of each gold table: NOT NULL columns and maximum characters.
GOLD_CONTRACTS = {
    "dim_date": {
        "comment": "Calendar dimension, one row per day",
        "not_null": ["date_key", "full_date", "year", "quarter", "month_num", "month_name",
                     "month_short", "week_of_year", "day_of_month", "day_of_week", "day_name",
                     "is_weekend", "year_month", "year_quarter"],
        "max_length": {"month_name": 20, "month_short": 5, "day_name": 15, "year_month": 8,
                       "year_quarter": 8},
    },
    "dim_customer": {
        "comment": "Customer dimension, type 2: one row per customer version",
        "not_null": ["customer_key", "customer_id", "effective_start_date",
                     "effective_end_date", "is_current"],
        "max_length": {"customer_key": 16, "customer_id": 10, "full_name": 100, "first_name": 50,
                       "last_name": 50, "email": 100, "email_domain": 50, "city": 50,
                       "segment": 20},
    },
    "dim_product": {
        "comment": "Product dimension, rebuilt on every load",
        "not_null": ["product_key", "product_id"],
        "max_length": {"product_key": 16, "product_id": 10, "product_name": 100, "category": 50,
                       "sub_category": 50, "price_tier": 20, "supplier": 50},
    },
    "dim_store": {
        "comment": "Store dimension, rebuilt on every load",
        "not_null": ["store_key", "store_id"],
        "max_length": {"store_key": 16, "store_id": 10, "store_name": 100, "store_type": 20,
                       "city": 50, "region": 20},
    },
    "fact_sales": {
        "comment": "Sales fact, one row per transaction line",
        "not_null": ["sales_key", "transaction_id"],
        "max_length": {"sales_key": 16, "transaction_id": 15, "customer_key": 16,
                       "product_key": 16, "store_key": 16, "payment_method": 20,
                       "source_system": 20, "status": 20},
    },
}

VIOLATION_SCHEMA = "table_name string, column_name string, rule string, violations bigint"


def violations(table_name: str, df: DataFrame) -> DataFrame:
    """Rows breaking each declared rule of one table; rules without breaks are left out."""
    contract = GOLD_CONTRACTS[table_name]
    checks = [(c, "not_null", F.col(c).isNull()) for c in contract["not_null"]]
    checks += [(c, "max_length", F.length(F.col(c)) > n) for c, n in contract["max_length"].items()]
    stats = df.agg(*[F.count_if(cond).alias(f"{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(rule).alias("rule"), F.col(f"`{i}`").cast("bigint").alias("violations"))
            for i, (c, rule, _) in enumerate(checks)]
    return (stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .filter(F.col("violations") > 0))


def declared_ddl(table_name: str, df: DataFrame, location: str, qualified_name: str,
                 partition_by: list[str] | None = None) -> str:
    """CREATE TABLE statement with the declared types, NOT NULL and comments.

    ``df`` is the table as stored, partition columns last.
    """
    contract = GOLD_CONTRACTS[table_name]
    cols = []
    for field in df.schema.fields:
        n = contract["max_length"].get(field.name)
        sql_type = f"VARCHAR({n})" if n else field.dataType.simpleString()
        not_null = " NOT NULL" if field.name in contract["not_null"] else ""
        cols.append(f"`{field.name}` {sql_type}{not_null}")
    comment = contract["comment"].replace("'", "")
    partitioned = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    return (f"CREATE TABLE IF NOT EXISTS {qualified_name} ({', '.join(cols)}) USING parquet"
            f"{partitioned} COMMENT '{comment}' LOCATION '{location}'")


def declare_table(spark: SparkSession, table_name: str, df: DataFrame, location: str,
                  qualified_name: str | None = None, partition_by: list[str] | None = None) -> None:
    """Register a stored gold table in the session catalog under its contract.

    An earlier registration of the name is replaced; dropping an external
    table's registration leaves its files untouched.  A managed table of the
    name, whose data would go with it, is refused.
    """
    name = qualified_name or table_name
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table with data of its own; register under another name")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(declared_ddl(table_name, df, location, name, partition_by))
    if partition_by:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
