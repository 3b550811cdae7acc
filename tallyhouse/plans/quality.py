"""Data-quality profiles of raw feeds and warehouse tables.

Each profile is one scan per input and a partial-then-final aggregation, so
hot keys or files are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyhouse.functions import parse
from tallyhouse.operators.dedupe import split_repeated
from tallyhouse.plans.reports import rounded_pct
from tallyhouse.sources.feeds import FEED_COLUMNS, LINEAGE_COLUMNS

MONEY_SUM = DecimalType(22, 2)

# Typed columns of the load feeds and the rule each raw value must pass.
TYPED_FEED_COLUMNS = {
    "customer_feed": [("signup_date", "date"), ("is_active", "flag")],
    "product_feed": [("unit_price", "number"), ("cost_price", "number"), ("in_stock", "flag")],
    "store_feed": [("open_date", "date")],
    "transaction_feed": [("transaction_date", "date"), ("transaction_time", "time"),
                         ("quantity", "number"), ("unit_price", "number"),
                         ("discount_pct", "number"), ("total_amount", "number")],
}
# Typed columns of the feeds that only change customers.
TYPED_CHANGE_COLUMNS = {
    "customer_update_feed": [("signup_date", "date"), ("is_active", "flag"), ("update_date", "date")],
    "customer_deletion_feed": [("deleted_on", "date")],
}

INT_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def null_profile(df: DataFrame) -> DataFrame:
    """One row with the NULL count of every column not starting with ``_``."""
    cols = [c for c in df.columns if not c.startswith("_")]
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def duplicate_keys(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Rows, NULL keys, distinct and repeated keys, and exact repeats of one table."""
    key_null = None
    for k in keys:
        c = F.col(k).isNull()
        key_null = c if key_null is None else key_null | c
    per_key = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_null", key_null))
    key_stats = per_key.agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count_if(~F.col("_null")).alias("distinct_keys"),
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("repeated_keys"))
    # Only rows that may have an equal are compared as a whole.
    single, repeated = split_repeated(df, df.columns)
    counts = single.agg(F.count(F.lit(1)).alias("_distinct"), F.count(F.lit(1)).alias("_n")).unionByName(
        repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count(F.lit(1)).alias("_distinct"), F.coalesce(F.sum("_n"), F.lit(0)).alias("_n")))
    distinct_rows = counts.agg(F.sum("_distinct").alias("distinct_rows"), F.sum("_n").alias("_rows"))
    one = F.lit(1).alias("_one")
    return (key_stats.select("*", one).join(distinct_rows.select("*", one), "_one")
            .select(F.lit(table_name).alias("table_name"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    F.col("null_keys").cast("bigint").alias("null_keys"),
                    F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
                    F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
                    (F.coalesce(F.col("_rows"), F.lit(0)) - F.col("distinct_rows"))
                    .cast("bigint").alias("exact_repeats")))


def value_is_valid(value: Column, rule: str) -> Column:
    """True when a non-NULL raw value passes its typing rule."""
    if rule == "date":
        return parse.parse_date(value).isNotNull()
    if rule == "flag":
        return parse.parse_flag(value).isNotNull()
    if rule == "number":
        return parse.is_number(value)
    if rule == "time":
        return parse.combine_date_time(F.lit("2000-01-01").cast("date"), value).isNotNull()
    raise ValueError(rule)


def invalid_values(feed: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, source_file, value) for each failing raw value."""
    checks = [F.when(F.col(c).isNotNull() & ~value_is_valid(F.col(c), rule),
                     F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
              for c, rule in TYPED_FEED_COLUMNS[table_name]]
    return (feed.select("source_file", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull()))
                        .alias("bad"))
            .select(F.lit(table_name).alias("table_name"), "bad.column_name", "source_file",
                    "bad.value"))


def invalid_value_profile(failing: DataFrame, examples: int = 3) -> DataFrame:
    """Failing values per (table, column, file) with the smallest distinct examples.

    Examples come from a per-group limit over distinct values, so no group's
    values are ever gathered whole.
    """
    group = ["table_name", "column_name", "source_file"]
    distinct = failing.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("_n"))
    counts = distinct.groupBy(*group).agg(F.sum("_n").cast("bigint").alias("invalid"))
    w = Window.partitionBy(*group).orderBy(F.col("value").asc())
    smallest = (distinct.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= examples)
                .groupBy(*group)
                .agg(F.array_sort(F.collect_list("value")).alias("examples")))
    return counts.join(smallest, group)


def _type_failures(c: Column) -> dict[str, Column]:
    present = c.isNotNull()
    return {
        "boolean": present & ~F.lower(c).isin("true", "false"),
        "int": present & ~(c.rlike(INT_TEXT) & c.try_cast("int").isNotNull()),
        "bigint": present & ~(c.rlike(INT_TEXT) & c.try_cast("bigint").isNotNull()),
        "double": present & ~c.rlike(DECIMAL_TEXT),
        "date": present & parse.parse_date(c).isNull(),
    }


INFERRED_TYPES = ["boolean", "int", "bigint", "double", "date"]


def infer_schema(feed: DataFrame, table_name: str) -> DataFrame:
    """Narrowest type fitting every non-NULL value of each text column, in feed order."""
    columns = FEED_COLUMNS[table_name] + ["source_file"]
    aggs = []
    for c in columns:
        aggs.append(F.count(F.col(c)).alias(f"{c}__nn"))
        for t, fail in _type_failures(F.col(c)).items():
            aggs.append(F.count_if(fail).alias(f"{c}__{t}"))
    stats = feed.agg(*aggs)
    rows = []
    for i, c in enumerate(columns, start=1):
        inferred = F.lit("string")
        for t in reversed(INFERRED_TYPES):
            inferred = F.when(F.col(f"`{c}__{t}`") == 0, F.lit(t)).otherwise(inferred)
        inferred = F.when(F.col(f"`{c}__nn`") == 0, F.lit("string")).otherwise(inferred)
        rows.append(F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                             F.lit(i).alias("ordinal"), inferred.alias("inferred_type"),
                             F.col(f"`{c}__nn`").cast("bigint").alias("non_null")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Dimensions checked for orphan sales lines: (name, natural column, key column).
ORPHAN_CHECKS = [
    ("customer", "customer_id", "customer_key"),
    ("product", "product_id", "product_key"),
    ("store", "store_id", "store_key"),
    ("date", "transaction_date", "date_key"),
]


def orphan_keys(keyed: DataFrame) -> DataFrame:
    """Per dimension: lines without a match, distinct unmatched ids, net revenue at stake."""
    aggs = []
    for name, natural, key in ORPHAN_CHECKS:
        missing = F.col(key).isNull()
        aggs += [
            F.count_if(missing).alias(f"{name}_rows"),
            F.countDistinct(F.when(missing, F.col(natural))).alias(f"{name}_ids"),
            F.coalesce(F.sum(F.when(missing & (F.col("is_returned") == F.lit(False)),
                                    F.col("total_amount"))).cast(MONEY_SUM),
                       F.lit(0).cast(MONEY_SUM)).alias(f"{name}_rev"),
        ]
    stats = keyed.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("dimension"),
                     F.col(f"{name}_rows").cast("bigint").alias("unmatched_rows"),
                     F.col(f"{name}_ids").cast("bigint").alias("unmatched_ids"),
                     F.col(f"{name}_rev").alias("unmatched_revenue"))
            for name, _, _ in ORPHAN_CHECKS]
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def amount_reconciliation(silver_txn: DataFrame) -> DataFrame:
    """Lines whose stated total differs from gross minus discount by more than a cent."""
    expected = F.col("gross_revenue") - F.col("discount_amount")
    diff = (F.col("total_amount") - expected).cast(DecimalType(14, 2))
    return (silver_txn.filter(F.abs(F.col("total_amount") - expected) > F.lit(0.01).cast("decimal(3,2)"))
            .select("transaction_id", "gross_revenue", "discount_amount", "total_amount",
                    diff.alias("difference")))


def late_arrival_profile(typed: DataFrame) -> DataFrame:
    """Per UTC arrival day: lines, late lines (more than a day), worst lag, late sale dates."""
    received = F.to_date(F.col("received_at"))
    lag = F.datediff(received, F.col("transaction_date"))
    rows = (typed.filter(F.col("transaction_date").isNotNull())
            .select(received.alias("received_date"), lag.alias("lag_days"), "transaction_date"))
    late = F.col("lag_days") > 1
    return (rows.groupBy("received_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                 F.max("lag_days").cast("int").alias("max_lag_days"),
                 F.countDistinct(F.when(late, F.col("transaction_date"))).alias("late_dates"))
            .orderBy("received_date"))


def file_quality_scores(feed: DataFrame, table_name: str) -> DataFrame:
    """Per delivered file, how many rows are complete, hold only values that can be typed, or both."""
    rules = (TYPED_FEED_COLUMNS | TYPED_CHANGE_COLUMNS)[table_name]
    complete, valid = F.lit(True), F.lit(True)
    for c in feed.columns:
        if c not in LINEAGE_COLUMNS:
            complete &= F.col(c).isNotNull()
    for c, rule in rules:
        valid &= F.col(c).isNull() | value_is_valid(F.col(c), rule)
    clean, rows = F.count_if(complete & valid), F.count(F.lit(1))
    return feed.groupBy("source_file").agg(
        rows.alias("rows"), F.count_if(complete).alias("complete_rows"), F.count_if(valid).alias("valid_rows"),
        clean.alias("clean_rows"), rounded_pct(clean, rows).alias("quality_pct")).select(F.lit(table_name).alias("table_name"), "*")
