"""A customer holding a third of all sales lines does not end up in one task."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup_key, lookup_key_as_of
from tallyhouse.plans import gold, silver
from tallyhouse.sources.feeds import read_feed
from tests.feeds import feed, transactions


@contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def hot_fact(spark, n=60000):
    # Synthetic ids: one guest customer on every third line, the rest spread out.
    ids = F.when(F.col("id") % 3 == 0, F.lit("C_GUEST")).otherwise(
        F.concat(F.lit("C"), (F.col("id") % 5000).cast("string")))
    return spark.range(n).select(F.col("id").alias("line"), ids.alias("customer_id"),
                                 F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 300).cast("int"))
                                 .alias("sale_date"))


def customers(spark):
    ids = F.when(F.col("id") == 5000, F.lit("C_GUEST")).otherwise(F.concat(F.lit("C"), F.col("id").cast("string")))
    return spark.range(5001).select(ids.alias("customer_id"),
                                    F.concat(F.lit("k"), F.col("id").cast("string")).alias("customer_key"),
                                    F.lit("2022-01-01").cast("date").alias("effective_start_date"),
                                    F.lit("9999-12-31").cast("date").alias("effective_end_date"))


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def executed(df) -> str:
    """The adaptive plan as it ran, after an action on this very DataFrame."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_customer_join_is_split_and_whole(spark):
    with settings(spark, **SKEW_CONF):
        joined = lookup_key(hot_fact(spark), customers(spark), "customer_id", "customer_key")
        plan = executed(joined)
        assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan
        assert joined.count() == 60000
        assert joined.filter(F.col("customer_key").isNull()).count() == 0


def test_hot_customer_as_of_join_is_split_and_whole(spark):
    with settings(spark, **SKEW_CONF):
        joined = lookup_key_as_of(hot_fact(spark), customers(spark), "customer_id", "customer_key", "sale_date")
        plan = executed(joined)
        assert "SortMergeJoin(skew=true)" in plan
        assert joined.filter(F.col("customer_key").isNotNull()).count() == 60000


def test_copies_of_one_line_are_limited_before_the_shuffle(spark):
    # Made-up feed: one line loaded 1000 times over, next to 2000 distinct lines.
    rows = [{"transaction_id": "TXN_COPIED"}] * 1000
    rows += [{"transaction_id": f"TXN{i:012d}"} for i in range(2000)]
    copied = transactions(spark, rows).repartition(4)
    out = silver.silver_transactions(copied, "2022-01-01 00:00:00")
    plan = executed(out)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert out.count() == 2001
    assert out.filter(F.col("transaction_id") == "TXN_COPIED").count() == 1


def test_lines_are_shuffled_as_received_and_typed_afterwards(spark):
    out = silver.silver_transactions(transactions(spark, [{}, {"quantity": "2"}]), "2022-01-01 00:00:00")
    assert "raw_" not in executed(out)
    assert [r.quantity for r in out.collect()] == [1]


def test_feeds_are_read_in_bounded_parts(spark, small_dir):
    key = "spark.sql.files.maxPartitionBytes"
    with settings(spark, **{key: "1m"}):
        read_feed(spark, small_dir, "store_feed")
        assert spark.conf.get(key) == "1m"
        spark.conf.unset(key)
        read_feed(spark, small_dir, "store_feed")
        assert spark.conf.get(key) == "32m"


@pytest.mark.parametrize("table, key, surrogate", [
    ("customer_feed", "customer_id", "customer_key"), ("product_feed", "product_id", "product_key"), ("store_feed", "store_id", "store_key")])
def test_hot_ids_are_split_when_the_dimension_comes_from_its_deduplication(spark, table, key, surrogate):
    # Made-up feed of 5,001 ids, each sent twice.
    clean, build = {"customer_feed": (silver.silver_customers, gold.dim_customer_initial), "product_feed": (silver.silver_products, gold.dim_product),
                    "store_feed": (silver.silver_stores, gold.dim_store)}[table]
    ids = [row.customer_id for row in customers(spark).collect()]
    run = "2022-01-01 00:00:00"
    with settings(spark, **SKEW_CONF):
        dim = build(clean(feed(spark, table, [{key: i} for i in ids * 2]), run), run)
        joined = lookup_key(hot_fact(spark).withColumnRenamed("customer_id", key), dim, key, surrogate)
        assert "SortMergeJoin(skew=true)" in executed(joined)
        assert joined.filter(F.col(surrogate).isNotNull()).count() == 60000
