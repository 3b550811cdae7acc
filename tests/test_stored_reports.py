"""Reports and joins over the stored tables of a load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import bucketed, dashboard, loads, pipeline, quality, reports
from tests.compare import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def load_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("load"))
    pipeline.full_load(spark, small_dir, folder)
    return folder


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_every_report_is_the_same_from_stored_tables_and_reads_only_gold(spark, small_dir, load_dir):
    for name, (report, *_) in dashboard.REPORTS.items():
        stored = report(spark, load_dir)
        assert all("/gold/" in path for path in stored.inputFiles()), name
        assert_same_rows(rows_of_spark(stored)[1], rows_of_spark(report(spark, small_dir))[1])


def test_quarterly_revenue_joins_nothing_and_one_year_reads_one_folder(spark, load_dir):
    assert "Join" not in plan_of(reports.quarterly_revenue(spark, load_dir))
    year = reports.quarterly_revenue(spark, load_dir).filter(F.col("txn_year") == 2023)
    assert "PartitionFilters: [isnotnull(txn_year" in plan_of(year)


def test_a_refresh_replaces_the_one_before(spark, load_dir, tmp_path):
    once = rows_of_spark(dashboard.refresh(spark, load_dir, str(tmp_path)))[1]
    assert once == rows_of_spark(dashboard.refresh(spark, load_dir, str(tmp_path)))[1]
    overview = dashboard.overview(spark, str(tmp_path))
    total = lambda name: overview.filter(F.col("report") == name).agg(F.sum("revenue")).first()[0]
    assert total("quarterly_revenue") == total("sales_kpis") > 0


def test_bucketed_tables_join_without_a_shuffle(spark, load_dir, tmp_path):
    found = []
    for buckets in (4, 7, 7):
        bucketed.store_by_customer(spark, load_dir, f"{tmp_path}/{buckets}", buckets)
        joined = bucketed.sales_with_customers(spark)
        assert "SortMergeJoin" in plan_of(joined) and "Exchange" not in plan_of(joined)
        found.append(sorted(map(repr, rows_of_spark(joined)[1])))
    assert found[0] == found[1] == found[2]
    stored = spark.table(f"{bucketed.DATABASE}.fact_sales")
    assert_same_rows(rows_of_spark(stored.select("transaction_id", "customer_key"))[1],
                     rows_of_spark(joined.select("transaction_id", "customer_key"))[1])
    dim = pipeline.read_stored(spark, load_dir, "gold", "dim_customer")
    assert_same_rows(rows_of_spark(spark.table(f"{bucketed.DATABASE}.dim_customer"))[1], rows_of_spark(dim)[1])


def test_bucketed_fact_is_dealt_out_by_customer_only(spark, load_dir, tmp_path, monkeypatch):
    plans, key = [], "spark.sql.autoBroadcastJoinThreshold"
    monkeypatch.setattr(bucketed, "write_bucketed", lambda rows, *_: plans.append(plan_of(rows)))
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        bucketed.store_by_customer(spark, load_dir, str(tmp_path), 5)
    finally:
        spark.conf.set(key, old)
    assert "hashpartitioning(customer_id" in plans[0] and "hashpartitioning(transaction_id" not in plans[0]


def test_any_table_can_be_previewed_and_profiled(spark, small_dir, load_dir):
    for table, key in (("dim_store", "store_id"), ("silver_products", "product_id")):
        stored = loads.preview_rows(spark, load_dir, 3, table, key)
        assert all(f"/{table.removeprefix('silver_')}/" in path for path in stored.inputFiles())
        assert [r[key] for r in stored.collect()] == [r[key] for r in loads.preview_rows(spark, small_dir, 3, table, key).collect()]
    customers = spark.read.parquet(f"{small_dir}/customer_feed.parquet")
    nulls = quality.null_profile(spark, small_dir, "customer_feed").first().asDict()
    assert nulls == {c: customers.filter(F.col(c).isNull()).count() for c in customers.columns}
