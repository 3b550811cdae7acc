"""Named data-quality queries over the feeds in ``feed_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import pipeline
from tallyhouse.jobs.warehouse import DEFAULT_RUN_TS, FeedWarehouse
from tallyhouse.plans import contracts, gold, quality, silver
from tallyhouse.session import scratch_dir, use_utc
from tallyhouse.sources.feeds import FEED_COLUMNS, read_feed
from tallyhouse.sources.tables import read_table

# Key of each feed for the duplicate report: its first column, or the
# customer and batch date for update batches.
FEED_KEYS = {
    "customer_feed": ["customer_id"],
    "customer_update_feed": ["customer_id", "update_date"],
    "product_feed": ["product_id"],
    "store_feed": ["store_id"],
    "transaction_feed": ["transaction_id"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_profile(spark: SparkSession, feed_dir: str, feed: str = "transaction_feed") -> DataFrame:
    """NULL counts of the business columns of a feed's bronze table."""
    return quality.null_profile(pipeline.ingest_bronze(spark, feed_dir, feed))


def duplicate_key_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _union([quality.duplicate_keys(read_feed(spark, feed_dir, name), name, keys)
                   for name, keys in FEED_KEYS.items()])


def invalid_value_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    failing = _union([quality.invalid_values(read_feed(spark, feed_dir, name), name)
                      for name in quality.TYPED_FEED_COLUMNS])
    return quality.invalid_value_profile(failing)


def file_quality_scores(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every delivered file's share of complete and valid rows."""
    use_utc(spark)
    return _union([quality.file_quality_scores(read_feed(spark, feed_dir, name), name)
                   for name in (*quality.TYPED_FEED_COLUMNS, *quality.TYPED_CHANGE_COLUMNS)])


def infer_feed_schema(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _union([quality.infer_schema(read_feed(spark, feed_dir, name), name)
                   for name in FEED_COLUMNS])


def orphan_key_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    w = FeedWarehouse(spark, feed_dir)
    keyed = gold.keyed_transactions(w.silver_transactions, w.dim_customer, w.dim_product,
                                    w.dim_store, w.dim_date, w.calendar_start, w.calendar_end)
    return quality.orphan_keys(keyed)


def amount_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.amount_reconciliation(FeedWarehouse(spark, feed_dir).silver_transactions)


def late_arrival_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    use_utc(spark)
    typed = silver.typed_transactions(read_feed(spark, feed_dir, "transaction_feed"))
    return quality.late_arrival_profile(typed)


def _loaded(spark: SparkSession, feed_dir: str, run_ts: str) -> tuple[str, DataFrame]:
    out_dir = scratch_dir(spark, "full-load")
    manifest = pipeline.full_load(spark, feed_dir, out_dir, run_ts)
    return out_dir, manifest


def ingest_summary(spark: SparkSession, feed_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Rows per bronze table of one load, their total, and the run time."""
    out_dir, _ = _loaded(spark, feed_dir, run_ts)
    counts = _union([read_table(spark, pipeline.table_path(out_dir, "bronze", name))
                     .groupBy().agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows")
                     for name in pipeline.SILVER_TABLES])
    total = counts.groupBy().agg(F.sum("rows").cast("bigint").alias("rows")) \
        .select(F.lit("total").alias("table_name"), "rows")
    return counts.unionByName(total).withColumn("batch_run_ts", F.lit(run_ts))


def layer_summary(spark: SparkSession, feed_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Rows (and, for silver, columns) of each silver and gold table of one load."""
    out_dir, _ = _loaded(spark, feed_dir, run_ts)
    parts = []
    for layer, names in [("silver", pipeline.SILVER_TABLES), ("gold", pipeline.GOLD_TABLES)]:
        for name in names:
            t = read_table(spark, pipeline.table_path(out_dir, layer, name))
            cols = F.lit(len(t.columns)) if layer == "silver" else F.lit(None)
            parts.append(t.groupBy().agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                                 "rows", cols.cast("int").alias("columns")))
    return _union(parts)


def declare_gold_tables(spark: SparkSession, feed_dir: str, run_ts: str = DEFAULT_RUN_TS,
                        database: str | None = None) -> DataFrame:
    """Check the five gold tables of a full load; register only the tables that pass."""
    out_dir, _ = _loaded(spark, feed_dir, run_ts)
    found = []
    tables = {}
    for name in pipeline.GOLD_TABLES:
        path = pipeline.table_path(out_dir, "gold", name)
        tables[name] = (read_table(spark, path), path)
        found.append(contracts.violations(name, pipeline.read_stored(spark, out_dir, "gold", name)))
    report = _union(found)
    failing = {r["table_name"] for r in report.select("table_name").distinct().collect()}
    for name, (df, path) in tables.items():
        if name not in failing:
            qualified = f"{database}.{name}" if database else name
            contracts.declare_table(spark, name, df, path, qualified,
                                    pipeline.PARTITION_COLUMNS.get(name))
    return report
