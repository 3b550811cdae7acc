"""Customer history jobs: applying update batches and replaying all of them.

Each applied batch produces the whole next dimension, written once to a new
folder and never in place; the next step reads it back, which also cuts the
plan's lineage between batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import parse
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.jobs.warehouse import FeedWarehouse
from tallyhouse.operators import scd2
from tallyhouse.operators.dedupe import keep_first_per_key, latest_then_raw_order, require_keys
from tallyhouse.plans import gold, reports, silver
from tallyhouse.session import scratch_dir, use_utc
from tallyhouse.sources.bronze import with_lineage
from tallyhouse.sources.feeds import FEED_COLUMNS, LINEAGE_COLUMNS, read_feed
from tallyhouse.sources.tables import overwrite_table, read_table

# Run time of the initial customer load: the extract is dated 2022-01-01.
INITIAL_RUN_TS = "2022-01-01 00:00:00"
TRACKED = gold.TRACKED_CUSTOMER_COLUMNS


def batch_dates(spark: SparkSession, feed_dir: str) -> list[str]:
    """Distinct update dates of the update feed, ascending (one small row each)."""
    updates = read_feed(spark, feed_dir, "customer_update_feed")
    return [r[0] for r in updates.select("update_date").distinct().orderBy("update_date").collect()]


def cleaned_batch(spark: SparkSession, feed_dir: str, update_date: str) -> DataFrame:
    """One update batch, cleaned to one row per customer like the customer extract."""
    updates = read_feed(spark, feed_dir, "customer_update_feed").filter(
        F.col("update_date") == F.lit(update_date))
    raw = updates.select(*FEED_COLUMNS["customer_feed"], *LINEAGE_COLUMNS)
    return silver.clean_customers(raw, batch_run_ts(update_date))


def batch_run_ts(update_date: str) -> str:
    return f"{update_date} 00:00:00"


def initial_dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    return FeedWarehouse(spark, feed_dir, INITIAL_RUN_TS).dim_customer


def apply_batch(dim: DataFrame, batch: DataFrame, run_ts: str, check_order: bool = True) -> DataFrame:
    """Merge one cleaned batch into a dimension, refusing a batch not after its newest version."""
    if check_order:
        newest = scd2.newest_start(dim)
        if newest is not None and str(newest) >= run_ts[:10]:
            raise ValueError(f"batch of {run_ts} is not later than the dimension's newest "
                             f"version ({newest})")
    return scd2.scd2_apply(dim, batch, run_ts, "customer_id", TRACKED)


@dataclass
class Replay:
    dimension: DataFrame
    summary: DataFrame
    steps: list[str]


def replay_history(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> Replay:
    """Initial load, then every update batch in date order, writing each step.

    Returns the final dimension (read back from storage) and, per batch, how
    many batch customers changed, were new or stayed the same.
    """
    use_utc(spark)
    out_dir = out_dir or scratch_dir(spark, "customer-history")
    path = f"{out_dir}/dim_customer_0000"
    overwrite_table(initial_dimension(spark, feed_dir), path)
    steps, summaries = [path], []
    for i, day in enumerate(batch_dates(spark, feed_dir), start=1):
        dim = read_table(spark, path)
        batch = cleaned_batch(spark, feed_dir, day)
        run_ts = batch_run_ts(day)
        next_path = f"{out_dir}/dim_customer_{i:04d}"
        overwrite_table(apply_batch(dim, batch, run_ts), next_path)
        summaries.append(
            scd2.classify_batch(batch, dim, "customer_id", TRACKED)
            .groupBy().agg(
                F.count(F.lit(1)).alias("batch_customers"),
                F.count_if(F.col("change") == "changed").alias("changed"),
                F.count_if(F.col("change") == "new").alias("new_customers"),
                F.count_if(F.col("change") == "unchanged").alias("unchanged"))
            .select(F.to_date(F.lit(day)).alias("update_date"), "batch_customers", "changed",
                    "new_customers", "unchanged"))
        path = next_path
        steps.append(path)
    summary = summaries[0] if summaries else None
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    if summary is None:
        summary = spark.createDataFrame(
            [], "update_date date, batch_customers bigint, changed bigint, "
                "new_customers bigint, unchanged bigint")
    return Replay(read_table(spark, path), summary.orderBy("update_date"), steps)


def customer_history_replay(spark: SparkSession, feed_dir: str) -> DataFrame:
    return replay_history(spark, feed_dir).dimension


def customer_change_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return replay_history(spark, feed_dir).summary


def replayed_dimension(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The dimension the full replay ends with, computed in one pass.

    Queries that only read the replayed dimension use this rather than
    applying the batches one after another; both give the same rows.
    """
    return customer_history_rebuild(spark, feed_dir)


def current_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return gold.current_versions(replayed_dimension(spark, feed_dir))


def customer_history(spark: SparkSession, feed_dir: str, customer_id: str = "C000000010") -> DataFrame:
    return reports.customer_history(replayed_dimension(spark, feed_dir), customer_id)


def scd2_integrity_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Invariant checks of the replayed dimension, as written batch by batch."""
    return scd2.integrity_checks(customer_history_replay(spark, feed_dir))


def segment_transitions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.segment_transitions(replayed_dimension(spark, feed_dir))


def email_domain_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.email_domain_customers(current_customers(spark, feed_dir))


def detect_customer_changes(spark: SparkSession, feed_dir: str,
                            update_date: str | None = None) -> DataFrame:
    """Customers of one batch (default: the first) whose tracked attributes changed."""
    day = update_date or batch_dates(spark, feed_dir)[0]
    batch = cleaned_batch(spark, feed_dir, day)
    return scd2.detect_changes(batch, initial_dimension(spark, feed_dir), "customer_id", TRACKED)


@dataclass
class AppliedBatch:
    dimension: DataFrame
    changed: int
    unchanged: int
    new_customers: int


def apply_update_batch(spark: SparkSession, feed_dir: str, dim_path: str, out_dir: str,
                       update_date: str) -> AppliedBatch:
    """Land one update batch in bronze and silver and write the next dimension.

    The batch's feed rows are landed in ``out_dir/bronze`` with lineage and
    cleaned into ``out_dir/silver``; the dimension stored at ``dim_path`` is
    merged with it and the whole next dimension is written once to
    ``out_dir/dim_customer``, never over ``dim_path``.  A batch not later
    than the dimension's newest version is refused.
    """
    use_utc(spark)
    run_ts = batch_run_ts(update_date)
    updates = read_feed(spark, feed_dir, "customer_update_feed").filter(
        F.col("update_date") == F.lit(update_date))
    overwrite_table(with_lineage(updates, run_ts), f"{out_dir}/bronze")
    landed = read_table(spark, f"{out_dir}/bronze").select(*FEED_COLUMNS["customer_feed"],
                                                           *LINEAGE_COLUMNS)
    overwrite_table(silver.clean_customers(landed, run_ts), f"{out_dir}/silver")
    batch = read_table(spark, f"{out_dir}/silver")
    dim = read_table(spark, dim_path)
    counts = (scd2.classify_batch(batch, dim, "customer_id", TRACKED)
              .groupBy("change").count().collect())
    by_change = {r["change"]: r["count"] for r in counts}
    overwrite_table(apply_batch(dim, batch, run_ts), f"{out_dir}/dim_customer")
    return AppliedBatch(read_table(spark, f"{out_dir}/dim_customer"), by_change.get("changed", 0),
                        by_change.get("unchanged", 0), by_change.get("new", 0))


def scd2_apply_customer_updates(spark: SparkSession, feed_dir: str,
                                update_date: str | None = None) -> DataFrame:
    """The initial dimension after one update batch (default: the first)."""
    day = update_date or batch_dates(spark, feed_dir)[0]
    work = scratch_dir(spark, "customer-batch")
    overwrite_table(initial_dimension(spark, feed_dir), f"{work}/dim_initial")
    return apply_update_batch(spark, feed_dir, f"{work}/dim_initial", f"{work}/next", day).dimension


def fact_sales_as_of(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales fact keyed to the customer version valid on each sale date."""
    dim = replayed_dimension(spark, feed_dir)
    w = FeedWarehouse(spark, feed_dir)
    return gold.fact_sales(w.silver_transactions, dim, w.dim_product, w.dim_store, w.dim_date,
                           w.run_ts, w.calendar_start, w.calendar_end, as_of=True)


def segment_revenue_at_sale(spark: SparkSession, feed_dir: str) -> DataFrame:
    dim = replayed_dimension(spark, feed_dir)
    w = FeedWarehouse(spark, feed_dir)
    fact = gold.fact_sales(w.silver_transactions, dim, w.dim_product, w.dim_store, w.dim_date,
                           w.run_ts, w.calendar_start, w.calendar_end, as_of=True)
    return reports.segment_revenue_at_sale(fact, dim)


def all_batches_cleaned(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every update batch cleaned at once: one row per (update date, customer)."""
    updates = read_feed(spark, feed_dir, "customer_update_feed")
    latest = keep_first_per_key(require_keys(updates, ["customer_id"]), ["update_date", "customer_id"],
                                latest_then_raw_order(["first_name", "last_name", "email", "city",
                                                       "segment", "signup_date", "is_active"]))
    as_of = F.to_date(F.col("update_date"), "yyyy-MM-dd")
    cleaned = silver.clean_customers(latest.select(*FEED_COLUMNS["customer_feed"], *LINEAGE_COLUMNS,
                                                   as_of.alias("as_of")),
                                     INITIAL_RUN_TS, extra=["as_of"], deduplicated=True)
    return cleaned.withColumn("customer_tenure_days",
                              F.datediff(F.col("as_of"), F.col("signup_date")))


def customer_history_rebuild(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The replayed customer history computed in one pass instead of batch by batch.

    Gives the same dimension as ``customer_history_replay``: the initial
    extract and all cleaned batches are unioned and each customer's
    appearances compared in date order, with one shuffle by customer id.
    """
    use_utc(spark)
    initial = FeedWarehouse(spark, feed_dir, INITIAL_RUN_TS).silver_customers \
        .withColumn("as_of", parse.date_of(INITIAL_RUN_TS))
    cols = ["as_of", *gold.CUSTOMER_ATTRIBUTES]
    appearances = initial.select(*cols).unionByName(all_batches_cleaned(spark, feed_dir).select(*cols))
    versions = scd2.rebuild_history(appearances, "customer_id", TRACKED)
    stamp = F.to_timestamp(F.col("as_of"))
    run_text = F.concat(F.date_format("as_of", "yyyy-MM-dd"), F.lit(" 00:00:00"))
    return versions.select(
        surrogate_key(F.col("customer_id"), run_text).alias("customer_key"),
        *gold.CUSTOMER_ATTRIBUTES, "effective_start_date", "effective_end_date", "is_current",
        stamp.alias("dw_created_at"), F.to_timestamp(F.col("_updated")).alias("dw_updated_at"))
