"""The daily incremental load.

Each run has a cut-off (a midnight, later than the previous run's) and runs
as of it.  It appends the transaction rows received since the previous
cut-off to bronze, upserts them into the silver state by transaction id,
applies the customer update batches received by the cut-off, rebuilds the
product and store dimensions from what was received by then, and refreshes
the sales fact.

State and fact lie in cells by sales month.  A run writes the months of its new
rows and of the versions they replace; of the fact also those with lines
whose dimension keys have changed: customers with a new version, and products
and stores received for the first time.  There only these lines look up their
keys again, and the others are carried over.  Completed cut-offs are recorded, so
re-running one changes nothing, and every step writes to a folder named by its
cut-off, so a run cut off part-way is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import parse
from tallyhouse.jobs import history
from tallyhouse.jobs.silver_state import SilverState, sales_month
from tallyhouse.operators.dedupe import with_possible
from tallyhouse.plans import gold, silver
from tallyhouse.session import scratch_dir, use_utc
from tallyhouse.sources.bronze import with_lineage, write_counted
from tallyhouse.sources.cells import CellTable
from tallyhouse.sources.feeds import FEED_COLUMNS, LINEAGE_COLUMNS, read_feed
from tallyhouse.sources.tables import completed_children, overwrite_table, read_table, stage

FIRST_CUTOFF = dt.date(2022, 1, 2)
# A run that receives more lines than this stores them without gathering each month's rows first.
GATHERED_LINES = 100_000
# The stored fact keeps the ids that its keys were looked up by.
NATURAL_IDS = ["customer_id", "product_id", "store_id"]
STORED_FACT = ", ".join([gold.FACT_SALES_SCHEMA, *[f"{name} string" for name in NATURAL_IDS]])


def _stamp(cutoff: dt.date) -> str:
    return f"{cutoff.isoformat()} 00:00:00"


def rekeyed_customers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of customers whose open version is another one than before."""
    keys = lambda dim: gold.current_versions(dim).select("customer_id", "customer_key")
    return keys(after).exceptAll(keys(before)).select("customer_id")


class IncrementalLoad:
    """State of the incremental load kept under ``out_dir``."""

    def __init__(self, spark: SparkSession, feed_dir: str, out_dir: str):
        use_utc(spark)
        self.spark, self.feed_dir, self.out_dir = spark, feed_dir, out_dir
        self.bronze_root = f"{out_dir}/bronze/transactions"
        self.state = SilverState(spark, f"{out_dir}/silver_state")
        self.dim_root = f"{out_dir}/dim_customer"
        self.fact_table = CellTable(spark, f"{out_dir}/fact_sales", sales_month())
        self.cutoff_root = f"{out_dir}/_cutoffs"

    def last_cutoff(self) -> dt.date | None:
        done = completed_children(self.spark, self.cutoff_root, "c=")
        return dt.date.fromisoformat(done[-1][2:]) if done else None

    def _received_by(self, name: str, cutoff: dt.date, after: dt.date | None = None) -> DataFrame:
        rows = read_feed(self.spark, self.feed_dir, name).filter(
            F.col("received_at") <= F.lit(_stamp(cutoff)).cast("timestamp"))
        if after is not None:
            rows = rows.filter(F.col("received_at") > F.lit(_stamp(after)).cast("timestamp"))
        return rows

    def _first_received(self, name: str, key: str, cutoff: dt.date, after: dt.date) -> DataFrame:
        """Keys of a feed that came for the first time since the cut-off ``after``."""
        first = self._received_by(name, cutoff).groupBy(key).agg(F.min("received_at").alias("first"))
        return first.filter(F.col("first") > F.lit(_stamp(after)).cast("timestamp")).select(key)

    def _latest(self, root: str, prefix: str) -> str | None:
        found = completed_children(self.spark, root, prefix)
        return f"{root}/{found[-1]}" if found else None

    def _apply_customer_batches(self, cutoff: dt.date) -> str:
        """Apply the batches due and not yet applied; returns where the dimension now lies."""
        if self._latest(self.dim_root, "d=") is None:
            overwrite_table(history.initial_dimension(self.spark, self.feed_dir),
                            f"{self.dim_root}/d=0000-00-00")
        applied = {p[2:] for p in completed_children(self.spark, self.dim_root, "d=")}
        updates = read_feed(self.spark, self.feed_dir, "customer_update_feed")
        due = (updates.groupBy("update_date").agg(F.max("received_at").alias("last"))
               .filter(F.col("last") <= F.lit(_stamp(cutoff)).cast("timestamp"))
               .orderBy("update_date").collect())
        for row in due:
            day = row["update_date"]
            if day in applied:
                continue
            raw = updates.filter(F.col("update_date") == F.lit(day)).select(
                *FEED_COLUMNS["customer_feed"], *LINEAGE_COLUMNS)
            run_ts = history.batch_run_ts(day)
            current = read_table(self.spark, self._latest(self.dim_root, "d="))
            overwrite_table(history.apply_batch(current, silver.clean_customers(raw, run_ts), run_ts),
                            f"{self.dim_root}/d={day}")
        return self._latest(self.dim_root, "d=")

    def _rekeyed(self, fact: DataFrame, stale: dict[str, DataFrame], dimensions: tuple[DataFrame, ...]) -> DataFrame:
        """Stored fact rows, of which those with a ``stale`` id look up their keys again."""
        for name in NATURAL_IDS:
            fact = with_possible(fact, name, stale[name], f"_stale_{name}")
        flags = [f"_stale_{name}" for name in NATURAL_IDS]
        again = " OR ".join(flags)
        lines = fact.filter(again).drop("customer_key", "product_key", "store_key", "date_key", *flags)
        return fact.filter(f"NOT ({again})").drop(*flags).unionByName(gold.keyed_transactions(lines, *dimensions))

    def run(self, cutoff: dt.date) -> DataFrame:
        """Run one cut-off (skipped when already done); returns the sales fact."""
        last = self.last_cutoff()
        if last is not None and cutoff <= last:
            return self.fact()
        run_ts = _stamp(cutoff)
        tag = cutoff.isoformat()
        # Bronze: rows received since the previous cut-off, in their own folder.
        new_rows = self._received_by("transaction_feed", cutoff, last)
        gather = write_counted(with_lineage(new_rows, run_ts), f"{self.bronze_root}/c={tag}") <= GATHERED_LINES
        landed = read_table(self.spark, f"{self.bronze_root}/c={tag}").drop(
            "_bronze_ingested_at", "_source_file", "_batch_run_ts", "_is_deleted")
        # Silver: merge the valid new rows into the months they touch.
        valid = silver.valid_typed_transactions(landed)
        dim_path = self._apply_customer_batches(cutoff)
        customers = read_table(self.spark, dim_path)
        stale = {"transaction_id": valid.select("transaction_id")}
        if last:
            used = read_table(self.spark, f"{self.cutoff_root}/c={last.isoformat()}").first()["dimension"]
            stale["customer_id"] = stage(rekeyed_customers(read_table(self.spark, used), customers), "rekeyed-customers")
            stale["product_id"] = self._first_received("product_feed", "product_id", cutoff, last)
            stale["store_id"] = self._first_received("store_feed", "store_id", cutoff, last)
        months = self.state.months_with(stale, tag)
        written = self.state.upsert(valid, tag, months["transaction_id"], gather)
        # Gold: all lines of those months, and in other months the lines whose keys have changed.
        rekeyed = set().union(*months.values()) - written
        txn = silver.enrich_transactions(self.state.rows(sorted(written)), run_ts)
        products = gold.dim_product(silver.silver_products(
            self._received_by("product_feed", cutoff), run_ts), run_ts)
        stores = gold.dim_store(silver.silver_stores(
            self._received_by("store_feed", cutoff), run_ts), run_ts)
        dimensions = customers, products, stores, gold.dim_date(self.spark)
        fact = gold.fact_sales(txn, *dimensions, run_ts, carry=NATURAL_IDS)
        if rekeyed:
            fact = fact.unionByName(self._rekeyed(self.fact_table.read(STORED_FACT, sorted(rekeyed), tag), stale, dimensions))
        self.fact_table.replace(fact, written | rekeyed, tag, gather)
        overwrite_table(self.spark.createDataFrame([(tag, dim_path)], "cutoff string, dimension string"),
                        f"{self.cutoff_root}/c={tag}")
        return self.fact()

    def fact(self) -> DataFrame:
        if self.fact_table.last_tag() is None:
            raise FileNotFoundError("no cut-off has run yet")
        # Months that later runs left alone are as good as rebuilt by the last one.
        refreshed = parse.utc_timestamp(f"{self.fact_table.last_tag()} 00:00:00")
        return self.fact_table.read(STORED_FACT).select(*gold.FACT_SALES_COLUMNS).withColumn("dw_created_at", refreshed)

    def dimension(self) -> DataFrame:
        return read_table(self.spark, self._latest(self.dim_root, "d="))


def default_cutoffs(spark: SparkSession, feed_dir: str) -> list[dt.date]:
    """The first cut-off, each new year's day, and the midnight after the last arrival."""
    last = read_feed(spark, feed_dir, "transaction_feed").agg(
        F.max(F.to_date("received_at"))).first()[0]
    final = (last or FIRST_CUTOFF) + dt.timedelta(days=1)
    cutoffs = [FIRST_CUTOFF]
    year = FIRST_CUTOFF.year + 1
    while dt.date(year, 1, 1) < final:
        cutoffs.append(dt.date(year, 1, 1))
        year += 1
    if final > cutoffs[-1]:
        cutoffs.append(final)
    return cutoffs


def incremental_load(spark: SparkSession, feed_dir: str, out_dir: str | None = None,
                     cutoffs: list[dt.date] | None = None) -> DataFrame:
    """Run the given cut-offs in order (default: yearly up to the last arrival)."""
    load = IncrementalLoad(spark, feed_dir, out_dir or scratch_dir(spark, "incremental"))
    for cutoff in cutoffs or default_cutoffs(spark, feed_dir):
        load.run(cutoff)
    return load.fact()
