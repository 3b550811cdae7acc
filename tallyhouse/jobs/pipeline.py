"""The full load: raw feeds to bronze, silver and gold tables on storage.

Layers communicate only through stored tables: silver reads the bronze
tables back and gold reads silver back, so every layer starts from committed
data and a failed layer stops the load before the next begins.  After each
table commit a one-row manifest entry records the run and row count.  Every
load that is not resumed starts a run of its own; a resumed load keeps the
tables of the run that was stopped and redoes the rest, so a stop at any
point loses or doubles nothing, also after earlier loads into the same folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.warehouse import DEFAULT_RUN_TS
from tallyhouse.plans import gold, silver
from tallyhouse.session import scratch_dir, use_utc
from tallyhouse.sources.bronze import copy_feed, with_lineage, write_counted
from tallyhouse.sources.csv import read_exact_csv
from tallyhouse.sources.feeds import LOAD_FEEDS, TABLE_NAMES, read_feed
from tallyhouse.sources.tables import overwrite_table, read_table, table_exists

LAYERS = ["bronze", "silver", "gold"]
GOLD_TABLES = ["dim_date", "dim_product", "dim_store", "dim_customer", "fact_sales"]
SILVER_TABLES = ["customers", "products", "stores", "transactions"]
BRONZE_LINEAGE_COLUMNS = ["_bronze_ingested_at", "_source_file", "_batch_run_ts", "_is_deleted"]
MANIFEST_SCHEMA = "layer string, table_name string, row_count bigint, run_id string"
RUN_SCHEMA = "run_id string, run_ts string"

# Storage layout of gold tables: the fact is split by sales year, so reports
# over a range of years read only those folders.
PARTITION_COLUMNS = {"fact_sales": ["txn_year"]}
TABLE_COLUMNS = {"fact_sales": gold.FACT_SALES_COLUMNS}


def table_path(out_dir: str, layer: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{layer}/{name}"


def read_stored(spark: SparkSession, out_dir: str, layer: str, name: str) -> DataFrame:
    """A table written by a load, with its columns in their declared order.

    Partition columns come back last from storage; they are put back in place.
    """
    df = read_table(spark, table_path(out_dir, layer, name))
    columns = TABLE_COLUMNS.get(name) if layer == "gold" else None
    return df.select(*columns) if columns else df


def _manifest_path(out_dir: str, layer: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/_manifest/{layer}__{name}"


class FullLoad:
    """One full load of the four feeds into ``out_dir`` at ``run_ts``.

    ``read`` gets (session, ``feed_dir``, feed name) and returns the feed's rows as text.
    """

    def __init__(self, spark: SparkSession, feed_dir: str, out_dir: str,
                 run_ts: str = DEFAULT_RUN_TS, resume: bool = False,
                 calendar_start: dt.date = gold.CALENDAR_START,
                 calendar_end: dt.date = gold.CALENDAR_END,
                 read: Callable[[SparkSession, str, str], DataFrame] = read_feed):
        use_utc(spark)
        self.read = read
        self.spark, self.feed_dir, self.out_dir = spark, feed_dir, out_dir
        self.run_ts, self.resume = run_ts, resume
        self.calendar_start, self.calendar_end = calendar_start, calendar_end
        self.run_id = self._open_run()

    def _open_run(self) -> str:
        """The stopped run's id when resuming one of the same run time, else a new one, stored first."""
        path = f"{self.out_dir.rstrip('/')}/_manifest/run"
        if self.resume and table_exists(self.spark, path):
            stopped = read_table(self.spark, path).first()
            if stopped["run_ts"] == self.run_ts:
                return stopped["run_id"]
        run_id = uuid.uuid4().hex
        overwrite_table(self.spark.createDataFrame([(run_id, self.run_ts)], RUN_SCHEMA).coalesce(1), path)
        return run_id

    def _entry(self, path: str) -> DataFrame:
        """A manifest entry; no row when it is another run's."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(path).filter(F.col("run_id") == self.run_id)

    def _done(self, layer: str, name: str) -> bool:
        path = _manifest_path(self.out_dir, layer, name)
        if not (table_exists(self.spark, path) and table_exists(self.spark, table_path(self.out_dir, layer, name))):
            return False
        return self._entry(path).first() is not None

    def _write(self, layer: str, name: str, build: Callable[[], DataFrame]) -> None:
        if self.resume and self._done(layer, name):
            return
        partition_by = PARTITION_COLUMNS.get(name) if layer == "gold" else None
        rows = write_counted(build(), table_path(self.out_dir, layer, name), partition_by=partition_by)
        entry = self.spark.createDataFrame([(layer, name, rows, self.run_id)], MANIFEST_SCHEMA)
        overwrite_table(entry.coalesce(1), _manifest_path(self.out_dir, layer, name))

    def table(self, layer: str, name: str) -> DataFrame:
        return read_stored(self.spark, self.out_dir, layer, name)

    def _write_all(self, layer: str, builds: dict[str, Callable[[], DataFrame]]) -> None:
        """Write independent tables of one layer as concurrent Spark jobs.

        Returns only when every write has committed; the first failure is
        raised, so the next layer never starts on a partial one.
        """
        with ThreadPoolExecutor(max_workers=len(builds)) as pool:
            futures = [pool.submit(self._write, layer, name, build) for name, build in builds.items()]
            for f in futures:
                f.result()

    def run_bronze(self) -> None:
        self._write_all("bronze", {
            TABLE_NAMES[feed]: (lambda feed=feed: with_lineage(
                self.read(self.spark, self.feed_dir, feed), self.run_ts))
            for feed in LOAD_FEEDS})

    def _bronze_feed(self, name: str) -> DataFrame:
        return self.table("bronze", name).drop(*BRONZE_LINEAGE_COLUMNS)

    def run_silver(self) -> None:
        builders = {
            "customers": silver.silver_customers,
            "products": silver.silver_products,
            "stores": silver.silver_stores,
            "transactions": silver.silver_transactions,
        }
        self._write_all("silver", {
            name: (lambda name=name: builders[name](self._bronze_feed(name), self.run_ts))
            for name in SILVER_TABLES})

    def run_gold(self) -> None:
        def s(name: str) -> DataFrame:
            return self.table("silver", name)

        def g(name: str) -> DataFrame:
            return self.table("gold", name)

        self._write_all("gold", {
            "dim_date": lambda: gold.dim_date(self.spark, self.calendar_start, self.calendar_end),
            "dim_product": lambda: gold.dim_product(s("products"), self.run_ts),
            "dim_store": lambda: gold.dim_store(s("stores"), self.run_ts),
            "dim_customer": lambda: gold.dim_customer_initial(s("customers"), self.run_ts),
        })
        # The fact reads the committed dimensions.
        self._write("gold", "fact_sales",
                    lambda: gold.fact_sales(s("transactions"), g("dim_customer"), g("dim_product"),
                                            g("dim_store"), g("dim_date"), self.run_ts,
                                            self.calendar_start, self.calendar_end))

    def run(self, layers: list[str] | None = None) -> DataFrame:
        """Run the given layers (default all) in order; returns the manifest rows."""
        for layer in layers or LAYERS:
            {"bronze": self.run_bronze, "silver": self.run_silver, "gold": self.run_gold}[layer]()
        return self.manifest()

    def manifest(self) -> DataFrame:
        """(layer, table_name, row_count) of every table this run has committed."""
        parts = []
        for layer, names in [("bronze", SILVER_TABLES), ("silver", SILVER_TABLES),
                             ("gold", GOLD_TABLES)]:
            for name in names:
                path = _manifest_path(self.out_dir, layer, name)
                if table_exists(self.spark, path):
                    parts.append(self._entry(path))
        if not parts:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA).drop("run_id")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.drop("run_id")


def full_load(spark: SparkSession, feed_dir: str, out_dir: str | None = None,
              run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Turn the four feeds into thirteen tables; one row per table with its row count."""
    out_dir = out_dir or scratch_dir(spark, "full-load")
    return FullLoad(spark, feed_dir, out_dir, run_ts).run()


def load_csv(spark: SparkSession, csv_dir: str, out_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """A full load of the CSV files ``<csv_dir>/<feed>.csv``; one row per table with its row count."""
    return FullLoad(spark, csv_dir, out_dir, run_ts, read=read_exact_csv).run()


def full_load_restart(spark: SparkSession, feed_dir: str, out_dir: str | None = None,
                      run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Resume a full load: keep the tables that the stopped run committed and redo the rest.

    Without an existing output folder this starts one, loads bronze and
    silver, and then resumes, as after a stop between layers.
    """
    if out_dir is None:
        out_dir = scratch_dir(spark, "full-load")
        FullLoad(spark, feed_dir, out_dir, run_ts).run(["bronze", "silver"])
    return FullLoad(spark, feed_dir, out_dir, run_ts, resume=True).run()


def copy_raw_feeds(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy each feed unchanged to its bronze copy; returns the transaction copy."""
    out_dir = out_dir or scratch_dir(spark, "raw-copy")
    for feed in LOAD_FEEDS:
        copy_feed(read_feed(spark, feed_dir, feed), table_path(out_dir, "bronze", TABLE_NAMES[feed]))
    return read_table(spark, table_path(out_dir, "bronze", "transactions"))


def ingest_bronze(spark: SparkSession, feed_dir: str, feed: str, out_dir: str | None = None,
                  run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Land one of the load's feeds in its bronze table with lineage; returns the stored table."""
    use_utc(spark)
    path = table_path(out_dir or scratch_dir(spark, "bronze"), "bronze", TABLE_NAMES[feed])
    write_counted(with_lineage(read_feed(spark, feed_dir, feed), run_ts), path)
    return read_table(spark, path)


def ingest_bronze_transactions(spark: SparkSession, feed_dir: str, out_dir: str | None = None,
                               run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Land the transaction feed in bronze with lineage; returns the stored table."""
    return ingest_bronze(spark, feed_dir, "transaction_feed", out_dir, run_ts)
