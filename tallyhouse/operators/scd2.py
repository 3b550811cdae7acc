"""Type-2 slowly changing dimension operators.

A version is open while ``is_current`` is true and its end date is
9999-12-31; intervals are half-open, so a closed version ends on the day its
successor starts.  Changes are detected with NULL-safe comparison of the
tracked columns.  Everything is joins and projections over the whole
dimension and batch: no key is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import parse
from tallyhouse.plans.gold import DIM_CUSTOMER_COLUMNS, OPEN_END, customer_versions


def differs(columns: Sequence[str], old_prefix: str = "old_") -> Column:
    """True when any column differs from its ``old_`` twin, NULL compared as a value."""
    cond = None
    for c in columns:
        d = ~F.col(c).eqNullSafe(F.col(f"{old_prefix}{c}"))
        cond = d if cond is None else cond | d
    return cond


def classify_batch(batch: DataFrame, dim: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Batch rows with their open version's tracked values and a ``change`` label.

    ``change`` is ``new`` (no open version), ``changed`` or ``unchanged``.
    """
    open_versions = dim.filter(F.col("is_current")).select(
        key, F.lit(True).alias("_has_open"), *[F.col(c).alias(f"old_{c}") for c in tracked])
    joined = batch.join(open_versions, key, "left")
    change = (F.when(F.col("_has_open").isNull(), F.lit("new"))
              .when(differs(tracked), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return joined.withColumn("change", change).drop("_has_open")


def detect_changes(batch: DataFrame, dim: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Batch customers whose open version differs in a tracked column, old and new values."""
    classified = classify_batch(batch, dim, key, tracked).filter(F.col("change") == "changed")
    cols = [key]
    for c in tracked:
        cols += [F.col(f"old_{c}"), F.col(c).alias(f"new_{c}")]
    return classified.select(*cols)


def scd2_apply(dim: DataFrame, batch: DataFrame, run_ts: str, key: str = "customer_id",
               tracked: Sequence[str] = ("city", "segment", "is_active")) -> DataFrame:
    """The next dimension after one cleaned batch (one row per key).

    Changed keys get their open version closed on the run date and a new
    open version with all the batch row's attributes; keys without a version
    get a first version; unchanged keys and keys absent from the batch keep
    their rows.  Applying the same batch again changes nothing.
    """
    classified = classify_batch(batch, dim, key, tracked)
    opening = classified.filter(F.col("change") != "unchanged")
    closing = (classified.filter(F.col("change") == "changed")
               .select(key, F.lit(True).alias("_close")))
    stamp = parse.utc_timestamp(run_ts)
    close = F.col("is_current") & F.col("_close").isNotNull()
    carried = dim.join(closing, key, "left").select(
        *[F.when(close, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
          else F.when(close, parse.date_of(run_ts)).otherwise(F.col(c)).alias(c)
          if c == "effective_end_date"
          else F.when(close, stamp).otherwise(F.col(c)).alias(c) if c == "dw_updated_at"
          else F.col(c)
          for c in DIM_CUSTOMER_COLUMNS])
    return carried.unionByName(customer_versions(opening, run_ts).select(*DIM_CUSTOMER_COLUMNS))


def newest_start(dim: DataFrame):
    """The latest version start date in a dimension (one scalar)."""
    return dim.agg(F.max("effective_start_date")).first()[0]


def with_as_of_bounds(dim: DataFrame, key: str = "customer_id") -> DataFrame:
    """Versions with ``_valid_from``: NULL (no lower bound) for each key's earliest version."""
    first = Window.partitionBy(key).orderBy("effective_start_date")
    return dim.withColumn(
        "_valid_from",
        F.when(F.row_number().over(first) > 1, F.col("effective_start_date")))


def integrity_checks(dim: DataFrame, key: str = "customer_id") -> DataFrame:
    """Violation counts of the type-2 invariants, one row per check, always six rows."""
    per_key = dim.groupBy(key).agg(F.count_if(F.col("is_current")).alias("_open"))
    open_versions = per_key.agg(F.count_if(F.col("_open") != 1).alias("v"))
    nxt = Window.partitionBy(key).orderBy("effective_start_date", "customer_key")
    rows = dim.select(
        "is_current", "effective_start_date", "effective_end_date",
        F.lead("effective_start_date").over(nxt).alias("_next_start"))
    open_end = F.col("is_current").eqNullSafe(F.col("effective_end_date") == F.lit(OPEN_END))
    row_checks = rows.agg(
        F.count_if(~open_end).alias("open_end"),
        F.count_if(~(F.col("effective_start_date") < F.col("effective_end_date"))
                   | F.col("effective_start_date").isNull()
                   | F.col("effective_end_date").isNull()).alias("bad_interval"),
        F.count_if(F.col("effective_end_date") > F.col("_next_start")).alias("overlap"),
        F.count_if(F.col("effective_end_date") < F.col("_next_start")).alias("gap"))
    dup = (dim.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.count_if(F.col("_n") > 1).alias("v")))

    def named(df: DataFrame, name: str, col: str) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col(col).cast("bigint").alias("violations"))

    parts = [named(open_versions, "open_versions", "v")]
    parts += [named(row_checks, c, c) for c in ("open_end", "bad_interval", "overlap", "gap")]
    parts.append(named(dup, "duplicate_key", "v"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_history(appearances: DataFrame, key: str, tracked: Sequence[str], order: str = "as_of",
                    open_end=OPEN_END) -> DataFrame:
    """The whole type-2 history of every key in one windowed pass.

    ``appearances`` holds one cleaned row per key and load date (``as_of``,
    a date): the initial extract and each later batch.  Applying the loads
    one by one opens a version when the key is new or a tracked column
    differs from the open version; the open version's tracked values always
    equal the key's previous appearance (it either opened that version or
    matched it), so comparing each appearance with the previous one by
    ``lag`` gives the same versions.  Each version ends where the next one
    starts.  The rows of one key are few (one per load), so the window
    partitions stay small even for a hot key.
    """
    w = Window.partitionBy(key).orderBy(order)
    changed = None
    for c in tracked:
        d = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        changed = d if changed is None else changed | d
    opened = (appearances.withColumn("_first", F.lag(F.lit(1)).over(w).isNull())
              .withColumn("_opens", F.col("_first") | changed)
              .filter(F.col("_opens")).drop("_first", "_opens"))
    nxt = F.lead(order).over(w)
    return (opened.withColumn("_next", nxt)
            .withColumn("effective_start_date", F.col(order))
            .withColumn("effective_end_date", F.coalesce(F.col("_next"), F.lit(open_end)))
            .withColumn("is_current", F.col("_next").isNull())
            .withColumn("_updated", F.coalesce(F.col("_next"), F.col(order))))


def close_deleted(dim: DataFrame, deletions: DataFrame, natural: str) -> DataFrame:
    """Close the open version of every id deleted on or after the version's start.

    ``deletions`` holds the id and ``deleted_on`` (a date), in any order and however often.  The
    version ends on the earliest such day.  An id whose version began after all its deletions has
    come back and stays open; closed versions never change.
    """
    days = deletions.select(F.col(natural).alias("_id"), "deleted_on").distinct()
    opened = dim.filter("is_current").select(natural, "effective_start_date")
    ends = opened.join(days, (F.col(natural) == F.col("_id")) & (F.col("deleted_on") >= F.col("effective_start_date"))) \
        .groupBy(F.col(natural).alias("_id")).agg(F.min("deleted_on").alias("_end"))
    closed = F.col("is_current") & F.col("_end").isNotNull()
    changed = {"effective_end_date": F.col("_end"), "is_current": F.lit(False), "dw_updated_at": F.col("_end").cast("timestamp")}
    return dim.join(ends, F.col(natural) == F.col("_id"), "left").select(
        *[F.when(closed, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else c for c in dim.columns])
