"""Attaching surrogate keys and joining facts to dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A calendar of at most this many days is broadcast to every task; the bound
# is checked from the calendar's own date range, never from the data.
CALENDAR_BROADCAST_DAYS = 200 * 366


def spread(dim: DataFrame) -> DataFrame:
    """A dimension freed of the partitioning it was built with.

    A dimension that comes straight from its deduplication lies partitioned by its id, and a join
    that takes this over cannot be split.  Spread anew, both sides are shuffled by the join itself:
    adaptive execution then splits the partition of a hot id (a web store, a guest account) over
    tasks, or broadcasts a dimension measured to be small.
    """
    return dim.hint("rebalance")


def lookup_key(fact: DataFrame, dim: DataFrame, natural: str, surrogate: str) -> DataFrame:
    """Left-join ``dim``'s surrogate key on the natural id; unmatched rows keep a NULL key.

    ``dim`` must hold one row per natural id.  Saying so in the plan lets Spark leave out the whole
    lookup where a report does not read the key, and with it the shuffle of all sales lines.
    """
    keys = dim.select(natural, surrogate).dropDuplicates([natural])
    return fact.join(spread(keys), on=natural, how="left")


def calendar_is_bounded(start: dt.date, end: dt.date) -> bool:
    return (end - start).days + 1 <= CALENDAR_BROADCAST_DAYS


def lookup_date_key(fact: DataFrame, calendar: DataFrame, start: dt.date, end: dt.date,
                    date_col: str = "transaction_date") -> DataFrame:
    """Attach ``date_key`` for the fact's date; NULL outside the calendar."""
    cal = calendar.select(F.col("full_date").alias("_cal_date"), "date_key")
    if calendar_is_bounded(start, end):
        cal = F.broadcast(cal)
    return (fact.join(cal, fact[date_col] == cal["_cal_date"], "left")
                .drop("_cal_date"))


def lookup_key_as_of(fact: DataFrame, dim: DataFrame, natural: str, surrogate: str,
                     date_col: str) -> DataFrame:
    """Attach the key of the version valid on ``date_col``.

    Valid means ``effective_start_date <= date < effective_end_date``, where
    each id's earliest version has no lower bound.  The join is an equi-join
    on the natural id with the interval as an extra condition, so each fact
    row meets only its own id's few versions.  A NULL date matches nothing.
    """
    from tallyhouse.operators.scd2 import with_as_of_bounds

    versions = spread(with_as_of_bounds(dim, natural).select(
        F.col(natural).alias("_v_id"), F.col(surrogate), "_valid_from",
        F.col("effective_end_date").alias("_valid_to")))
    d = fact[date_col]
    cond = ((fact[natural] == versions["_v_id"])
            & (versions["_valid_from"].isNull() | (versions["_valid_from"] <= d))
            & (d < versions["_valid_to"]))
    return fact.join(versions, cond, "left").drop("_v_id", "_valid_from", "_valid_to")
