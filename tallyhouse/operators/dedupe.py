"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL natural key; keys are never trimmed or case-folded."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under a total order.

    Planned as a ``row_number() = 1`` window, which Spark turns into a
    per-partition group limit before the shuffle, so at most one row per key
    and map task crosses the network.  Rows are shuffled by key; a key's
    versions are few, so no key becomes a hot partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))


def latest_then_raw_order(raw_columns: Sequence[str], received: str = "received_at") -> list[Column]:
    """Latest arrival first; ties go to the smallest raw text, column by column, NULLs last."""
    return [F.col(received).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in raw_columns]


# Keys are marked in a bitmap of 2^26 bits, 64 to a row: at most a million small rows, however long the table.
_MARK_BITS = 26


def _with_marks(df: DataFrame, keys: Sequence[str], hashes: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: whether the hash of ``keys`` shares a mark with one of ``hashes`` (``_hash``)."""
    place = F.shiftright(F.col("_hash").bitwiseAND((1 << _MARK_BITS) - 1), 6)
    bit = F.col("_hash").bitwiseAND(63).cast("int")
    marks = hashes.groupBy(place.alias("_place")) \
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_marks"))
    hashed = df.withColumn("_hash", F.xxhash64(*keys)).withColumn("_place", place)
    return hashed.join(F.broadcast(marks), "_place", "left") \
        .select(*df.columns, F.coalesce(F.getbit(F.col("_marks"), bit) == 1, F.lit(False)).alias(flag))


def with_possible(df: DataFrame, column: str, values: DataFrame, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``, false where ``column`` is surely none of the one-column table ``values``.

    No row of ``df`` is shuffled for it.  It is true for every row that has one of the values, and for a few others.
    """
    return _with_marks(df, [column], values.select(F.xxhash64(column).alias("_hash")), flag)


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key surely occurs once in ``df``, and all the others.

    Only hashes of the keys are shuffled to tell them apart.  The others hold every row of a repeated
    key, and the few of single keys that share a mark with one.
    """
    hashes = df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    marked = _with_marks(df, keys, hashes, "_repeated")
    return tuple(marked.filter(cond).select(*df.columns) for cond in (~F.col("_repeated"), F.col("_repeated")))


def keep_first_of_resent(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``keep_first_per_key`` for a long table of which few rows are re-sent: only those are sorted and shuffled."""
    single, repeated = split_repeated(df, keys)
    return single.unionByName(keep_first_per_key(repeated, keys, order))
