"""Positions and tiles in a global order without a single-partition window.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
Instead the rows are range-partitioned by a total order, each partition
numbers its rows locally, and per-partition row counts (one row per
partition) give each partition's offset.  The sorted, numbered rows are
checkpointed so that counting and numbering see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root

_LOCAL_BITS = 33


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order``, which must be total."""
    checkpoint_root(df.sparkSession)
    numbered = (df.orderBy(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
                .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
                .drop("_mid")
                .checkpoint(eager=True))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so its running sum may use one task.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy()).alias("_total"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_part", "_local", "_offset"))


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """Tile number (1..tiles) of a 1-based position, earlier tiles taking the extra rows."""
    size = F.floor(total / tiles)
    extra = total % tiles
    big = extra * (size + 1)
    return F.when(position <= big, F.floor((position - 1) / (size + 1)) + 1) \
        .otherwise(extra + F.floor((position - big - 1) / size) + 1).cast("int")


def global_tile(df: DataFrame, order: Sequence[Column], tiles: int, name: str) -> DataFrame:
    """``ntile(tiles)`` over a total order, computed without gathering rows in one task."""
    ranked = global_position(df, order, "_pos")
    return ranked.withColumn(name, tile_of(F.col("_pos"), F.col("_total"), tiles)) \
        .drop("_pos", "_total")
