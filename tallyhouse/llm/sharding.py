"""Packing documents into shards by vector bin packing.

Shards should be alike in bytes, words and rows at once, and equal texts
should share a shard.  Texts are gathered by hash into a bounded number of
units, units are placed largest first, each where the dot product of its
(bytes, words, rows) with the residual capacity is highest among the shards
that have bytes left for it.  Only a text whose copies exceed a whole shard is
cut, into as few units as shards it fills.  The driver sees only the units'
sums, never a document.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import corpus_table, text_of, word_count
from tallyhouse.sources.tables import stage

UNITS = 8192


def place_units(loads: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unit: ``loads`` has one row per unit and one column per dimension, the first its bytes.

    Capacities are equal parts of each column's total.  Units go largest first to the shard with
    the highest dot product of load and residual capacity, ties to the lowest shard.  Shards
    without enough bytes left are passed over; where none has enough, the emptiest takes the unit.
    """
    totals = loads.sum(axis=0).astype("float64")
    scaled = loads / np.where(totals > 0, totals, 1.0) * shards
    residual = np.ones((shards, loads.shape[1]))
    placed = np.zeros(len(loads), dtype="int64")
    for unit in np.argsort(-scaled.max(axis=1), kind="stable"):
        fits = residual[:, 0] >= scaled[unit, 0]
        shard = int(np.argmax(np.where(fits, residual @ scaled[unit], -np.inf) if fits.any() else residual[:, 0]))
        placed[unit] = shard
        residual[shard] -= scaled[unit]
    return placed


def pack_shards(docs: DataFrame, shards: int = 8, *, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Assign every row of ``docs`` a shard and a gapless slot within it.

    Returns the ``keep`` columns with size (UTF-8 bytes plus one), text_crc32, shard and slot.
    Equal texts share a shard unless they exceed one.  A NULL text counts as empty; repeated rows are rows like any others; an empty table gives
    no rows.
    """
    spark = docs.sparkSession
    body = text_of(text)
    rows = stage(docs.select(
        F.struct(*keep).alias("row"),
        (F.octet_length(body) + 1).cast("long").alias("size"), word_count(body).alias("words"),
        F.crc32(body).alias("text_crc32"), F.xxhash64(body, F.crc32(body)).alias("group"),
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "shard-rows")

    # Texts whose copies exceed a shard in bytes or rows: fewer than twice the number of shards.
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size"), F.count(F.lit(1)).alias("n")).first()
    part_of = lambda part, whole: F.col(part) / F.lit(max(1, whole) / shards)
    heavy = (rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
             .select(F.col("group").alias("_group"),
                     F.ceil(F.greatest(part_of("bytes", total.size), part_of("n", total.n))).alias("pieces"),
                     F.col("n").alias("copies"))
             .filter((F.col("pieces") > 1) & (F.col("copies") > 1)))
    spread = F.pmod(F.xxhash64("group", "at"), F.col("pieces"))
    unit = F.when(F.col("pieces").isNotNull(), F.concat_ws("/", "group", spread)) \
        .otherwise(F.pmod("group", F.lit(UNITS)).cast("string"))
    rows = rows.join(F.broadcast(heavy), F.col("group") == F.col("_group"), "left").withColumn("unit", unit)

    sums = rows.groupBy("unit").agg(F.sum("size").alias("size"), F.sum("words").alias("words"),
                                    F.count(F.lit(1)).alias("n")).orderBy("unit").toPandas()
    placed = place_units(sums[["size", "words", "n"]].to_numpy("float64"), shards)
    places = spark.createDataFrame(list(zip(sums["unit"].tolist(), placed.tolist())), "_unit string, shard int")
    rows = rows.join(F.broadcast(places), F.col("unit") == F.col("_unit"))

    # Slots: a row's number within its shard and scan partition, after those of the partitions before.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")) \
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = rows.withColumn("nth", F.row_number().over(Window.partitionBy("shard", "part").orderBy("at")))
    return numbered.join(offsets, ["shard", "part"]).select(
        "row.*", "size", "text_crc32", "shard", (F.col("offset") + F.col("nth") - 1).cast("long").alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal size."""
    packed = pack_shards(corpus_table(spark, folder, "documents"))
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
