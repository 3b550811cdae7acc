"""Mixing corpus sources to target weights by capped water-filling.

Every source asks for a share of the corpus in proportion to its weight, but
no source may be repeated more than ``max_epochs`` times.  Sources above
their cap are clamped to it and what they leave over is shared out among the
others by weight, again and again until nobody is above.  A target of, say,
2.37 times a source's size is then met by two whole repetitions of every
document and a seeded sample of documents holding 37% of the source's words.

Only sums leave the executors: the water level is one number, found from
aggregates over the table of sources, and the sample is cut from per-source
histograms of at most ``BUCKETS`` rows, so neither many sources nor a source
holding most of the corpus gathers rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import corpus_table, text_of, word_count
from tallyhouse.operators.ranking import global_position
from tallyhouse.sources.tables import stage

BUCKETS = 1024
SEED = 20


def cyclic_weights(sources: DataFrame, cycle: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Give the sources, in code-point order with NULL last, the weights of ``cycle`` in turn."""
    ranked = global_position(sources, [F.col("source").asc_nulls_last()], "_position")
    turn = (F.col("_position") - 1) % len(cycle)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (turn + 1).cast("int"))
    return ranked.withColumn("weight", weight).drop("_position", "_total")


def water_level(sources: DataFrame, max_epochs: float) -> float:
    """The words per unit of weight at which clamped and free sources add up to the corpus size.

    Each step clamps at least one more source or ends; only sums reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        got = sources.agg(
            F.sum("source_size").alias("total"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("held"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("free"),
            F.count(F.when(full, 1)).alias("clamped")).first()
        if not got.total or got.free <= 0 or got.clamped == clamped:
            return level
        clamped = got.clamped
        level = max(level, (got.total - got.held) / got.free)


def source_plan(rows: DataFrame, weighted: DataFrame, max_epochs: float) -> DataFrame:
    """Per source: its target, whole repetitions, and where its bucket histogram is cut.

    ``rows`` holds (source, size, bucket); ``weighted`` (source, source_size, weight).
    Buckets below ``cut`` are repeated once more, those at ``cut`` by the fraction ``share``.
    """
    level = water_level(weighted, max_epochs)
    targets = weighted.select(
        "source", "source_size",
        F.least(F.col("source_size") * F.lit(float(max_epochs)), F.col("weight") * F.lit(level)).alias("target")) \
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(F.lit(0)).cast("long")) \
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    histogram = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
                 .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
                 .withColumnRenamed("source", "_source"))
    cut = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("held"))
    found = targets.join(histogram, F.col("source").eqNullSafe(F.col("_source")) & cut, "left")
    return stage(found.select(
        F.col("source").alias("_source"), "source_size", "target", "whole",
        F.coalesce("bucket", F.lit(0)).alias("cut"),
        F.coalesce((F.col("rest") - F.col("before")) / F.col("held"), F.lit(0.0)).alias("share")), "mix-plan")


def mix_sources(docs: DataFrame, *, source: str = "source", text: str = "text", key: str = "doc_id",
                cycle: Sequence[float] = (5, 2, 1), max_epochs: float = 3.0, seed: int = SEED) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns (row, size, source_size, target, repetitions, draw): ``row`` is the input row as a
    struct, so its columns may have any name; ``repetitions`` has a fraction only for the few
    documents at the edge of a source's sample, and ``draw`` is a seeded number in [0, 1) for
    callers that need whole documents.  A NULL text has size 0; NULL is a source of its own;
    repeated rows are counted and repeated like any others; an empty table gives an empty mix.
    """
    hashed = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    measured = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                           word_count(text_of(text)).alias("size"), hashed.alias("hash")) \
        .withColumn("bucket", F.pmod("hash", F.lit(BUCKETS)).cast("int"))
    slim = stage(measured.select("source", "size", "bucket"), "mix-sizes")
    weighted = stage(cyclic_weights(slim.groupBy("source").agg(F.sum("size").alias("source_size")), cycle),
                     "mix-sources")
    plan = source_plan(slim, weighted, max_epochs)
    extra = F.when(F.col("bucket") < F.col("cut"), 1.0).when(F.col("bucket") == F.col("cut"), F.col("share"))
    return measured.join(plan, F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "size", "source_size", "target",
        (F.col("whole") + F.coalesce(extra, F.lit(0.0))).alias("repetitions"),
        (F.pmod(F.shiftright("hash", 10), F.lit(1 << 20)) / F.lit(float(1 << 20))).alias("draw"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mixed corpus itself: each input row as often as it enters the mix, whole documents only."""
    whole = F.floor("repetitions")
    times = whole + F.when(F.col("draw") < F.col("repetitions") - whole, 1).otherwise(0)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), times.cast("int"))).alias("_copy")).select("row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a mix weighted 5 : 2 : 1, at most three epochs each."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "row.doc_id", "size", "source_size", "target",
        F.round(F.col("size") * F.col("repetitions")).cast("long").alias("taken"))
