"""Finding near duplicates by SimHash fingerprints and meet-in-the-middle ball hashing.

Texts that share most of their shingles have 64-bit fingerprints that differ in
few bits.  Two fingerprints within twice a radius of each other have a number
between them that lies within the radius of both.  So every distinct
fingerprint is sent out under all numbers within that radius, and similar ones
meet.  What meets at one number is bounded by the size of the ball, however
many copies a text has, and each is compared with the smallest one there:
fingerprints that meet at one number need no more links than that to be
connected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.components import connected_components
from tallyhouse.llm.words import bound_batches, corpus_table, text_of
from tallyhouse.sources.tables import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
# Shingles hashed at a time, so that memory beyond the text does not follow its length.
CHUNK = 1 << 16


def shingle_hashes(text: str, width: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of every run of ``width`` words, a chunk at a time; ASCII letters are lower-cased.

    A text with fewer words is one shingle, one without words none.
    """
    words = text.encode().lower().split()
    if not words:
        return
    data, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - width + 1]
    bounds = zip(starts.tolist(), ends[width - 1:].tolist())
    while chunk := [xxhash.xxh64_intdigest(data[start:end], 42) for start, end in islice(bounds, CHUNK)]:
        yield np.array(chunk, "u8")


def fingerprint(text: str, width: int) -> int:
    """The number whose bits are set in more than half of the shingles' hashes, repeats included; 0 without words."""
    total, ones = 0, np.zeros(BITS, "i8")
    for hashes in shingle_hashes(text, width):
        total += len(hashes)
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * ones > total, bitorder="little").view("i8")[0])


def simhash(text: Column, width: int = 3) -> Column:
    """SimHash fingerprint of a text, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, width) for text in texts], dtype="int64")

    return fingerprints(text)


def ball(radius: int) -> list[int]:
    """All signed 64-bit numbers with at most ``radius`` bits set."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def similar_fingerprints(fingerprints: DataFrame, radius: int = 1) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values at most twice ``radius`` bits apart.

    Not every such pair is listed, but the ends of each are connected by links of the same kind.
    """
    sent = fingerprints.select("fingerprint").distinct() \
        .select("fingerprint", F.explode(F.array(*map(F.lit, ball(radius)))).alias("mask")) \
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("between"))
    met = sent.withColumn("first", F.min("fingerprint").over(Window.partitionBy("between"))).filter("first < fingerprint")
    return met.select(F.col("fingerprint").alias("a"), F.col("first").alias("b")).distinct() \
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2 * radius)


def group_by_simhash(docs: DataFrame, width: int = 3, radius: int = 1, *, text: str = "text",
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by at most twice ``radius`` bits.

    Returns the ``keep`` columns as a struct named row, fingerprint and component, the smallest
    fingerprint of the group, both as signed numbers.  A NULL or blank text has fingerprint 0 and
    is linked like any other.  Repeated rows stay and share a group; an empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    rows = stage(docs.select(F.struct(*keep).alias("row"), simhash(text_of(text), width).alias("fingerprint")), "fingerprints")
    components = connected_components(stage(similar_fingerprints(rows, radius), "similar-fingerprints"))
    return rows.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .select("row", "fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among the documents it is linked with."""
    grouped = stage(group_by_simhash(corpus_table(spark, folder, "documents")), "simhash-groups")
    smallest = stage(grouped.groupBy("component").agg(F.min("row.doc_id").alias("component_id")), "simhash-groups")
    return grouped.join(smallest, "component") \
        .select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
