"""Joining near-duplicate documents by the Jaccard similarity of their n-grams.

Documents and n-grams form a sparse incidence matrix; its product with its
transpose holds the overlap of every two documents.  Only the blocks that can
matter are ever multiplied:

* Documents with the same n-gram set become one row.
* Two sets can only be similar enough if they share one of their first few
  n-grams in a common order, few being what their size leaves room for.  The
  order puts n-grams seen in many documents last, so shared phrases do not
  bring unrelated documents together.
* Over these few, overlap counts are accumulated pair by pair, and a pair is
  dropped unless its count can still grow to what its sizes require.
* Of the many sets that share a very common one, all are first multiplied with
  one of them.  What that links is one component and needs no further
  comparison; only pairs across components are multiplied afterwards.

The pairs left are multiplied in full, n-gram by n-gram.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.bitmaps import possible
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.hashing import FACTOR, Substrings, mixed, word_bounds
from tallyhouse.llm.words import bound_batches, corpus_table, text_of
from tallyhouse.sources.tables import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# N-grams counted this often in the corpus go to the end of the order, at most so many.
FREQUENT, MOST_FREQUENT = 20, 1 << 19
# Blocks with more sets than this are compared by way of one of their sets.
WIDE_BLOCK = 64
# N-grams held between batches of pairs.
HELD_GRAMS = 2_000_000


class Grams:
    """Distinct n-grams of a text as sorted 64-bit hashes, ASCII letters lower-cased."""

    def __init__(self, width: int):
        self.width, self.substrings = width, Substrings()

    def __call__(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode().lower(), "u1")
        starts, ends = word_bounds(data)
        if not len(starts):
            return np.zeros(0, "u8")
        words = self.substrings.hashes(data, starts, ends)
        width = min(self.width, len(words))
        grams = np.full(len(words) - width + 1, width, "u8")
        for k in range(width):
            grams = grams * np.uint64(FACTOR) + words[k:k + len(grams)]
        return np.unique(mixed(grams))


def set_key(grams: np.ndarray) -> int:
    """One number for the whole set."""
    sums = np.array([grams.sum(dtype="u8"), mixed(grams).sum(dtype="u8")])
    return int(mixed(sums[:1] + sums[1:] * np.uint64(FACTOR)).view("i8")[0])


DESCRIBED = "text_key long, n int, set long, gram long, seen long"


def describe_sets(width: int):
    """For every text its set's size and key, and for n-grams met repeatedly how often (gram, seen)."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams_of, known, held = Grams(width), set(), []

        def repeated() -> pd.DataFrame:
            grams, seen = np.unique(np.concatenate(held or [np.zeros(0, "u8")]), return_counts=True)
            return pd.DataFrame({"text_key": None, "n": None, "set": None, "gram": grams[seen > 1].view("i8"), "seen": seen[seen > 1]})

        for batch in batches:
            rows = []
            for key, text in zip(batch["text_key"], batch["text"]):
                if key not in known:
                    known.add(key)
                    grams = grams_of(text)
                    rows.append((key, len(grams), set_key(grams) if len(grams) else None))
                    held.append(grams)
            yield pd.DataFrame(rows, columns=["text_key", "n", "set"], dtype="object").assign(gram=None, seen=None)
            if sum(map(len, held)) > 3_000_000:
                yield repeated()
                held = []
        yield repeated()
    return describe


def prefix(grams: np.ndarray, frequent: np.ndarray, seen: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The n-grams of which a similar set must share one, and how many of the set's n-grams are rare.

    Rare n-grams come first, by hash, then frequent ones by count.
    """
    length = len(grams) + (-percent * len(grams) // 100) + 1
    if not len(frequent):
        return grams[:length], len(grams)
    place = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
    common = frequent[place] == grams
    rare = grams[~common]
    late = np.lexsort((grams[common], seen[place[common]]))[:max(0, length - len(rare))]
    return np.concatenate([rare[:length], grams[common][late]]), len(rare)


def overlaps(block: list[np.ndarray], against: np.ndarray) -> np.ndarray:
    """The product of a block of sparse incidence rows with one more row."""
    if not len(against):
        return np.zeros(len(block), "i8")
    grams = np.concatenate(block)
    place = np.minimum(np.searchsorted(against, grams), len(against) - 1)
    starts = np.cumsum([0, *map(len, block[:-1])])
    return np.add.reduceat((against[place] == grams).astype("i8"), starts)


def in_range(n: Column, m: Column, percent: int) -> Column:
    """Whether two set sizes allow the similarity at all."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def multiply(pairs: DataFrame, texts_of, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of sets that are similar enough, found from one text of each."""
    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams_of, last, against, held = Grams(width), None, None, {}
        for batch in batches:
            found = []
            if sum(map(len, held.values())) > HELD_GRAMS:
                held.clear()
            held.update((a, grams_of(text)) for a, text in dict(zip(batch["a"], batch["text_a"])).items() if a not in held)
            for b, rows in groupby(batch.itertuples(index=False), key=lambda row: row.b):
                rows = list(rows)
                if b != last:
                    last, against = b, grams_of(rows[0].text_b)
                block = [held[row.a] for row in rows]
                shared = overlaps(block, against)
                for row, grams, both in zip(rows, block, shared.tolist()):
                    if 100 * both >= percent * (len(grams) + len(against) - both):
                        found.append((row.a, b))
            yield pd.DataFrame(found, columns=["a", "b"])

    pairs = stage(pairs, "candidate-pairs")
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct())
    side = lambda name: texts.select(F.col("set").alias(name), F.col("text").alias(f"text_{name}"))
    return stage(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
                 .mapInPandas(linked, "a long, b long"), "similar-sets")


def index_sets(texts: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """(gram, set, n, rare): every distinct set under the n-grams of its prefix."""
    top = described.filter(F.col("gram").isNotNull()).groupBy("gram").agg(F.sum("seen").alias("seen")) \
        .filter(F.col("seen") >= FREQUENT).orderBy(F.desc("seen"), "gram").limit(MOST_FREQUENT).toPandas()
    grams, seen = top["gram"].to_numpy("i8").view("u8"), top["seen"].to_numpy("i8")
    order = np.argsort(grams)
    shared = texts.sparkSession.sparkContext.broadcast((grams[order], seen[order]))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams_of, known = Grams(width), set()
        for batch in batches:
            sets, prefixes = [], []
            for text in batch["text"]:
                grams = grams_of(text)
                if len(grams) and (key := set_key(grams)) not in known:
                    known.add(key)
                    first, rare = prefix(grams, *shared.value, percent)
                    prefixes.append(first)
                    sets.append((key, len(grams), rare))
            described = np.repeat(np.array(sets, "i8").reshape(-1, 3), list(map(len, prefixes)), axis=0)
            yield pd.DataFrame({"gram": np.concatenate(prefixes or [np.zeros(0, "u8")]).view("i8"),
                                "set": described[:, 0], "n": described[:, 1], "rare": described[:, 2]})

    return stage(texts.select("text").mapInPandas(index, "gram long, set long, n int, rare int"), "gram-index")


def can_reach(shared: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` that share at most ``shared`` prefix n-grams can be similar enough."""
    beyond = F.ceil(F.greatest(n, m) * percent / 100) - 1
    return (shared + beyond) * (100 + percent) >= (n + m) * percent


def candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): sets whose shared prefix n-grams leave the similarity possible.

    Beyond its prefix a set of n has at most ceil(percent% of n) - 1 n-grams, so that many more
    can be shared at most.  N-grams of wide blocks, which are not multiplied here, count as shared.
    """
    wide = members.filter(F.col("size") > WIDE_BLOCK).groupBy("set").agg(F.count(F.lit(1)).alias("wide"))
    narrow = members.filter(F.col("size") <= WIDE_BLOCK).select("gram", "set", "n")
    other = narrow.select("gram", F.col("set").alias("b"), F.col("n").alias("m"))
    counted = narrow.join(other, "gram").filter((F.col("set") > F.col("b")) & in_range(F.col("n"), F.col("m"), percent)) \
        .groupBy(F.col("set").alias("a"), "b").agg(F.count(F.lit(1)).alias("shared"), F.first("n").alias("n"), F.first("m").alias("m"))
    for name in ("a", "b"):
        counted = counted.join(wide.select(F.col("set").alias(name), F.col("wide").alias(f"wide_{name}")), name, "left").na.fill(0)
    shared = F.col("shared") + F.least("wide_a", "wide_b")
    return counted.filter(can_reach(shared, F.col("n"), F.col("m"), percent)).select("a", "b")


def needed_blocks(members: DataFrame, percent: int) -> DataFrame:
    """(gram, set): the blocks, smallest first, of which a similar set must share one.

    Sizes of the sets that a set meets say how many n-grams it must share at least; all but that
    many of its blocks, and one, then suffice.  Between the least and the greatest size that number
    is highest at its own, but for rounding, which one n-gram covers.
    """
    sizes = members.groupBy("gram").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    met = members.join(sizes, "gram").groupBy("set", "n").agg(F.count(F.lit(1)).alias("meets"), F.min("low").alias("low"), F.max("high").alias("high"))
    n, beyond = F.col("n"), lambda size: F.ceil(size * percent / 100) - 1
    least = lambda m: F.ceil((n + m) * percent / (100 + percent)) - beyond(F.greatest(n, m))
    shared = F.greatest(F.lit(1), F.least(least(F.greatest("low", F.ceil(n * percent / 100))),
                                          least(F.least("high", F.floor(n * 100 / percent)))) - 1)
    order = Window.partitionBy("set").orderBy("size", "gram")
    return members.withColumn("nth", F.row_number().over(order)) \
        .join(met.select("set", (F.col("meets") - shared + 1).alias("enough")), "set").filter("nth <= enough").select("gram", "set")


def link_sets(index: DataFrame, texts_of, width: int, percent: int) -> DataFrame:
    """(node, component) of all sets that are similar to another one."""
    met = lambda rows: rows.groupBy("gram").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    rows = stage(index.join(met(index).select("gram"), "gram").distinct(), "gram-blocks")
    members = stage(rows.join(met(rows), "gram"), "gram-blocks")

    # In a wide block, the set with the fewest n-grams of its own is the likeliest original of the others.
    wide = members.filter(F.col("size") > WIDE_BLOCK)
    first = wide.groupBy("gram").agg(F.min(F.struct("rare", "n", "set")).alias("first"))
    wide = stage(wide.join(needed_blocks(members, percent), ["gram", "set"], "left_semi").join(first, "gram").select(
        "gram", "set", "n", F.col("first.set").alias("first"), F.col("first.n").alias("first_n")), "wide-blocks")
    with_first = wide.filter((F.col("set") != F.col("first")) & in_range(F.col("n"), F.col("first_n"), percent)) \
        .select(F.col("set").alias("a"), F.col("first").alias("b"))
    links = multiply(candidate_pairs(members, percent).unionByName(with_first).distinct(), texts_of, width, percent)
    found = connected_components(links)

    # Sets not yet in the component of their block's first one, against all others of the block.
    component = lambda column: found.select(F.col("node").alias(column), F.col("component").alias(f"{column}_component"))
    labelled = stage(wide.join(component("set"), "set", "left").join(component("first"), "first", "left").select(
        "gram", "set", "n", "first", F.coalesce("set_component", "set").alias("component"),
        F.coalesce("first_component", "first").alias("first_component")), "wide-blocks")
    apart = labelled.filter((F.col("component") != F.col("first_component"))) \
        .select("gram", F.col("set").alias("b"), F.col("n").alias("m"), F.col("component").alias("other"))
    across = (F.col("component") != F.col("other")) & in_range(F.col("n"), F.col("m"), percent) & (F.col("set") != F.col("first"))
    rest = labelled.join(apart, "gram").filter(across) \
        .select(F.greatest("set", "b").alias("a"), F.least("set", "b").alias("b")).distinct()
    return connected_components(links.unionByName(multiply(rest, texts_of, width, percent)))


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90, *, text: str = "text") -> DataFrame:
    """Link documents whose n-gram sets have a Jaccard similarity of at least ``percent`` in a hundred.

    Returns row (the input row as a struct), n_shingles and component, which is equal for documents
    that links connect.  A text with fewer than ``width`` words is one n-gram.  Documents without
    words have a NULL component and are linked with nothing.  Repeated rows are linked, their sets
    being equal; an empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    body = text_of(text)
    texts = docs.select(F.xxhash64(body).alias("text_key"), body.alias("text"))
    described = stage(texts.mapInPandas(describe_sets(width), DESCRIBED), "gram-sets")
    sets = described.filter(F.col("text_key").isNotNull()).select("text_key", "n", "set").distinct()

    def texts_of(wanted: DataFrame) -> DataFrame:
        """One text of each wanted set."""
        chosen = stage(sets.join(wanted, "set").groupBy("set").agg(F.min("text_key").alias("text_key")), "similar-keys")
        near = texts.filter(possible(chosen.select(F.col("text_key").alias("key")))("text_key"))
        return stage(near.join(chosen, "text_key").select("set", "text").dropDuplicates(["set"]), "similar-texts")

    components = link_sets(index_sets(texts, described, width, percent), texts_of, width, percent)
    found = sets.join(components.withColumnRenamed("node", "set"), "set", "left") \
        .select("text_key", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "set").alias("component"))
    return docs.select(F.struct("*").alias("row"), F.xxhash64(body).alias("text_key")).join(found, "text_key").drop("text_key")


def keep_one(docs: DataFrame, width: int = 3, percent: int = 90, *, key: str = "doc_id") -> DataFrame:
    """Of documents that links connect, keep the one with the smallest key; others stay."""
    linked = stage(similar_documents(docs, width, percent).withColumn("at", F.monotonically_increasing_id()), "linked-documents")
    kept = linked.filter(F.col("component").isNotNull()).groupBy("component") \
        .agg(F.min(F.struct(F.col(f"row.{key}").alias("key"), "at")).alias("kept")).select(F.col("kept.at").alias("at"))
    return linked.join(kept.unionByName(linked.filter(F.col("component").isNull()).select("at")), "at", "left_semi").select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of 3-word shingles and the smallest id among the documents it is linked with."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    linked = stage(similar_documents(docs).select("row.doc_id", "n_shingles", "component"), "linked-documents")
    smallest = linked.filter(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return linked.join(smallest, "component", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
