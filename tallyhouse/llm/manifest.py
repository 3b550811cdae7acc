"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves.  Within each group (a language, say) every eight consecutive
ones are hashed into their parent until one digest is left, and the groups'
digests are joined the same way into the root.  What is stored are records of
a digest and its children, so equal parts are stored once.

A proof lists what stands beside a leaf's ancestors.  Requests for proofs go
down from the root: a leaf's rank, written in base eight, says which child to
follow at every node, and the children not followed are collected on the way.
Requests that share a way travel it as one, so the upper nodes are visited
once and not once for every leaf.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import corpus_table
from tallyhouse.sources.tables import stage

DIGIT_BITS = 3
FANOUT = 1 << DIGIT_BITS
# monotonically_increasing_id() holds the task's number above this many bits.
TASK_SHIFT = 33

NO_PATH = "CAST(array() AS array<struct<left: string, right: string>>)"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text, or - if NULL."""
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def with_rank(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's rank from 0 within its ``part``, in ``order``, and the part's ``size``.

    Rows are sorted over all tasks and counted per task, so a part may hold any share of them.
    """
    tied = stage(rows.withColumn("_tie", F.monotonically_increasing_id()), "rows-to-rank")
    numbered = stage(tied.orderBy("part", *order, "_tie").withColumn("_at", F.monotonically_increasing_id()), "ranked-rows") \
        .withColumn("_task", F.shiftright("_at", TASK_SHIFT))
    before = Window.partitionBy("part").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = numbered.groupBy("part", "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")) \
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .withColumn("size", F.sum("_n").over(Window.partitionBy("part")))
    return numbered.join(counts, ["part", "_task"]).withColumn("rank", F.col("_at") - F.col("_first") + F.col("_before")) \
        .drop("_tie", "_at", "_task", "_first", "_n", "_before")


def build_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trees over ``leaves`` (part, size, rank, digest), one per part, all built level by level together.

    Returns the tops (part, height, digest) and the records (digest, children) of all nodes above
    the leaves.  The tree of a lone leaf has height 0 and that leaf as its top.
    """
    nodes = leaves.select("part", "size", "rank", "digest")
    tops, records, height = [], [], 0
    while True:
        tops.append(nodes.filter("size = 1").select("part", F.lit(height).alias("height"), "digest"))
        several = nodes.filter("size > 1")
        if several.isEmpty():
            break
        children = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda child: child["digest"])
        nodes = stage(several.groupBy("part", F.ceil(F.col("size") / FANOUT).alias("size"), F.shiftright("rank", DIGIT_BITS).alias("rank"))
                      .agg(children.alias("children")).withColumn("digest", digest(F.array_join("children", ""))), "tree-nodes")
        records.append(nodes.select("digest", "children"))
        height += 1
    none = leaves.limit(0).select("digest", F.array("digest").alias("children"))
    return stage(reduce(DataFrame.unionByName, tops), "tree-tops"), \
        stage(reduce(DataFrame.unionByName, records, none).dropDuplicates(["digest"]), "tree-records")


def descend(requests: DataFrame, tops: DataFrame, records: DataFrame) -> DataFrame:
    """Answer ``requests`` (part, rank and any other columns) with a top and a path.

    ``tops`` holds part, height, digest and the path that already leads to it.  Returns the
    requests with ``top`` and ``path``: what stands left and right of each node, from the leaf up.
    """
    at = lambda level: tops.filter(F.col("height") == level) \
        .select("part", F.lit(0).cast("long").alias("node"), "digest", F.col("digest").alias("top"), "path")
    digit = F.col("wanted").bitwiseAND(FANOUT - 1).cast("int")
    beside = F.struct(F.array_join(F.slice("children", 1, digit), "").alias("left"),
                      F.array_join(F.slice("children", digit + 2, FANOUT), "").alias("right"))
    longer = F.concat(F.array(beside), "path")

    def follow(nodes: DataFrame, wanted: DataFrame) -> DataFrame:
        """The children of ``nodes`` that are ``wanted``, before anything is added to their paths."""
        return nodes.join(records, "digest").drop("digest") \
            .join(wanted.withColumn("node", F.shiftright("wanted", DIGIT_BITS)), ["part", "node"])

    highest = tops.agg(F.max("height")).first()[0] or 0
    nodes = at(highest)
    for level in range(highest - 1, 0, -1):
        wanted = requests.select("part", F.shiftright("rank", DIGIT_BITS * level).alias("wanted")).distinct()
        nodes = follow(nodes, wanted).select("part", F.col("wanted").alias("node"), F.col("children")[digit].alias("digest"), "top", longer.alias("path"))
        nodes = nodes.unionByName(at(level))
    lone = requests.join(at(0).drop("node", "digest"), "part")
    if not highest:
        return lone
    return follow(nodes, requests.withColumn("wanted", F.col("rank"))).select(*requests.columns, "top", longer.alias("path")) \
        .unionByName(lone.select(*requests.columns, "top", "path"))


def prove(leaves: DataFrame) -> DataFrame:
    """Give every leaf its proof: adds ``subroot``, ``root`` and ``path`` to ``leaves``.

    ``leaves`` comes from ``with_rank`` and has part, size, rank, digest and any other columns.  Parts
    are joined into the root in their own order.  No leaves, no rows.
    """
    subroots, records = build_trees(leaves)
    ranked = with_rank(subroots.select(F.lit(0).alias("part"), F.col("part").alias("name"), "height", "digest"), ["name"])
    top, above = build_trees(ranked)
    tops = descend(ranked, top.withColumn("path", F.expr(NO_PATH)), above) \
        .select(F.col("name").alias("part"), "height", "digest", "path", F.col("top").alias("root"))
    tops = stage(tops, "tree-tops")
    root = tops.select("root").first()
    return descend(leaves, tops.drop("root"), records).withColumnRenamed("top", "subroot") \
        .withColumn("root", F.lit(root and root[0]))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(F.concat(beside["left"], node, beside["right"])))


def path_digest(path: Column) -> Column:
    """One digest for all that a proof holds."""
    return digest(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""))


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def manifest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the root of its table, a third of them after a change of case.

    The manifest has a tree per language.  A changed document's own path no longer leads to the
    root, so exactly the documents whose text the change touched are not verified.
    """
    docs = corpus_table(spark, folder, "documents")
    row = lambda text: leaf_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("part"), row(F.col("text")).alias("digest"),
                         F.when(changed, row(F.translate("text", UPPER, LOWER))).alias("changed"))
    proved = prove(with_rank(leaves, ["doc_id", "digest"]))
    folded = fold(F.coalesce("changed", "digest"), F.col("path"))
    return proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
