"""Filtering urls by rules and, where no rule speaks, by the company hosts keep.

Rules allow or block a host with its subdomains, below a path.  They also
seed two personalised PageRanks over the graph of hosts: trust flows from
hosts with allowed pages along their links, since good sites link to good
sites; distrust flows from hosts with blocked pages against the links, since
what links to bad sites is suspect.  A host whose distrust is high and
outweighs its trust is blocked.

Hosts are linked by the links in their pages, and subdomains with the host
one level up.  The graph holds one edge per pair of hosts, however many
pages they have, and every step is one join and one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.words import corpus_table
from tallyhouse.sources.tables import stage

RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
LINK = r"""(?i)href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'>\s]+)"""
PLACE = r"(?s)^.*?://([^/?#]*)([^?#]*)"
DAMPING = 0.85
# Distrust from which a host is blocked; one whose pages are all blocked has at least 1.
LEAST_DISTRUST = 0.5
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, ASCII lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, PLACE, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PLACE, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits; NULL when none does."""
    def fits(rule: str) -> Column:
        name, _, below = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{below}")

    ordered = sorted(rules, key=lambda r: (-len(r[1]), -r[1].index("/")))
    return F.coalesce(*[F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(action).alias("verdict")))
                        for action, rule in ordered])


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, share): links between different hosts, shares of a source adding up to 1.

    ``pages`` has host and html.
    """
    linked = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link")) \
        .select("source", host_of(F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link"))
                                  .otherwise(F.col("link"))).alias("target"))
    hosts = pages.select("host").distinct()
    parents = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]*\.(.*)$", 1).alias("host")) \
        .join(hosts, "host").select("source", F.col("host").alias("target"))
    both = parents.unionByName(parents.select(F.col("target").alias("source"), F.col("source").alias("target")))
    edges = linked.unionByName(both).filter((F.col("source") != F.col("target")) & (F.col("source") != "") & (F.col("target") != "")) \
        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))
    totals = edges.groupBy("source").agg(F.sum("links").alias("all_links"))
    return edges.join(totals, "source").select("source", "target", (F.col("links") / F.col("all_links")).alias("share"))


def propagate(edges: DataFrame, seeds: DataFrame, tolerance: float = 0.001, most_steps: int = 40) -> DataFrame:
    """Personalised PageRank of ``seeds`` (kind, host, seed) along ``edges`` (kind, source, target, share).

    Scores are in units of a seed's own contribution.  Every step is stored, so a lost executor
    costs one step; it ends when no score moves by more than ``tolerance``.
    """
    scores = stage(seeds.withColumn("score", F.col("seed")), "host-scores")
    seeds = scores.select("kind", "host", "seed")
    for _ in range(most_steps):
        arriving = edges.join(scores.select("kind", F.col("host").alias("source"), "score"), ["kind", "source"]) \
            .groupBy("kind", F.col("target").alias("host")).agg(F.sum(F.col("share") * F.col("score")).alias("arrived"))
        after = seeds.join(arriving, ["kind", "host"], "full").select(
            "kind", "host", F.coalesce("seed", F.lit(0.0)).alias("seed"),
            (F.coalesce("seed", F.lit(0.0)) + DAMPING * F.coalesce("arrived", F.lit(0.0))).alias("score"))
        before, scores = scores, stage(after, "host-scores")
        moved = scores.join(before.select("kind", "host", F.col("score").alias("was")), ["kind", "host"], "left") \
            .agg(F.max(F.abs(F.col("score") - F.coalesce("was", F.lit(0.0))))).first()[0]
        if moved is None or moved <= tolerance:
            break
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Judge pages (page_id, url, html): returns page_id, host, path, rule, verdict.

    A url without ``://``, or a NULL one, has empty host and path and is allowed, as are hosts
    that neither rules nor links say anything about.  Repeated rows are judged alike; an empty
    table gives no rows.
    """
    placed = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")) \
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    judged = lambda verdict: F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    shares = placed.filter(F.col("host") != "").groupBy("host").agg(judged("allow").alias("trust"), judged("block").alias("distrust"))
    seeds = shares.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "seed")) \
        .filter(F.col("seed") > 0)
    forward = stage(host_edges(placed), "host-edges")
    backward = forward.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    edges = forward.withColumn("kind", F.lit("trust")).unionByName(backward.withColumn("kind", F.lit("distrust")))
    of = lambda kind: F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    blocked = stage(propagate(edges, seeds).groupBy("host").agg(of("trust").alias("trust"), of("distrust").alias("distrust"))
                    .filter((F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust")))
                    .select("host", F.lit(True).alias("blocked")), "blocked-hosts")
    return placed.join(blocked, "host", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge_urls(corpus_table(spark, folder, "pages"))
