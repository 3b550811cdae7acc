"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.tables import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where component is its smallest node.

    Every node takes the smallest label among its neighbours, then the label of the node that
    label names, so distances halve each round.  Labels are stored between rounds; only the
    number of changes reaches the driver.
    """
    both = stage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                   .select("node", F.least("node", "near").alias("component")), "components")
    while True:
        arriving = both.join(labels.withColumnRenamed("node", "b"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(arriving, "node").select("node", F.col("component").alias("was"),
                                                      F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        labels = stage(nearer.join(jump, "next").select("node", "was", F.least("next", "beyond").alias("component")), "components")
        moved = labels.filter(F.col("was") != F.col("component")).limit(1).count()
        labels = labels.select("node", "component")
        if not moved:
            return labels
