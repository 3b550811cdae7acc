"""Distributed tiles and the heavy-hitter sketch against brute force."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import global_tile
from tallyhouse.operators.sketches import heavy_hitters


def test_global_tile_equals_ntile(spark):
    rng = random.Random(7)
    rows = [(f"c{i:04d}", rng.randint(0, 20)) for i in range(997)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r["id"]: r["tile"] for r in global_tile(df, order, 5, "tile").collect()}
    brute = df.withColumn("tile", F.ntile(5).over(Window.orderBy(*order)))
    want = {r["id"]: r["tile"] for r in brute.collect()}
    assert got == want


def test_global_tile_of_few_rows(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, v int")
    got = {r["id"]: r["t"] for r in global_tile(df, [F.col("v").asc(), F.col("id")], 5, "t").collect()}
    assert got == {"a": 1, "b": 2, "c": 3}


def test_heavy_hitter_error_bound(spark):
    rng = random.Random(3)
    # A long-tailed item popularity with one item holding a third of the weight.
    rows = [("hot", rng.randint(1, 5)) for _ in range(3000)]
    rows += [(f"i{int(rng.paretovariate(1.2)) % 5000}", rng.randint(1, 5)) for _ in range(6000)]
    df = spark.createDataFrame(rows, "item string, w int").repartition(6)
    k = 50
    est = {r["item"]: r["est"] for r in heavy_hitters(df, "item", "w", k).collect()}
    exact = {r["item"]: r["s"] for r in df.groupBy("item").agg(F.sum("w").alias("s")).collect()}
    total = sum(exact.values())
    for item, true in exact.items():
        e = est.get(item, 0.0)
        assert e <= true + 1e-9
        assert true - e <= total / (k + 1) + 1e-9
