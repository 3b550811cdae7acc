"""Bounded-memory heavy hitters.

``heavy_hitters`` keeps a weighted Misra-Gries summary of at most ``k``
counters per partition, built batch by batch from Arrow record batches, and
ships only those summaries through the shuffle.  Summaries merge by adding
counters, so the estimate of every item is an undercount by at most
``total_weight / (k + 1)``, however the rows are spread over partitions.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions below run in Python workers; ship them with each task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest counter and drop non-positive ones."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def heavy_hitters(df: DataFrame, item: str, weight: str, k: int = 1000) -> DataFrame:
    """(item, est) estimates for the items that survive the summaries.

    Each estimate ``est`` satisfies ``true - total/(k+1) <= est <= true``.
    """
    out_schema = f"{item} string, est double"

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="float64")
        for pdf in batches:
            batch = pdf.groupby(item)[weight].sum().astype("float64")
            counts = _prune(counts.add(batch, fill_value=0.0), k)
        yield pd.DataFrame({item: counts.index.astype(str), "est": counts.values})

    partial = df.select(F.col(item).cast("string").alias(item),
                        F.col(weight).cast("double").alias(weight)) \
        .filter(F.col(item).isNotNull() & F.col(weight).isNotNull()) \
        .mapInPandas(summarize, out_schema)
    return partial.groupBy(item).agg(F.sum("est").alias("est"))
