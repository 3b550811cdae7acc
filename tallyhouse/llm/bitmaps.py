"""A bitmap of fixed size that tells most numbers outside a set from those in it."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILTER_BITS = 1 << 26


def key_bitmap(keys: DataFrame) -> Broadcast:
    """The bitmap of all ``key`` values, shared with the tasks; over very many keys it only stops excluding anything."""
    place = F.pmod("key", F.lit(FILTER_BITS)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, "u1")
    for row in rows:
        start = (row.bucket - 1) * 4096
        bits[start:start + len(row.bits)] = np.frombuffer(bytes(row.bits), "u1")
    return keys.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """True for every number in the set, and for few others."""
    place = numbers % FILTER_BITS
    return (bits[place >> 3] >> (place & 7) & 1).astype(bool)


def column_test(bits: Broadcast):
    """``may_hold`` as a function of a column."""
    @F.pandas_udf("boolean")
    def test(column: pd.Series) -> pd.Series:
        return pd.Series(may_hold(bits.value, column.to_numpy("i8")))

    return test


def possible(keys: DataFrame):
    """A test for a column of numbers that is true for all ``key`` values of ``keys`` and few others."""
    return column_test(key_bitmap(keys))
