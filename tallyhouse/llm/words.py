"""What counts as a word, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but space, tab, line feed, vertical tab, form
# feed and carriage return.  ``bytes.split()`` cuts at exactly these six.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The text, with NULL read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def bound_batches(spark: SparkSession) -> None:
    """Hand long texts to Python in batches of a few megabytes, so that memory does not follow their length."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")
