"""Reading feed files that land as CSV with a header row.

Feeds are read with every business column as text, so nothing is lost or
guessed at ingestion (``14:30:05`` would otherwise be inferred as a
timestamp of today); typing happens in silver.  Lineage comes from the
file itself: ``source_file`` is the file name and ``received_at`` its
modification time, both read from Spark's per-file metadata column.

A delivery that carries its lineage as columns comes in an exact form, which
gives back every value as it was: NULL is an empty field, the empty text a
quoted one, quotes are doubled, and nothing else is escaped or trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.sources.feeds import FEED_COLUMNS, LINEAGE_COLUMNS, all_columns

EXACT = {"header": True, "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n", "encoding": "UTF-8",
         "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Stands for NULL while a file is parsed.  Unicode keeps this code point out of all texts for exchange.
NO_VALUE = "\uffff"
# A file with line breaks inside values is read by one task.
FILE_ROWS = 1_000_000
ARRIVAL = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, column types inferred from the values (an extra pass over the data)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV with a header read under the caller's schema.

    The header must name the schema's columns in order; a reordered or
    renamed file fails instead of binding columns by position.
    """
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=False)


def read_feed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One feed's CSV files as text columns in feed order, with file lineage."""
    text = StructType([StructField(c, StringType()) for c in FEED_COLUMNS[name]])
    df = read_csv_typed(spark, path, text)
    return df.select(*FEED_COLUMNS[name],
                     F.col("_metadata.file_name").alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("received_at"))


def write_exact_csv(feed: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write a feed with its lineage in the exact form, gzipped, at most ``file_rows`` rows to a file.

    A file is read by one task in any case, so compressing it costs no parallel work.
    """
    rows = feed.withColumn("received_at", F.date_format("received_at", ARRIVAL))
    rows.write.mode("overwrite").options(**EXACT, compression="gzip", maxRecordsPerFile=file_rows).csv(path)


def read_exact_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed's files ``<folder>/<name>.csv`` in the exact form, with the columns and types of the feed.

    A file with other columns, or with a row that does not fit them, fails.
    """
    text = StructType([StructField(c, StringType()) for c in all_columns(name)])
    rows = spark.read.options(**EXACT, multiLine=True, nullValue=NO_VALUE, enforceSchema=False, mode="FAILFAST") \
        .schema(text).csv(f"{folder.rstrip('/')}/{name}.csv")
    return rows.select(*FEED_COLUMNS[name], LINEAGE_COLUMNS[0], F.to_timestamp("received_at", ARRIVAL).alias("received_at"))
