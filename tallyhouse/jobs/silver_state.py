"""The silver transactions' latest versions, kept by sales month and upserted.

New versions are merged only with the months they touch: their own and those
that hold the versions they replace.  What an upsert writes therefore follows
its new rows and not the length of the history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import keep_first_of_resent, with_possible
from tallyhouse.plans import silver
from tallyhouse.sources.cells import CellTable
from tallyhouse.sources.feeds import feed_schema


def sales_month() -> Column:
    """``yyyy-MM`` of the sale, or ``undated``."""
    return F.coalesce(F.date_format("transaction_date", "yyyy-MM"), F.lit("undated"))


class SilverState:
    """Latest valid version of every transaction, with the raw text that breaks ties between versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = CellTable(spark, root, sales_month())
        feed = spark.createDataFrame([], feed_schema("transaction_feed"))
        self.schema = silver.valid_typed_transactions(feed).schema

    def rows(self, months: list[str] | None = None, before: str | None = None) -> DataFrame:
        return self.table.read(self.schema, months, before)

    def months_with(self, keys: dict[str, DataFrame], before: str | None = None) -> dict[str, set[str]]:
        """For each column name, the months that hold one of the values in its one-column table."""
        rows = self.rows(before=before).withColumn("month", sales_month())
        found = [with_possible(rows.select(column, "month"), column, values, "_possible").filter("_possible")
                 .join(values.distinct(), column, "left_semi").select(F.lit(column).alias("column"), "month")
                 for column, values in keys.items()]
        months: dict[str, set[str]] = {column: set() for column in keys}
        for row in reduce(DataFrame.unionByName, found).distinct().collect():
            months[row.column].add(row.month)
        return months

    def upsert(self, valid: DataFrame, tag: str, replaced: set[str] | None = None, gather: bool = True) -> set[str]:
        """Merge stored ``valid`` rows into the state as run ``tag``; returns the months written.

        ``replaced`` names the months that hold earlier versions, if already known.  The latest
        received version wins whatever the order of runs, so a repeated run changes nothing.
        """
        if replaced is None:
            replaced = self.months_with({"transaction_id": valid.select("transaction_id")}, tag)["transaction_id"]
        own = {r.month for r in valid.select(sales_month().alias("month")).distinct().collect()}
        months = own | replaced
        merged = self.rows(sorted(months), tag).unionByName(valid)
        self.table.replace(keep_first_of_resent(merged, ["transaction_id"], silver.transaction_version_order()), months, tag, gather)
        return months
