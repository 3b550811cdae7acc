"""How a month's revenue has changed since its books were closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import year_month
from tallyhouse.plans import silver
from tallyhouse.plans.reports import MONEY_SUM


def revenue_restatement(feed: DataFrame, close_day: int = 6) -> DataFrame:
    """Net revenue and lines per sales month, as known at its closing and now.

    A month closes at midnight UTC on ``close_day`` of the next one.  Every version of a transaction
    is looked at once, beside the versions just after and first before it: it stood at the closing of
    its own month if it had come by then and its successor had not.
    """
    versions = silver.latest_valid_transactions(feed, ["transaction_id", "received_at"])
    month, returned = F.trunc("transaction_date", "month"), F.col("status") == "Returned"
    closing = F.date_add(F.add_months("month", 1), close_day - 1).cast("timestamp")
    line = Window.partitionBy("transaction_id").orderBy(F.desc("received_at"))
    known = versions.select("transaction_id", "received_at", "total_amount", month.alias("month"), (~returned).alias("is_net")).select(
        "*", closing.alias("closing"), F.lag("received_at").over(line).alias("replaced_at"),
        F.first(F.when(F.col("is_net"), F.col("month"))).over(line).alias("net_month_now"),
        F.min("received_at").over(Window.partitionBy("transaction_id")).alias("first_received"))
    arrived, replaced = F.col("received_at") < F.col("closing"), F.coalesce(F.col("replaced_at") < F.col("closing"), F.lit(False))
    states = known.filter("is_net AND month IS NOT NULL").select(
        "*", (arrived & ~replaced).alias("at_close"), F.col("replaced_at").isNull().alias("now"))
    amount = lambda state: F.sum(F.when(F.col(state), F.col("total_amount")).otherwise(0)).cast(MONEY_SUM)
    return states.filter("at_close OR now").groupBy(year_month(F.col("month")).alias("year_month")).agg(
        amount("at_close").alias("revenue_at_close"), amount("now").alias("revenue_now"),
        F.count_if("at_close").alias("lines_at_close"), F.count_if("now").alias("lines_now"),
        F.count_if(F.col("now") & (F.col("first_received") >= F.col("closing"))).alias("late_lines"),
        F.count_if(F.col("at_close") & ~F.col("net_month_now").eqNullSafe(F.col("month"))).alias("withdrawn_lines"),
    ).select("year_month", "revenue_at_close", "revenue_now", (F.col("revenue_now") - F.col("revenue_at_close")).cast(MONEY_SUM).alias("revenue_change"),
             "lines_at_close", "lines_now", "late_lines", "withdrawn_lines")
