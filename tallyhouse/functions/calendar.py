"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday; NULL for a NULL date."""
    return F.dayofweek(date).isin(1, 7)


def date_key(date: Column) -> Column:
    """Integer key such as 20230115."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def year_month(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def year_quarter(date: Column) -> Column:
    return F.concat(F.year(date).cast("string"), F.lit("-Q"), F.quarter(date).cast("string"))


def months_index(date: Column) -> Column:
    """Months since year 0, for month arithmetic between dates."""
    return F.year(date) * 12 + F.month(date)
