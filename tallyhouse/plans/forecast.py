"""Monthly demand forecast of net units per product category.

Spark aggregates the sales lines to one row per (category, month) first, so
each category's history is one row per month however many lines it has.
Each category's series is then fitted in ``applyInPandas`` with a least
squares model of a linear trend plus month-of-year effects (a plain trend
when under two years of history), and projected ``horizon`` months past the
last month of sales.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import months_index
from tallyhouse.plans.reports import net

FORECAST_SCHEMA = ("category string, forecast_month string, forecast_units double, "
                   "history_months int, method string")

# The functions below run in Python workers; ship them with each task so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def monthly_units(silver_txn: DataFrame, products: DataFrame) -> DataFrame:
    """Net units per (category, month index) over lines with a known product and date."""
    rows = (net(silver_txn).filter(F.col("transaction_date").isNotNull())
            .join(products.select("product_id", "category"), "product_id"))
    return (rows.groupBy("category", months_index(F.col("transaction_date")).alias("month_idx"))
            .agg(F.sum("quantity").cast("double").alias("units")))


def _month_label(idx: int) -> str:
    year, month = divmod(idx - 1, 12)
    return f"{year:04d}-{month + 1:02d}"


def fit_and_project(history: pd.DataFrame, last_idx: int, horizon: int) -> pd.DataFrame:
    """Fit one category's monthly series and project the following months."""
    category = history["category"].iloc[0]
    first = int(history["month_idx"].min())
    months = np.arange(first, last_idx + 1)
    units = (history.set_index("month_idx")["units"].reindex(months, fill_value=0.0)
             .to_numpy(dtype=float))
    future = np.arange(last_idx + 1, last_idx + 1 + horizon)

    def design(idx: np.ndarray, seasonal: bool) -> np.ndarray:
        cols = [np.ones(len(idx)), (idx - first).astype(float)]
        if seasonal:
            cols += [((idx - 1) % 12 == m).astype(float) for m in range(1, 12)]
        return np.column_stack(cols)

    seasonal = len(months) >= 24
    method = "trend_seasonal" if seasonal else "trend"
    if len(months) >= 3:
        coef, *_ = np.linalg.lstsq(design(months, seasonal), units, rcond=None)
        projected = design(future, seasonal) @ coef
    else:
        method = "mean"
        projected = np.full(horizon, units.mean())
    return pd.DataFrame({
        "category": category,
        "forecast_month": [_month_label(int(i)) for i in future],
        "forecast_units": np.clip(projected, 0.0, None),
        "history_months": len(months),
        "method": method,
    })


def forecast_category_units(monthly: DataFrame, horizon: int = 3,
                            last_month_idx: int | None = None) -> DataFrame:
    """Forecast ``horizon`` months of units per category after the last month of sales."""
    if last_month_idx is None:
        last_month_idx = monthly.agg(F.max("month_idx")).first()[0]
    if last_month_idx is None:
        return monthly.limit(0).select(*[F.lit(None).cast(t).alias(n) for n, t in (
            f.split() for f in FORECAST_SCHEMA.split(", "))])
    last = int(last_month_idx)
    return (monthly.filter(F.col("month_idx") <= last)
            .groupBy("category")
            .applyInPandas(lambda pdf: fit_and_project(pdf, last, horizon), FORECAST_SCHEMA))
