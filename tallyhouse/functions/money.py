"""Money and margin expressions, computed in decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Price tier boundaries: below the first is Budget, below the second Mid-Range.
BUDGET_BELOW = 50
MID_RANGE_BELOW = 300


def line_amount(*factors: Column) -> Column:
    """Product of the factors rounded half-up to cents, as decimal(12,2)."""
    product = factors[0]
    for f in factors[1:]:
        product = product * f
    return F.round(product, 2).try_cast(DecimalType(12, 2))


def gross_revenue(quantity: Column, unit_price: Column) -> Column:
    return line_amount(quantity, unit_price)


def discount_amount(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """Quantity x price x discount, where the discount is a fraction (0.10 is 10%)."""
    return line_amount(quantity, unit_price, discount_pct)


def gross_margin_pct(price: Column, cost: Column) -> Column:
    """(price - cost) / price x 100, half-up to 2 places; NULL for a zero price."""
    ratio = F.try_divide((price - cost) * F.lit(100), price)
    return F.round(ratio, 2).try_cast(DecimalType(18, 2))


def price_tier(price: Column) -> Column:
    """Budget below 50, Mid-Range below 300, otherwise (NULL included) Premium."""
    return (F.when(price < BUDGET_BELOW, F.lit("Budget"))
            .when(price < MID_RANGE_BELOW, F.lit("Mid-Range"))
            .otherwise(F.lit("Premium")))
