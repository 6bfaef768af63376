"""Money columns: fixed-point decimal(19,4) values and their sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
MONEY_SUM = T.DecimalType(38, 4)

# Sales tax applied by the price-with-tax function when no rate is given.
DEFAULT_TAX_RATE = "0.07"


def to_money(col: Column | str) -> Column:
    """Cast a number to money, decimal(19,4)."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def with_tax(price: Column, rate: str = DEFAULT_TAX_RATE) -> Column:
    """Price including tax, rounded half up to four places, as money.

    The rate is a decimal literal, so the product is exact before rounding.
    """
    factor = F.lit(1).cast(T.DecimalType(1, 0)) + F.expr(f"CAST({rate} AS DECIMAL(10,6))")
    return F.round(price * factor, 4).cast(MONEY)


def plain_mean(col: Column) -> Column:
    """Unweighted mean of a decimal column, as a double: exact sum, then one division."""
    return F.sum(col).cast("double") / F.count(col).cast("double")
