"""Money and rate arithmetic in exact decimals.

Money is ``decimal(22,4)``. Ratios narrow both operands to that type before
dividing, so Spark keeps enough scale for a correct half-up rounding to four
places, and a zero denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(22,4)"


def money(col: Column) -> Column:
    return col.cast(MONEY)


def round_money(col: Column, places: int = 4) -> Column:
    """Round half away from zero and cast to the money type."""
    return F.round(col, places).cast(MONEY)


def ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """``numerator * scale / denominator`` rounded half away from zero to 4 places.

    NULL when the denominator is zero or NULL.
    """
    num = numerator.cast(MONEY) * F.lit(scale).cast("decimal(6,0)")
    den = denominator.cast(MONEY)
    return F.round(F.try_divide(num.cast("decimal(28,4)"), den), 4).cast(MONEY)


def percent(numerator: Column, denominator: Column) -> Column:
    """Share as a percentage, 4 decimals, NULL on a zero denominator."""
    return ratio(numerator, denominator, 100)


def mean(total: Column, count: Column) -> Column:
    """Exact mean from a sum and a count, 4 decimals; NULL over no rows."""
    return ratio(total, count, 1)
