"""Subsets of staging lines used by the marts, and the as-of date.

Sales are lines that are not canceled; attributed lines are sales with a
customer id; valid customers are those with an attributed line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AsOf = dt.date | str | None


def is_sale() -> Column:
    return ~F.col("is_canceled")


def is_attributed() -> Column:
    return ~F.col("is_canceled") & F.col("customer_id").isNotNull()


def sales(lines: DataFrame) -> DataFrame:
    return lines.where(is_sale())


def attributed(lines: DataFrame) -> DataFrame:
    return lines.where(is_attributed())


def up_to(lines: DataFrame, as_of: AsOf) -> DataFrame:
    """Lines not dated after ``as_of``; undated lines stay. ``None`` keeps all."""
    if as_of is None:
        return lines
    day = F.lit(str(as_of)).cast("date")
    return lines.where(F.col("invoice_date").isNull() | (F.to_date("invoice_date") <= day))


def as_of_frame(lines: DataFrame, as_of: AsOf) -> DataFrame:
    """One row holding the as-of date: the given one, or the latest invoice day."""
    if as_of is None:
        return lines.agg(F.to_date(F.max("invoice_date")).alias("as_of"))
    return lines.sparkSession.range(1).select(F.lit(str(as_of)).cast("date").alias("as_of"))
