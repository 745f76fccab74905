"""Calendar and customer dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY
from tillroll.functions.parsing import month_text
from tillroll.session import materialize

DIM_DATE_COLUMNS = ["date_key", "full_date", "year", "month", "month_name", "quarter", "year_month"]


def calendar_bounds(lines: DataFrame) -> DataFrame:
    """One row: dates of the earliest and latest non-NULL invoice."""
    return lines.agg(
        F.to_date(F.min("invoice_date")).alias("start"),
        F.to_date(F.max("invoice_date")).alias("end"),
    )


def dim_date(
    spark: SparkSession,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Missing bounds come from the invoice dates of ``lines``. The row count is
    the length of the calendar, not of the data, so one task generates it.
    """
    if start is None or end is None:
        if lines is None:
            raise ValueError("give start and end, or lines to take them from")
        bounds = calendar_bounds(lines)
        if start is not None:
            bounds = bounds.withColumn("start", F.lit(str(start)).cast("date"))
        if end is not None:
            bounds = bounds.withColumn("end", F.lit(str(end)).cast("date"))
    else:
        bounds = spark.range(1).select(
            F.lit(str(start)).cast("date").alias("start"), F.lit(str(end)).cast("date").alias("end")
        )
    days = bounds.where(F.col("start") <= F.col("end")).select(
        F.explode(F.sequence("start", "end", F.expr("interval 1 day"))).alias("full_date")
    )
    return calendar_rows(days)


def calendar_rows(days: DataFrame) -> DataFrame:
    d = F.col("full_date")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        month_text(d).alias("year_month"),
    )


def dim_customer(lines: DataFrame) -> DataFrame:
    """One row per identified customer over all its lines, canceled ones included.

    The main country is the most frequent non-NULL country of its lines, ties
    to the smallest. Orders count distinct non-canceled invoices.

    Lines are first reduced to one row per customer, country and invoice, kept
    in checkpoint storage, and both the countries and the totals come from it.
    """
    identified = lines.where(F.col("customer_id").isNotNull())
    invoices = materialize(
        identified.groupBy("customer_id", "country", "invoice_no").agg(
            F.min("invoice_date").alias("first_date"),
            F.max(~F.col("is_canceled")).alias("is_order"),
            F.sum("line_revenue").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    countries = invoices.where(F.col("country").isNotNull()).groupBy("customer_id", "country").agg(
        F.sum("lines").alias("lines")
    )
    main = countries.groupBy("customer_id").agg(
        F.min(F.struct(-F.col("lines"), F.col("country").alias("country"))).alias("most")
    )
    totals = invoices.groupBy("customer_id").agg(
        F.to_date(F.min("first_date")).alias("first_purchase_date"),
        F.count_distinct(F.when(F.col("is_order"), F.col("invoice_no"))).alias("total_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
    )
    per_customer = totals.join(main, "customer_id", "left").withColumn("primary_country", F.col("most.country"))
    return per_customer.select(
        "customer_id",
        "first_purchase_date",
        month_text(F.col("first_purchase_date")).alias("first_purchase_month"),
        "primary_country",
        "total_orders",
        "total_revenue",
        (F.col("total_orders") >= 2).alias("is_repeat_customer"),
    )
