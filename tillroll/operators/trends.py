"""Month-by-month product trends, built from staging lines.

Lines are reduced to one row per stock code and month before anything else,
so the shuffle carries products x months rows, not lines, and a product with
a large share of all lines is combined map-side in every task. The month-over-
month comparison is a window per stock code over those few monthly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money, percent
from tillroll.operators.scope import is_sale


def _previous_month(month_text) -> F.Column:
    """The calendar month before a ``yyyy-MM`` month, in the same form."""
    return F.date_format(F.add_months(F.to_date(month_text, "yyyy-MM"), -1), "yyyy-MM")


def product_monthly_trend(lines: DataFrame) -> DataFrame:
    """Per stock code and invoice month: sales revenue and units, lines, canceled
    lines and their rate, and the change of revenue against the calendar month
    before.

    ``previous_month_revenue`` is the product's sales revenue in the calendar
    month just before, NULL when the product has no lines in that month (a gap
    month is not compared with an older one). ``revenue_change_pct`` is the
    change as a percentage of it, NULL when it is NULL or zero. Undated lines
    form their own month (NULL) with no comparison; a NULL stock code is one
    product.
    """
    per_month = lines.groupBy("stock_code", "invoice_month").agg(
        money(F.coalesce(F.sum(F.when(is_sale(), F.col("line_revenue"))), F.lit(0))).alias("total_revenue"),
        F.coalesce(F.sum(F.when(is_sale(), F.col("quantity"))), F.lit(0)).cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if("is_canceled").alias("canceled_lines"),
    )
    by_product = Window.partitionBy("stock_code").orderBy("invoice_month")
    before = F.lag("invoice_month").over(by_product)
    previous = F.when(
        F.col("invoice_month").isNotNull() & (before == _previous_month(F.col("invoice_month"))),
        F.lag("total_revenue").over(by_product),
    )
    return per_month.select(
        "stock_code",
        "invoice_month",
        "total_revenue",
        "total_quantity",
        "total_lines",
        "canceled_lines",
        percent(F.col("canceled_lines"), F.col("total_lines")).alias("cancellation_rate"),
        previous.alias("previous_month_revenue"),
    ).withColumn(
        "revenue_change_pct",
        F.when(
            F.col("previous_month_revenue") > 0,
            percent(F.col("total_revenue") - F.col("previous_month_revenue"), F.col("previous_month_revenue")),
        ),
    )
