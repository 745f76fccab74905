"""Trend and season of each market's monthly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import money
from tillroll.operators.scope import sales
from tillroll.session import stored

MIN_MONTHS = 24


def market_seasonality(lines: DataFrame) -> DataFrame:
    """Each country's monthly revenue as a straight trend, an amount per calendar month, and the rest.

    Of all such splits this is the one with the least sum of squared rest. Its slope follows
    from how revenue moves within each calendar month from year to year; what is then left of
    the calendar months' means, less their own mean, is the season. The latest month only counts if
    it is complete, months without sales count as 0, and less than two years give no rows.
    """
    # One row per country and day, written once, as what follows reads it several times.
    dated = sales(lines).dropna(subset=["country", "invoice_date"]).groupBy("country", F.to_date("invoice_date").alias("day"))
    sold = stored(dated.agg(F.sum("line_revenue").alias("day_revenue"))).withColumn("month", F.trunc("day", "month"))
    span = sold.agg(F.min("month").alias("first"), F.max("day").alias("latest"))
    last = F.when(F.col("latest") == F.last_day("latest"), F.trunc("latest", "month")).otherwise(F.add_months(F.trunc("latest", "month"), -1))
    span = span.select("first", last.alias("last")).where(F.months_between("last", "first") + 1 >= MIN_MONTHS)
    per_month = sold.groupBy("country", "month").agg(F.sum("day_revenue").alias("revenue"))
    inside = per_month.join(F.broadcast(span), F.col("month").between(F.col("first"), F.col("last")))
    countries = inside.groupBy("country").agg(F.first("first").alias("first"), F.first("last").alias("last"))
    grid = countries.select("country", "first", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    filled = grid.join(per_month, ["country", "month"], "left").select(
        "country",
        "month",
        money(F.coalesce("revenue", F.lit(0))).alias("revenue"),
        F.months_between("month", "first").alias("t"),
        F.month("month").alias("calendar_month"),
    )

    alike, market = Window.partitionBy("country", "calendar_month"), Window.partitionBy("country")
    y = F.col("revenue").cast("double")
    means = filled.withColumns({"y": y, "mean_y": F.avg(y).over(alike), "mean_t": F.avg("t").over(alike), "years": F.count("t").over(alike)})
    moved = F.col("t") - F.col("mean_t")
    slope = F.sum(moved * (F.col("y") - F.col("mean_y"))).over(market) / F.sum(moved * moved).over(market)
    level = F.col("mean_y") - F.col("slope") * F.col("mean_t")
    # Each calendar month counts once for the level, however many years it has.
    start = F.sum(F.col("level") / F.col("years")).over(market) / 12
    fitted = means.withColumn("slope", slope).withColumn("level", level).withColumn("start", start)
    trend, season = F.col("start") + F.col("slope") * F.col("t"), F.col("level") - F.col("start")
    return fitted.select(
        "country",
        F.date_format("month", "yyyy-MM").alias("invoice_month"),
        "revenue",
        trend.alias("trend"),
        season.alias("season"),
        (F.col("y") - trend - season).alias("rest"),
    )
