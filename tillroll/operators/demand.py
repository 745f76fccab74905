"""How many units of each product the next quarter will take."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.scope import AsOf
from tillroll.session import stored

YEAR = 364
PAST_DATES, PAST_DAYS = 4, 30
#: Periods whose shares of all units are mixed, in quarters, and levels that the mix is scaled by.
PERIODS = ("recent", "year", "season")
MIXES = [(a / 4, b / 4, (4 - a - b) / 4) for a in range(5) for b in range(5 - a)]
LEVELS = (0.6, 0.7, 0.8, 0.9, 1.0, 1.1)


def products_on(sold: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """Units of each product known on each date, by period, and those of the horizon that followed (``next``)."""
    at = F.explode(F.array(*map(F.lit, dates)).cast("array<date>")).alias("at")
    ago = F.datediff("at", "day")
    rows = sold.select("*", at).where(ago >= -horizon)

    def units(first: int, end: int) -> Column:
        return F.coalesce(F.sum(F.when((ago >= first) & (ago < end), F.col("units"))), F.lit(0))

    return rows.groupBy("at", "stock_code").agg(
        F.max(ago >= 0).alias("known"),
        units(0, horizon).alias("recent"),
        units(0, YEAR).alias("year"),
        units(max(YEAR - horizon, 0), YEAR).alias("season"),
        units(YEAR, YEAR + horizon).alias("before_season"),
        units(-horizon, 0).alias("next"),
    ).where("known")


def _with_shares(products: DataFrame, since: dt.date) -> DataFrame:
    """Add each product's share of a date's units by period, and the total that the date's season leads to expect.

    From ``since`` on, the lines reach back far enough to compare a year ago.
    """
    totals = products.groupBy("at").agg(*(F.sum(x).cast("double").alias(f"all_{x}") for x in (*PERIODS, "before_season")))
    growth = F.when((F.col("at") >= F.lit(since)) & (F.col("all_season") > 0) & (F.col("all_before_season") > 0), F.col("all_season") / F.col("all_before_season")).otherwise(1.0)
    shares = {f"share_{x}": F.when(F.col(f"all_{x}") > 0, F.col(x) / F.col(f"all_{x}")).otherwise(0.0) for x in PERIODS}
    return products.join(F.broadcast(totals), "at").withColumns({"total": F.col("all_recent") * growth, **shares})


def _forecast(mix: tuple[float, ...], level: float) -> Column:
    return F.col("total") * level * sum((F.col(f"share_{x}") * part for x, part in zip(PERIODS, mix)), F.lit(0.0))


def stock_demand_forecast(lines: DataFrame, admin_codes: DataFrame, horizon: int = 91, start_date: AsOf = None) -> DataFrame:
    """Units of each product expected in the ``horizon`` days after ``start_date``, beside those sold.

    All products together are expected to change from the last horizon as they did a year ago.
    That total is dealt by a mix of each product's shares of the last horizon, the last year and the
    same season a year ago. The mix and its level are those with the least absolute error on up to
    four earlier dates, whose following horizon had ended by ``start_date``. With less than a year
    and a horizon of history before them, the last horizon and the last year count alike.
    Products first sold after ``start_date`` have no row; nothing dated later takes part in a forecast.
    """
    sold = lines.where("not is_canceled and quantity > 0 and stock_code is not null and invoice_date is not null")
    sold = sold.join(admin_codes.select("stock_code").dropna(), "stock_code", "left_anti")
    sold = stored(sold.groupBy("stock_code", F.to_date("invoice_date").alias("day")).agg(F.sum("quantity").alias("units")))
    earliest, latest = sold.agg(F.min("day"), F.max("day")).first()
    if latest is None:
        return lines.sparkSession.createDataFrame([], "stock_code string, actual_units bigint, forecast_units double")
    start = latest - dt.timedelta(days=horizon) if start_date is None else dt.date.fromisoformat(str(start_date))

    mix, level = (0.5, 0.5, 0.0), 1.0
    past = [start - dt.timedelta(days=horizon + PAST_DAYS * i) for i in range(PAST_DATES)]
    since = earliest + dt.timedelta(days=YEAR + horizon - 1)
    past = [d for d in past if d >= since]
    if past:
        # Whole hundredths add up to the same sum in any order.
        choices = [(m, x) for m in MIXES for x in LEVELS]
        errors = [F.sum(F.round(F.abs(_forecast(*c) - F.col("next")) * 100).cast("long")) for c in choices]
        measured = _with_shares(stored(products_on(sold, past, horizon)), since).agg(F.array(*errors)).first()[0]
        if measured[0] is not None:
            mix, level = choices[measured.index(min(measured))]
    ended = F.lit(start + dt.timedelta(days=horizon) <= latest)
    return _with_shares(products_on(sold, [start], horizon), since).select(
        "stock_code", F.when(ended, F.col("next")).alias("actual_units"), F.round(_forecast(mix, level), 6).alias("forecast_units")
    )
