"""Forecasts of units per product. All lines that tests add are made up."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import cleaning, demand
from tillroll.schemas import RAW_SCHEMA
from tillroll.session import stored


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame([("POST", "postage"), (None, "none")], "stock_code string, label string")


def lines_of(spark, rows):
    """Staging lines of (invoice, code, quantity, date)."""
    return cleaning.clean_transactions(spark.createDataFrame([(i, c, "x", q, d, 1.0, None, "UK", "S") for i, c, q, d in rows], RAW_SCHEMA))


def test_steady_sales_go_on(spark, codes):
    days = [str(dt.date(2021, 1, 1) + dt.timedelta(days=i)) + " 00:00:00" for i in range(800)]
    rows = [(str(i), code, units, day) for i, day in enumerate(days) for code, units in (("A", 1), ("B", 3), ("POST", 50))]
    rows += [("C1", "A", 900, days[5]), ("x", "A", -900, days[5]), ("y", None, 900, days[5]), ("z", "A", 900, None), ("w", "LATE", 1, days[-1])]
    lines = lines_of(spark, rows)
    assert {tuple(r) for r in demand.stock_demand_forecast(lines, codes).collect()} == {("A", 91, 91.0), ("B", 273, 273.0)}
    early = demand.stock_demand_forecast(lines, codes, start_date=days[120][:10]).collect()
    assert {tuple(r) for r in early} == {("A", 91, 91.0), ("B", 273, 273.0)}
    assert {r["actual_units"] for r in demand.stock_demand_forecast(lines, codes, start_date=days[-9][:10]).collect()} == {None}
    assert demand.stock_demand_forecast(lines.where("false"), codes).count() == 0


def test_forecast_is_near_and_ignores_later_lines(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    lines, codes = stored(jobs.staged_lines(spark, tables)), spark.read.parquet(f"{tables}/admin_codes.parquet")
    found = {r[0]: r for r in demand.stock_demand_forecast(lines, codes).collect()}
    sold = lines.where("not is_canceled and quantity > 0 and stock_code is not null").join(codes, "stock_code", "left_anti")
    start = sold.selectExpr("date_sub(to_date(max(invoice_date)), 91)").first()[0]
    ago = f"datediff(date'{start}', invoice_date)"
    plain = sold.groupBy("stock_code").agg(*(F.expr(f"coalesce(sum(quantity) filter (where {ago} between {a} and {a + 90}), 0)") for a in (-91, 0, 273)))
    plain = {r[0]: r[1:] for r in plain.where("stock_code is not null").collect() if r[0] in found}
    actual, recent, season = np.array([plain[x] for x in found]).T
    assert actual.tolist() == [r[1] for r in found.values()]
    error = np.abs(np.array([r[2] for r in found.values()]) - actual).sum()
    assert error <= 1.1 * min(np.abs(recent - actual).sum(), np.abs(season - actual).sum())
    changed = lines.where(f"to_date(invoice_date) <= date'{start}' or stock_code < '3'")
    assert {r[0]: r[2] for r in demand.stock_demand_forecast(changed, codes, start_date=start).collect()} == {i: r[2] for i, r in found.items()}
