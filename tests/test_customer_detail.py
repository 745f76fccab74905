"""Cancellations, bundles, e-mails, weekly history, outlook and seasons. All lines that tests add are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.ledger import ledger
from tests.oracle import compare
from tillroll import jobs
from tillroll.operators import baskets, baskets_sql, cleaning, history, marts, outlook, seasons
from tillroll.schemas import RAW_SCHEMA
from tillroll.session import stored


def lines_of(spark, rows):
    """Staging lines of (invoice, code, quantity, date, price, customer, country)."""
    raw = [(i, c, "x", q, d, p, cust, land, "S") for i, c, q, d, p, cust, land in rows]
    return cleaning.clean_transactions(spark.createDataFrame(raw, RAW_SCHEMA))


@pytest.fixture(scope="module")
def small_lines(spark, data_dir):
    return stored(jobs.staged_lines(spark, f"{data_dir}/sf0.01"))


@pytest.mark.parametrize("name", ["country_bundles", "post_purchase_emails"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_baskets_equal_sql(spark, data_dir, name, folder):
    tables = f"{data_dir}/{folder}"
    compare(getattr(jobs, name)(spark, tables), getattr(baskets_sql, f"{name.upper()}_SQL"), tables)


def test_buyer_of_all_best_sellers_gets_the_next(spark):
    rows = [(f"{i}", f"P{i}", 1, "2023-01-01 00:00:00", 100.0 - i, "9", "UK") for i in range(8)]
    rows += [("50", f"P{i}", 1, "2023-01-05 00:00:00", 0.0, "1", "UK") for i in range(5)]
    rows += [("51", "P7", 1, "2023-01-06 00:00:00", 0.0, "2", "UK"), ("C52", "P0", -1, "2023-01-06 00:00:00", 0.0, "2", "UK")]
    codes = spark.createDataFrame([("P5", "x"), (None, "y")], "stock_code string, label string")
    found = baskets.post_purchase_emails(lines_of(spark, rows), codes, days=[14])
    assert {r["customer_id"]: r["offers"] for r in found.collect()} == {"1": ["P6", "P7"], "2": ["P0", "P1", "P2"]}


def test_weekly_review_equals_the_marts_of_each_date(spark, small_lines):
    review = stored(history.weekly_customer_review(small_lines))
    dates = sorted(r[0] for r in review.select("as_of_date").distinct().collect())
    for as_of in (dates[-1], dates[30]):
        risk = marts.revenue_at_risk(small_lines, as_of)
        tiers = [F.count_if(F.col("inactivity_window") == x) for x in ("90d", "120d", "180d")]
        wanted = marts.customer_rfm(small_lines, as_of).join(risk, "customer_id", "left").groupBy("customer_segment").agg(
            F.count(F.lit(1)), *tiers, F.coalesce(F.sum("historical_revenue"), F.lit(0)).cast("decimal(22,4)")
        )
        found = review.where(F.col("as_of_date") == as_of).drop("as_of_date")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.collect()))
    undated = ledger(spark).withColumn("invoice_date", F.lit(None).cast("string"))
    assert history.weekly_customer_review(cleaning.clean_transactions(undated)).count() == 0


def likelier(scores, bought):
    """Chance that a customer who bought has the higher score; ties count half."""
    yes, no = (np.array([s for s, b in zip(scores, bought) if b == kind]) for kind in (True, False))
    return ((yes[:, None] > no).mean() + (yes[:, None] >= no).mean()) / 2


def test_propensity_ranks_buyers_first_and_ignores_the_future(spark, small_lines):
    found = {r[0]: r for r in outlook.repurchase_propensity(small_lines).collect()}
    score_date = small_lines.where("NOT is_canceled AND customer_id IS NOT NULL").agg(F.date_sub(F.to_date(F.max("invoice_date")), 90)).first()[0]
    orders = dict(map(tuple, marts.customer_orders(small_lines.where(F.to_date("invoice_date") <= score_date)).select("customer_id", "total_orders").collect()))
    assert found.keys() == orders.keys()
    bought = [r[1] for r in found.values()]
    assert likelier([r[2] for r in found.values()], bought) >= 0.02 + likelier([orders[i] for i in found], bought)
    later = F.to_date("invoice_date") > score_date
    changed = small_lines.where(~later | (F.col("customer_id") < "3"))
    again = {r[0]: r for r in outlook.repurchase_propensity(changed, score_date=score_date).collect()}
    assert {i: r[2] for i, r in again.items()} == {i: r[2] for i, r in found.items()}
    cut = outlook.repurchase_propensity(small_lines.where(~later), score_date=score_date).collect()
    assert {r[1] for r in cut} == {None}


def test_lifetime_value_beats_the_past_rate(small_lines):
    rows = outlook.customer_lifetime_value(small_lines).collect()
    sold = small_lines.where("NOT is_canceled AND customer_id IS NOT NULL AND invoice_no IS NOT NULL AND invoice_date IS NOT NULL")
    score_date = sold.agg(F.date_sub(F.to_date(F.max("invoice_date")), 182)).first()[0]
    first = sold.where(F.to_date("invoice_date") <= score_date).groupBy("customer_id").agg(F.datediff(F.lit(score_date), F.min("invoice_date")), F.sum("line_revenue"))
    age, revenue = ({r[0]: float(r[i] or 0) for r in first.collect()} for i in (1, 2))
    rate = [r["orders"] * 182 / max(age[r["customer_id"]], 90) for r in rows]
    actual, expected = ([r[c] for r in rows] for c in ("actual_orders", "expected_orders"))
    assert np.abs(np.subtract(expected, actual)).mean() <= 0.97 * np.abs(np.subtract(rate, actual)).mean()
    assert 0.5 <= sum(expected) / sum(actual) <= 1.5 and min(expected) >= 0
    assert all(abs(r["expected_revenue"] - r["expected_orders"] * revenue[r["customer_id"]] / r["orders"]) < 1e-6 * (1 + abs(r["expected_revenue"])) for r in rows)


def test_short_pasts_still_give_estimates(spark):
    lines = cleaning.clean_transactions(ledger(spark))
    assert all(r["probability"] is not None for r in outlook.repurchase_propensity(lines).collect())
    assert all(r["expected_orders"] is not None for r in outlook.customer_lifetime_value(lines, score_date="2021-04-30").collect())
    assert outlook.repurchase_propensity(lines.where("false")).count() == outlook.customer_lifetime_value(lines.where("false")).count() == 0


def test_planted_trend_and_season_are_recovered(spark):
    season = np.array([5, -3, 0, 2, -4, 0, 1, 1, -2, 0, -10, 10])
    months = [(2020 + (t + 2) // 12, (t + 2) % 12 + 1) for t in range(31)]
    revenue = [100 + 7 * t + season[m - 1] for t, (_, m) in enumerate(months)]
    rows = [(f"{t}", "A", 1, f"{y}-{m:02d}-05 00:00:00", float(v), None, "UK") for t, ((y, m), v) in enumerate(zip(months, revenue))]
    gaps = [("70", "A", 1, "2020-03-01 00:00:00", 24.0, None, "FR"), ("71", "A", 1, "2022-10-03 00:00:00", 9.0, None, "FR"), ("72", "A", 1, "2022-10-03 00:00:00", 9.0, None, "DE")]
    found = seasons.market_seasonality(lines_of(spark, rows + gaps)).collect()
    uk = sorted((r for r in found if r["country"] == "UK"), key=lambda r: r["invoice_month"])
    assert len(uk) == 31 and {r["country"] for r in found} == {"UK", "FR"}
    assert np.allclose([r["trend"] for r in uk], [100 + 7 * t for t in range(31)])
    assert np.allclose([r["season"] for r in uk], [season[m - 1] for _, m in months]) and np.allclose([r["rest"] for r in uk], 0)
    fr = sorted((r for r in found if r["country"] == "FR"), key=lambda r: r["invoice_month"])
    design = np.array([[1, t, *(float(m == k) - float(m == 12) for k in range(1, 12))] for t, (_, m) in enumerate(months)])
    fit = design @ np.linalg.lstsq(design, np.array([24.0] + [0.0] * 30), rcond=None)[0]
    assert np.allclose([r["trend"] + r["season"] for r in fr], fit)
    assert seasons.market_seasonality(lines_of(spark, rows[:23])).count() == 0


def test_seasonality_reads_the_lines_once(spark, scratch_dir):
    rows = [(f"{t}", "A", 1, f"{2020 + t // 12}-{t % 12 + 1:02d}-28 10:00:00", 1.0, "1", "UK") for t in range(30)]
    lines_of(spark, rows).write.parquet(f"{scratch_dir}/lines")
    found = seasons.market_seasonality(spark.read.parquet(f"{scratch_dir}/lines"))
    assert found.count() == 29 and not any(f"{scratch_dir}/lines" in name for name in found.inputFiles())
