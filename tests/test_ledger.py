"""Every mart, summary and cleaning count on the hand-checked ten-row ledger."""

import datetime as dt
from decimal import Decimal

import pytest

from tests.ledger import ledger
from tillroll.operators import cleaning, dimensions, marts, summaries


@pytest.fixture(scope="module")
def raw(spark):
    return ledger(spark)


@pytest.fixture(scope="module")
def lines(raw):
    return cleaning.clean_transactions(raw).cache()


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def d(text):
    return dt.date.fromisoformat(text)


def test_cleaning_summary(raw, lines):
    s = cleaning.cleaning_summary(raw, lines).first()
    assert (s.raw_input_rows, s.duplicate_rows_removed, s.clean_output_rows) == (10, 1, 9)
    assert s.customer_level_rows == 8
    assert (s.canceled_invoice_lines, s.return_lines, s.missing_description_after_fill) == (2, 3, 0)


def test_dim_customer(lines):
    dim = {r.customer_id: r for r in dimensions.dim_customer(lines).collect()}
    assert len(dim) == 5
    assert dim["1"].total_revenue == Decimal("390")
    assert dim["3"].primary_country == "DE"
    assert (dim["5"].total_orders, dim["5"].total_revenue) == (0, Decimal("-50"))


def test_executive_kpis(lines):
    k = {r.kpi_name: r.kpi_value for r in marts.executive_kpis(lines).collect()}
    assert k["total_revenue"] == Decimal("570")
    assert k["total_revenue_customer_attributed"] == Decimal("545")
    assert (k["total_orders"], k["total_customers"]) == (6, 4)
    assert k["average_order_value"] == Decimal("90.8333")
    assert k["revenue_per_customer"] == Decimal("136.25")
    assert (k["repeat_purchase_rate"], k["one_time_buyer_rate"]) == (50, 50)
    assert k["cancellation_line_rate"] == Decimal("22.2222")


def test_monthly_revenue(lines):
    assert rows(marts.monthly_revenue(lines), ["invoice_month"]) == [
        ("2021-01", 150, 2, 2, 150, 0),
        ("2021-04", 400, 2, 2, 100, 300),
        ("2021-07", -5, 2, 2, 20, -25),
    ]


def test_customer_orders(lines):
    assert rows(marts.customer_orders(lines), ["customer_id"]) == [
        ("1", 2, 400, d("2021-01-05"), d("2021-04-02"), True),
        ("2", 1, 50, d("2021-01-20"), d("2021-01-20"), False),
        ("3", 2, 75, d("2021-04-15"), d("2021-07-01"), True),
        ("4", 1, 20, d("2021-07-31"), d("2021-07-31"), False),
    ]


def test_cohort_retention(lines):
    assert rows(marts.cohort_retention(lines), ["cohort_month", "activity_month"]) == [
        ("2021-01", "2021-01", 0, 2, 2, 100, 150, 100),
        ("2021-01", "2021-04", 3, 2, 1, 50, 300, 200),
        ("2021-04", "2021-04", 0, 1, 1, 100, 100, 100),
        ("2021-04", "2021-07", 3, 1, 1, 100, -25, -25),
        ("2021-07", "2021-07", 0, 1, 1, 100, 20, 100),
    ]


def test_customer_rfm(lines):
    assert rows(marts.customer_rfm(lines), ["customer_id"]) == [
        ("1", 120, 2, 400, 2, 3, 4, "234", "At Risk"),
        ("2", 192, 1, 50, 1, 1, 2, "112", "Hibernating"),
        ("3", 30, 2, 75, 3, 4, 3, "343", "Others"),
        ("4", 0, 1, 20, 4, 2, 1, "421", "New Customers"),
    ]


def test_revenue_at_risk(lines):
    assert rows(marts.revenue_at_risk(lines), ["customer_id"]) == [
        ("1", d("2021-04-02"), 120, 400, "120d", 40),
    ]


def test_product_and_country(lines):
    assert rows(marts.product_performance(lines), ["stock_code"]) == [
        ("A", "Mug", 420, 42, 25),
        ("B", "Unknown", 150, 6, 20),
    ]
    assert rows(marts.country_performance(lines), ["country"]) == [
        ("DE", 100, 1, 1),
        ("FR", 25, 2, 2),
        ("UK", 445, 3, 2),
    ]


def test_summaries(lines):
    cohorts = summaries.cohort_summary(marts.cohort_retention(lines)).first()
    assert tuple(cohorts) == (5, 3, Decimal("75"), Decimal("87.5"))
    shares = rows(summaries.revenue_concentration(marts.customer_orders(lines)), ["cut"])
    assert [r[2] for r in shares] == [Decimal("73.3945"), Decimal("73.3945")]
    guests = summaries.guest_revenue(lines).first()
    assert (guests.guest_lines, guests.guest_revenue) == (1, Decimal("25"))


def test_custom_segment_rules(lines):
    rules = [("Best", lambda r, f, m: r >= 4)]
    segments = {r.customer_id: r.customer_segment for r in marts.customer_rfm(lines, rules=rules).collect()}
    assert segments == {"1": "Others", "2": "Others", "3": "Others", "4": "Best"}
