"""Product trend by month on the ten-row ledger plus a few odd rows, checked by hand."""

from decimal import Decimal

from tests.ledger import LEDGER
from tillroll.operators import cleaning, trends
from tillroll.schemas import RAW_SCHEMA

# Made-up rows for the test: a month right after product A's first month, an
# undated line without a stock code, and a product whose previous month sold
# nothing.
EXTRA = [
    ("10", "A", "Mug", 5, "2021-02-10 00:00:00", 10.0, "1.0", "UK", "S1"),
    ("11", None, "Thing", 1, "not a date", 3.0, None, "UK", "S1"),
    ("12", "Z", "Free", 1, "2021-03-01 00:00:00", 0.0, "2.0", "FR", "S1"),
    ("13", "Z", "Free", 2, "2021-04-01 00:00:00", 5.0, "2.0", "FR", "S1"),
]


def test_product_monthly_trend(spark):
    lines = cleaning.clean_transactions(spark.createDataFrame(LEDGER + EXTRA, RAW_SCHEMA))
    got = {
        (r.stock_code, r.invoice_month): tuple(r)[2:]
        for r in trends.product_monthly_trend(lines).collect()
    }
    D = Decimal
    assert got == {
        ("A", "2021-01"): (D(100), 10, 1, 0, D(0), None, None),
        ("A", "2021-02"): (D(50), 5, 1, 0, D(0), D(100), D(-50)),
        # the gap month 2021-03 is not bridged to 2021-02
        ("A", "2021-04"): (D(300), 30, 2, 1, D(50), None, None),
        ("A", "2021-07"): (D(20), 2, 1, 0, D(0), None, None),
        ("B", "2021-01"): (D(50), 2, 1, 0, D(0), None, None),
        ("B", "2021-04"): (D(125), 5, 2, 0, D(0), None, None),
        # a return lowers revenue and units; the canceled line only counts in the rate
        ("B", "2021-07"): (D(-25), -1, 2, 1, D(50), None, None),
        (None, None): (D(3), 1, 1, 0, D(0), None, None),
        ("Z", "2021-03"): (D(0), 1, 1, 0, D(0), None, None),
        # the previous month exists but sold nothing, so there is no change rate
        ("Z", "2021-04"): (D(10), 2, 1, 0, D(0), D(0), None),
    }
