"""A ten-row ledger of raw lines that exercises every mart rule by hand.

The rows are made up for the tests. Times are midnight and the latest
invoice day, 2021-07-31, is the as-of date.
"""

from tillroll.schemas import RAW_SCHEMA

LEDGER = [
    # first purchase, and its exact duplicate
    ("1", "A", "Mug", 10, "2021-01-05 00:00:00", 10.0, "1.0", "UK", "S1"),
    ("1", "A", "Mug", 10, "2021-01-05 00:00:00", 10.0, "1.0", "UK", "S1"),
    # one-time buyer
    ("2", "B", "Lamp", 2, "2021-01-20 00:00:00", 25.0, "2.0", "FR", "S1"),
    # idle for exactly 120 days at the as-of date
    ("3", "A", "Mug", 30, "2021-04-02 00:00:00", 10.0, "1.0", "UK", "S1"),
    # a cancellation, which must not change recency
    ("C4", "A", "Mug", -1, "2021-04-03 00:00:00", 10.0, "1.0", "UK", "S1"),
    # a guest line without description
    ("5", "B", None, 1, "2021-04-10 00:00:00", 25.0, None, "UK", "S1"),
    # second cohort
    ("6", "B", "Lamp", 4, "2021-04-15 00:00:00", 25.0, "3.0", "DE", "S1"),
    # a return that is not canceled; ties customer 3's countries
    ("7", "B", "Lamp", -1, "2021-07-01 00:00:00", 25.0, "3.0", "FR", "S1"),
    # recency 0
    ("8", "A", "Mug", 2, "2021-07-31 00:00:00", 10.0, "4.0", "UK", "S1"),
    # a customer who only cancels
    ("C9", "B", "Lamp", -2, "2021-07-31 00:00:00", 25.0, "5.0", "UK", "S1"),
]


def ledger(spark):
    return spark.createDataFrame(LEDGER, RAW_SCHEMA)
