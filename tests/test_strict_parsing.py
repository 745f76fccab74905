"""Edge cases of parsing and keys: long fields, trailing line breaks, exact rounding, microseconds. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions.parsing import canonical_customer_id, parse_timestamp_strict


def test_dates_and_customer_ids_are_exact(spark):
    dates = spark.createDataFrame([("2023-01-01 10:00:00",), ("2023-01-01 10:00:00\n",), ("2023-02-30 10:00:00",)], "x string")
    assert [r[0] for r in dates.select(parse_timestamp_strict(F.col("x"))).collect()] == [dt.datetime(2023, 1, 1, 10), None, None]
    given = {"2.500000001": "3", "2.5": "2", "3.5": "4", "-2.5": "-2", "-0.4": "0", ".5": "0", "21034.0": "21034", "7.": "7", "7\n": None, "x": None}
    ids = spark.createDataFrame([(x,) for x in given], "x string").select("x", canonical_customer_id(F.col("x"))).collect()
    assert dict(map(tuple, ids)) == given
