"""The bucketed global ranking equals Spark's own unpartitioned windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.ranking import ROWS_PER_BUCKET_CONF, SortKey, global_positions, with_ntile, exact_quantiles


@pytest.fixture()
def small_buckets(spark):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "7")
    yield
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


def frame(spark, n, seed):
    rng = random.Random(seed)
    # Heavy ties and some NULL values, with a unique id as the tie-break.
    rows = [(f"c{i:04d}", rng.choice([None, 1, 2, 2, 3, 5, 8, 8, 8])) for i in range(n)]
    return spark.createDataFrame(rows, "id string, value int")


@pytest.mark.parametrize("n,k", [(1, 5), (3, 5), (40, 4), (41, 5), (97, 5)])
def test_ntile_matches_window(spark, small_buckets, n, k):
    df = frame(spark, n, n)
    ours = with_ntile(df, [SortKey("value", descending=True), SortKey("id")], k, "tile")
    window = Window.orderBy(F.desc_nulls_first("value"), F.asc("id"))
    theirs = df.withColumn("tile", F.ntile(k).over(window))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, theirs.collect()))


def test_running_sum_matches_window(spark, small_buckets):
    df = frame(spark, 60, 7).fillna(0)
    ranked = global_positions(df, [SortKey("value"), SortKey("id")], weight="value", running_col="running")
    window = Window.orderBy("value", "id")
    expected = df.select(
        "id",
        F.row_number().over(window).alias("position"),
        F.sum("value").over(window.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
    )
    got = ranked.frame.select("id", "position", "running")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert ranked.rows == 60 and ranked.total_weight == sum(r.value for r in df.collect())


def test_exact_quantiles_match_linear_interpolation(spark, small_buckets):
    import numpy as np

    values = [float(v) for v in random.Random(3).choices(range(-20, 200), k=151)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = exact_quantiles(df, "v", [0.5, 0.99, 0.999])
    clean = np.array([v for v in values if v is not None])
    assert got == pytest.approx([float(np.quantile(clean, p)) for p in (0.5, 0.99, 0.999)])


def test_empty_input(spark, small_buckets):
    df = spark.createDataFrame([], "id string, value int")
    assert with_ntile(df, [SortKey("value"), SortKey("id")], 4, "t").count() == 0
    assert exact_quantiles(df, "value", [0.5]) == [None]
