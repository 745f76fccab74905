"""Plan shape: no Python evaluation, pruned scans, and no global window over lines."""

import json
import re

import pytest
from tillroll import jobs
from tillroll.functions.ranking import ROWS_PER_BUCKET_CONF


def plan(df):
    return df._jdf.queryExecution().sparkPlan().toString()


def global_windows(df) -> int:
    """Window operators with an empty partition spec: each runs in one task."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return sum(1 for n in nodes if n["class"].endswith(".WindowExec") and not n.get("partitionSpec"))


@pytest.mark.parametrize(
    "name",
    ["clean_transactions", "executive_kpis", "monthly_revenue", "cohort_retention", "product_performance",
     "country_performance", "dim_customer", "customer_orders", "product_monthly_trend"],
)
def test_no_python_and_no_single_partition(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEval" not in text
    assert not global_windows(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(jobs.profile_top_values(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<country:string>" in text


def test_global_window_pattern_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert global_windows(df) == 1


def test_ranked_marts_avoid_global_windows(spark, data_dir):
    # One bucket (up to the configured row count) is ranked in one task by
    # design; with several buckets every window must be partitioned.
    spark.conf.set(ROWS_PER_BUCKET_CONF, "10")
    for name in ["customer_rfm", "revenue_at_risk", "pareto_curve"]:
        assert not global_windows(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")), name
    spark.conf.unset(ROWS_PER_BUCKET_CONF)


def test_monthly_trend_window_shuffles_monthly_rows(spark, data_dir):
    # From the root down: the per-product window, its shuffle by stock code
    # alone, the final (stock code, month) aggregate, that aggregate's shuffle
    # and its partial half, so the window's shuffle carries monthly rows.
    df = jobs.product_monthly_trend(spark, f"{data_dir}/sf0.001")
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    steps = [
        r"\+- Window \[lag\(invoice_month",
        r"Exchange hashpartitioning\(stock_code#\d+, \d+\)",
        r"HashAggregate\(keys=\[stock_code#\d+, invoice_month#\d+\], functions=\[sum",
        r"Exchange hashpartitioning\(stock_code#\d+, invoice_month#\d+, \d+\)",
        r"HashAggregate\(keys=\[stock_code#\d+, invoice_month#\d+\], functions=\[partial_sum",
    ]
    found = [next(i for i, line in enumerate(lines) if re.search(step, line)) for step in steps]
    assert found == sorted(found)
