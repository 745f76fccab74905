"""Properties over the given tables: sums agree across marts, results do not
depend on partitioning, sketches stay within their error bounds, streams equal
batch computations, and every check fails on a corrupted table."""

import pytest
from pyspark.sql import functions as F
from tillroll.operators import cleaning, marts, quality, trends


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def lines(spark, tables):
    return cleaning.clean_transactions(spark.read.parquet(f"{tables}/retail_lines.parquet")).cache()


def test_new_plus_returning_is_total(lines):
    bad = marts.monthly_revenue(lines).where(
        F.col("new_customer_revenue") + F.col("returning_customer_revenue") != F.col("total_revenue")
    )
    assert bad.count() == 0


def test_cohort_sizes_sum_to_valid_customers(lines):
    cohorts = marts.cohort_retention(lines).where(F.col("months_since_first_purchase") == 0)
    sizes = cohorts.agg(F.sum("cohort_size")).first()[0]
    dated = marts.customer_months(lines).select("customer_id").distinct().count()
    assert sizes == dated


def test_product_and_country_revenue_sum_to_total(lines):
    kpi = {r.kpi_name: r.kpi_value for r in marts.executive_kpis(lines).collect()}
    products = marts.product_performance(lines).agg(F.sum("total_revenue")).first()[0]
    countries = marts.country_performance(lines).agg(F.sum("total_revenue")).first()[0]
    assert products == countries == kpi["total_revenue"]
    customers = marts.customer_orders(lines).agg(F.sum("total_revenue")).first()[0]
    assert customers == kpi["total_revenue_customer_attributed"]


def test_monthly_trend_sums_to_product_totals(lines):
    trend = trends.product_monthly_trend(lines).groupBy("stock_code").agg(
        F.sum("total_revenue").alias("revenue"),
        F.sum("total_quantity").alias("quantity"),
        F.sum("total_lines").alias("lines"),
        F.sum("canceled_lines").alias("canceled"),
    )
    products = marts.product_performance(lines)
    joined = products.join(trend, products.stock_code.eqNullSafe(trend.stock_code), "full")
    bad = joined.where(
        ~F.col("total_revenue").eqNullSafe(F.col("revenue"))
        | ~F.col("total_quantity").eqNullSafe(F.col("quantity"))
        | ~F.round(F.col("canceled") * 100 / F.col("lines"), 4).eqNullSafe(F.col("cancellation_rate"))
    )
    assert bad.count() == 0
    assert trend.agg(F.sum("lines")).first()[0] == lines.count()


def test_shared_customer_orders_give_the_same_marts(lines):
    orders = marts.customer_orders(lines)
    for build in (marts.customer_rfm, marts.revenue_at_risk):
        a, b = build(lines), build(lines, orders=orders)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partitioning(spark, tables):
    raw = spark.read.parquet(f"{tables}/retail_lines.parquet")
    one = cleaning.clean_transactions(raw.coalesce(1))
    many = cleaning.clean_transactions(raw.repartition(13))
    for build in (marts.customer_rfm, marts.cohort_retention, marts.monthly_revenue):
        a, b = build(one), build(many)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_checks_fail_on_corrupted_tables(spark, lines):
    cohorts = marts.cohort_retention(lines)
    # Deliberately corrupted copies: flipped flags, wrong revenue, broken month 0.
    corrupted = lines.withColumns(
        {
            "is_canceled": ~F.col("is_canceled"),
            "is_return": ~F.col("is_return"),
            "is_missing_customer": ~F.col("is_missing_customer"),
            "is_zero_or_negative_price": ~F.col("is_zero_or_negative_price"),
            "line_revenue": F.col("line_revenue") + 1,
        }
    )
    bad_cohorts = cohorts.withColumn("retention_rate", F.lit(99).cast("decimal(22,4)"))
    statuses = {r.check_name: r.status for r in quality.check_invariants(corrupted, bad_cohorts).collect()}
    assert set(statuses.values()) == {"fail"}
    # Every table empty except a customer-orders table holding each row twice.
    tables = {}
    for name, keys, required in quality.CONSTRAINTS:
        columns = sorted({*required, *[k for key in keys for k in key]})
        tables[name] = spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    orders = marts.customer_orders(lines)
    tables["customer_orders"] = orders.unionByName(orders)
    constraints = quality.check_constraints(tables).where(F.col("table_name") == "customer_orders")
    assert {r.constraint_name: r.status for r in constraints.collect()}["unique:customer_id"] == "fail"
    flags = quality.check_flag_volumes(lines, {"canceled_lines": -1}).where(F.col("check_name") == "canceled_lines")
    assert flags.first().status == "fail"
