"""Warehouse jobs: repeatable builds, validation verdicts, exports and refresh runs."""

import csv
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.ledger import ledger
from tillroll.operators import cleaning, marts
from tillroll.operators.quality import QualityCheckFailed
from tillroll.plans import warehouse


def report(df):
    return sorted(tuple(r) for r in df.collect())


def test_build_twice_replaces(spark, scratch_dir):
    raw = ledger(spark)
    first = report(warehouse.build_warehouse(raw, scratch_dir))
    second = report(warehouse.build_warehouse(raw, scratch_dir))
    assert first == second
    counts = dict(first)
    assert (counts["raw_online_retail"], counts["stg_transactions"], counts["mart_executive_kpis"]) == (10, 9, 9)
    stg = spark.read.parquet(f"{scratch_dir}/stg_transactions")
    assert "loaded_at" in stg.columns
    assert "loaded_at" not in spark.read.parquet(f"{scratch_dir}/dim_date").columns


def test_marts_scored_from_the_written_orders_mart(spark, scratch_dir):
    lines = cleaning.clean_transactions(ledger(spark))
    chosen = ["mart_customer_rfm", "mart_revenue_at_risk", "mart_customer_orders"]
    assert warehouse.build_marts(lines, scratch_dir, chosen) == chosen
    for name, build in [("mart_customer_rfm", marts.customer_rfm), ("mart_revenue_at_risk", marts.revenue_at_risk)]:
        written = spark.read.parquet(f"{scratch_dir}/{name}").drop("loaded_at")
        assert report(written) == report(build(lines))
    with pytest.raises(ValueError):
        warehouse.build_marts(lines, scratch_dir, ["mart_unknown"])


def test_validation_passes_with_right_expectations_and_fails_otherwise(spark, scratch_dir):
    raw = ledger(spark)
    built = dict(report(warehouse.build_warehouse(raw, scratch_dir)))
    expected = {
        "raw_row_count": 10,
        "stg_row_count": 9,
        "dim_customer_count": 5,
        "dim_date_count": built["dim_date"],
        "mart_monthly_revenue_rows": 3,
        "mart_customer_orders_rows": 4,
        "mart_executive_kpis_rows": 9,
        "mart_cohort_retention_rows": 5,
        "mart_customer_rfm_rows": 4,
        "mart_revenue_at_risk_rows": 1,
        "mart_product_performance_rows": 2,
        "mart_country_performance_rows": 3,
        "mart_cohort_distinct_months": 3,
        "stg_distinct_customers": 5,
        "missing_customer_lines": 1,
        "canceled_lines": 2,
        "return_lines": 3,
        "zero_or_negative_price_lines": 0,
        "invalid_invoice_date_lines": 0,
        "min_invoice_date_key": 20210105,
        "max_invoice_date_key": 20210731,
    }
    verdict = warehouse.validate_warehouse(spark, scratch_dir, expected).first()
    assert (verdict.checks_total, verdict.checks_failed, verdict.overall_status) == (27, 0, "pass")
    assert (verdict.guest_lines, str(verdict.guest_revenue)) == (1, "25.00")
    wrong = dict(expected, stg_row_count=8)
    with pytest.raises(QualityCheckFailed):
        warehouse.validate_warehouse(spark, scratch_dir, wrong)
    # The report is written before the job fails.
    checks = spark.read.parquet(f"{scratch_dir}/_reports/quality_checks")
    assert checks.where(F.col("status") == "fail").select("check_name").first()[0] == "stg_row_count"


def test_export_skips_empty_marts(spark, scratch_dir):
    # Two valid customers: too few for a revenue quartile, so no one is at risk.
    raw = ledger(spark).where(F.col("invoice").isin("7", "8", "C9"))
    warehouse.build_warehouse(raw, scratch_dir)
    out = f"{scratch_dir}/exports"
    manifest = {r.mart_name: r for r in warehouse.export_marts(spark, scratch_dir, out).collect()}
    assert manifest["mart_revenue_at_risk"].rows == 0
    assert not manifest["mart_revenue_at_risk"].exported and manifest["mart_revenue_at_risk"].path is None
    assert not os.path.exists(f"{out}/mart_revenue_at_risk.csv")
    with open(manifest["mart_customer_rfm"].path, newline="") as handle:
        rows = list(csv.DictReader(handle))
    assert len(rows) == manifest["mart_customer_rfm"].rows
    with open(f"{out}/manifest.json") as handle:
        pages = json.load(handle)["report_pages"]
    assert len(pages) == 6


def test_refresh_points_to_complete_runs_only(spark, scratch_dir):
    raw = ledger(spark).withColumn("extract", F.lit("retail_lines"))
    assert warehouse.latest_run(spark, scratch_dir) is None
    first = report(warehouse.end_to_end_refresh(raw, scratch_dir))
    run = warehouse.latest_run(spark, scratch_dir)
    assert run is not None and os.path.exists(f"{run}/exports/manifest.json")
    with pytest.raises(QualityCheckFailed):
        warehouse.end_to_end_refresh(raw, scratch_dir, expected={}, fail_on_check=True)
    assert warehouse.latest_run(spark, scratch_dir) == run
    assert report(warehouse.end_to_end_refresh(raw, scratch_dir)) == first


def test_upserts(spark):
    old = spark.createDataFrame([("1", 10), ("2", 20)], "customer_id string, v int")
    new = spark.createDataFrame([("2", 21), ("3", 30)], "customer_id string, v int")
    assert report(warehouse.upsert_by_key(old, new, ["customer_id"], "new")) == [("1", 10), ("2", 21), ("3", 30)]
    assert report(warehouse.upsert_by_key(old, new, ["customer_id"], "old")) == [("1", 10), ("2", 20), ("3", 30)]


def test_create_and_append(spark, scratch_dir):
    from tillroll.sources import sinks

    df = spark.createDataFrame([("a", 1)], "k string, v int")
    assert sinks.create_table(df, f"{scratch_dir}/t")
    assert not sinks.create_table(df, f"{scratch_dir}/t")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 0
    sinks.write_table(df, f"{scratch_dir}/t", mode="append")
    sinks.write_table(df, f"{scratch_dir}/t", mode="append")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 2
