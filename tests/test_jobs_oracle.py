"""Writing jobs, streams and composite checks equal their DuckDB statements."""

import pytest

from tests.oracle import compare
from tillroll import jobs
from tillroll.operators import cleaning_sql, quality_sql, summaries_sql
from tillroll.plans import refresh_sql, warehouse_sql
from tillroll.sources import csv_exports_sql
from tillroll.streaming import feed_sql

CASES = {
    "check_row_counts": quality_sql.CHECK_ROW_COUNTS_SQL,
    "quality_report": quality_sql.QUALITY_REPORT_SQL,
    "segment_shifts": summaries_sql.SEGMENT_SHIFTS_SQL,
    "customer_360": summaries_sql.CUSTOMER_360_SQL,
    "reload_staged_lines": cleaning_sql.CLEAN_TRANSACTIONS_SQL,
    "build_warehouse": warehouse_sql.BUILD_WAREHOUSE_SQL,
    "run_kpi_marts": warehouse_sql.RUN_KPI_MARTS_SQL,
    "run_cohort_retention": warehouse_sql.RUN_COHORT_RETENTION_SQL,
    "run_rfm_segmentation": warehouse_sql.RUN_RFM_SEGMENTATION_SQL,
    "run_revenue_at_risk": warehouse_sql.RUN_REVENUE_AT_RISK_SQL,
    "run_product_market_analysis": warehouse_sql.RUN_PRODUCT_MARKET_ANALYSIS_SQL,
    "validate_warehouse": warehouse_sql.VALIDATE_WAREHOUSE_SQL,
    "incremental_warehouse_refresh": refresh_sql.INCREMENTAL_WAREHOUSE_REFRESH_SQL,
    "restate_overlapping_extracts": refresh_sql.RESTATE_OVERLAPPING_EXTRACTS_SQL,
    "stream_revenue_at_risk": feed_sql.STREAM_REVENUE_AT_RISK_SQL,
    "feed_incremental_load": feed_sql.FEED_INCREMENTAL_LOAD_SQL,
    "feed_batch_profile": feed_sql.FEED_BATCH_PROFILE_SQL,
    "stream_monthly_revenue": feed_sql.STREAM_MONTHLY_REVENUE_SQL,
    "stream_daily_sales": feed_sql.STREAM_DAILY_SALES_SQL,
    "stream_executive_kpis": feed_sql.STREAM_EXECUTIVE_KPIS_SQL,
    "stream_segment_counts": feed_sql.STREAM_SEGMENT_COUNTS_SQL,
    "upsert_dim_customer": feed_sql.UPSERT_DIM_CUSTOMER_SQL,
    "upsert_dim_date": feed_sql.UPSERT_DIM_DATE_SQL,
    "ingest_csv_exports": csv_exports_sql.INGEST_CSV_EXPORTS_SQL,
    "stack_extracts": csv_exports_sql.STACK_EXTRACTS_SQL,
    "end_to_end_refresh": warehouse_sql.END_TO_END_REFRESH_SQL,
    "reconcile_marts": quality_sql.RECONCILE_MARTS_SQL,
    "check_constraints": quality_sql.CHECK_CONSTRAINTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_oracle(spark, data_dir, name, folder):
    tables = f"{data_dir}/{folder}"
    compare(getattr(jobs, name)(spark, tables), CASES[name], tables)
