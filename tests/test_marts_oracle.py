"""Each batch query equals its independently written DuckDB statement."""

import pytest

from tests.oracle import compare
from tillroll import jobs
from tillroll.operators import cleaning_sql, marts_sql, trends_sql

CASES = {
    "conform_raw_lines": cleaning_sql.CONFORM_RAW_LINES_SQL,
    "drop_duplicate_lines": cleaning_sql.DROP_DUPLICATE_LINES_SQL,
    "clean_transactions": cleaning_sql.CLEAN_TRANSACTIONS_SQL,
    "identified_lines": cleaning_sql.IDENTIFIED_LINES_SQL,
    "cleaning_summary": cleaning_sql.CLEANING_SUMMARY_SQL,
    "dim_date": marts_sql.DIM_DATE_SQL,
    "dim_customer": marts_sql.DIM_CUSTOMER_SQL,
    "executive_kpis": marts_sql.EXECUTIVE_KPIS_SQL,
    "monthly_revenue": marts_sql.MONTHLY_REVENUE_SQL,
    "customer_orders": marts_sql.CUSTOMER_ORDERS_SQL,
    "cohort_retention": marts_sql.COHORT_RETENTION_SQL,
    "customer_rfm": marts_sql.CUSTOMER_RFM_SQL,
    "revenue_at_risk": marts_sql.REVENUE_AT_RISK_SQL,
    "product_performance": marts_sql.PRODUCT_PERFORMANCE_SQL,
    "country_performance": marts_sql.COUNTRY_PERFORMANCE_SQL,
    "product_monthly_trend": trends_sql.PRODUCT_MONTHLY_TREND_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_oracle(spark, data_dir, name, folder):
    tables = f"{data_dir}/{folder}"
    compare(getattr(jobs, name)(spark, tables), CASES[name], tables)
