"""Summaries, reports, checks and profiles equal their DuckDB statements."""

import pytest

from tests.oracle import compare
from tillroll import jobs
from tillroll.operators import quality_sql, summaries_sql

CASES = {
    "cohort_summary": summaries_sql.COHORT_SUMMARY_SQL,
    "rfm_summary": summaries_sql.RFM_SUMMARY_SQL,
    "segment_counts": summaries_sql.SEGMENT_COUNTS_SQL,
    "risk_summary": summaries_sql.RISK_SUMMARY_SQL,
    "revenue_concentration": summaries_sql.REVENUE_CONCENTRATION_SQL,
    "market_leaders": summaries_sql.MARKET_LEADERS_SQL,
    "home_market_share": summaries_sql.HOME_MARKET_SHARE_SQL,
    "guest_revenue": summaries_sql.GUEST_REVENUE_SQL,
    "retention_curve": summaries_sql.RETENTION_CURVE_SQL,
    "retention_matrix": summaries_sql.RETENTION_MATRIX_SQL,
    "segment_revenue": summaries_sql.SEGMENT_REVENUE_SQL,
    "pareto_curve": summaries_sql.PARETO_CURVE_SQL,
    "risk_by_tier": summaries_sql.RISK_BY_TIER_SQL,
    "winback_list": summaries_sql.WINBACK_LIST_SQL,
    "top_products": summaries_sql.TOP_PRODUCTS_SQL,
    "cancellation_hotspots": summaries_sql.CANCELLATION_HOTSPOTS_SQL,
    "export_markets": summaries_sql.EXPORT_MARKETS_SQL,
    "repeat_revenue_split": summaries_sql.REPEAT_REVENUE_SPLIT_SQL,
    "campaign_audiences": summaries_sql.CAMPAIGN_AUDIENCES_SQL,
    "impact_scenarios": summaries_sql.IMPACT_SCENARIOS_SQL,
    "executive_summary": summaries_sql.EXECUTIVE_SUMMARY_SQL,
    "check_flag_volumes": quality_sql.CHECK_FLAG_VOLUMES_SQL,
    "check_date_range": quality_sql.CHECK_DATE_RANGE_SQL,
    "check_distinct_counts": quality_sql.CHECK_DISTINCT_COUNTS_SQL,
    "check_invariants": quality_sql.CHECK_INVARIANTS_SQL,
    "profile_top_values": quality_sql.PROFILE_TOP_VALUES_SQL,
    "profile_raw": quality_sql.PROFILE_RAW_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_oracle(spark, data_dir, name, folder):
    tables = f"{data_dir}/{folder}"
    compare(getattr(jobs, name)(spark, tables), CASES[name], tables)
