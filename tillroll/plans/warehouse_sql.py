"""Independent DuckDB statements of the warehouse jobs' returned rows, used as test oracles."""

from tillroll.operators import marts_sql as m
from tillroll.operators import quality_sql as q
from tillroll.operators import summaries_sql as s
from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE


def _counts(tables: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS rows" for name, sql in tables
    )


MARTS = [
    ("mart_executive_kpis", m.EXECUTIVE_KPIS_SQL),
    ("mart_monthly_revenue", m.MONTHLY_REVENUE_SQL),
    ("mart_customer_orders", m.CUSTOMER_ORDERS_SQL),
    ("mart_cohort_retention", m.COHORT_RETENTION_SQL),
    ("mart_customer_rfm", m.CUSTOMER_RFM_SQL),
    ("mart_revenue_at_risk", m.REVENUE_AT_RISK_SQL),
    ("mart_product_performance", m.PRODUCT_PERFORMANCE_SQL),
    ("mart_country_performance", m.COUNTRY_PERFORMANCE_SQL),
]

BUILD_WAREHOUSE_SQL = _counts(
    [
        ("raw_online_retail", "SELECT * FROM retail_lines"),
        ("stg_transactions", f"WITH {CLEAN_LINES_CTE} SELECT * FROM lines"),
        ("dim_date", m.DIM_DATE_SQL),
        ("dim_customer", m.DIM_CUSTOMER_SQL),
        *MARTS,
    ]
)

RUN_KPI_MARTS_SQL = _counts(MARTS[:3])

RUN_COHORT_RETENTION_SQL = s.COHORT_SUMMARY_SQL

RUN_RFM_SEGMENTATION_SQL = f"""
SELECT r.*, (SELECT map(list(customer_segment), list(customers)) FROM ({s.SEGMENT_COUNTS_SQL})) AS segment_counts
FROM ({s.RFM_SUMMARY_SQL}) r
"""

RUN_REVENUE_AT_RISK_SQL = f"""
SELECT r.*,
       (SELECT revenue_share_pct FROM ({s.REVENUE_CONCENTRATION_SQL}) WHERE cut = 0.01) AS top_1pct_revenue_share,
       (SELECT revenue_share_pct FROM ({s.REVENUE_CONCENTRATION_SQL}) WHERE cut = 0.10) AS top_10pct_revenue_share
FROM ({s.RISK_SUMMARY_SQL}) r
"""

RUN_PRODUCT_MARKET_ANALYSIS_SQL = f"""
SELECT l.*, h.home_share_pct FROM ({s.MARKET_LEADERS_SQL}) l, ({s.HOME_MARKET_SHARE_SQL}) h
"""

VALIDATE_WAREHOUSE_SQL = f"""
WITH checks AS ({q.QUALITY_REPORT_SQL})
SELECT CAST(count(*) AS INT) AS checks_total, CAST(count(*) FILTER (WHERE status = 'fail') AS INT) AS checks_failed,
       CASE WHEN count(*) FILTER (WHERE status = 'fail') = 0 THEN 'pass' ELSE 'fail' END AS overall_status,
       (SELECT guest_lines FROM ({s.GUEST_REVENUE_SQL})) AS guest_lines,
       (SELECT guest_revenue FROM ({s.GUEST_REVENUE_SQL})) AS guest_revenue
FROM checks
"""


def _end_to_end_refresh_sql() -> str:
    from tillroll.operators.cleaning_sql import clean_lines_cte
    from tillroll.sources.csv_exports_sql import COLUMNS, CSV_ROWS_CTE, STACKED_SELECT

    stacked_raw = f"SELECT {', '.join(COLUMNS)} FROM stacked"
    lines_cte = f"{CSV_ROWS_CTE}, stacked AS ({STACKED_SELECT}), {clean_lines_cte('lines', stacked_raw)}"
    tables = [
        ("raw_online_retail", f"WITH {CSV_ROWS_CTE} {STACKED_SELECT}"),
        ("stg_transactions", f"WITH {lines_cte} SELECT * FROM lines"),
        ("dim_date", m.dim_date_sql(lines_cte)),
        ("dim_customer", m.dim_customer_sql(lines_cte)),
        ("mart_executive_kpis", m.executive_kpis_sql(lines_cte)),
        ("mart_monthly_revenue", m.monthly_revenue_sql(lines_cte)),
        ("mart_customer_orders", m.customer_orders_sql(lines_cte)),
        ("mart_cohort_retention", m.cohort_retention_sql(lines_cte)),
        ("mart_customer_rfm", m.customer_rfm_sql(lines_cte)),
        ("mart_revenue_at_risk", m.revenue_at_risk_sql(lines_cte)),
        ("mart_product_performance", m.product_performance_sql(lines_cte)),
        ("mart_country_performance", m.country_performance_sql(lines_cte)),
    ]
    return _counts(tables)


END_TO_END_REFRESH_SQL = _end_to_end_refresh_sql()
