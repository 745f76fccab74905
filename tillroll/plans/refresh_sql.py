"""DuckDB statements of the warehouse refresh and the restatement, used as test oracles."""

from tillroll.operators import marts_sql as m
from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE, RAW_SELECT, clean_lines_cte
from tillroll.streaming.feed_sql import STAGING, UNION_LINES_CTE

KEYED_TABLES = [
    ("dim_date", "date_key", m.dim_date_sql),
    ("dim_customer", "customer_id", m.dim_customer_sql),
    ("mart_executive_kpis", "kpi_name", m.executive_kpis_sql),
    ("mart_monthly_revenue", "invoice_month", m.monthly_revenue_sql),
    ("mart_customer_orders", "customer_id", m.customer_orders_sql),
    ("mart_cohort_retention", "cohort_month, activity_month", m.cohort_retention_sql),
    ("mart_customer_rfm", "customer_id", m.customer_rfm_sql),
    ("mart_revenue_at_risk", "customer_id", m.revenue_at_risk_sql),
    ("mart_product_performance", "stock_code", m.product_performance_sql),
    ("mart_country_performance", "country", m.country_performance_sql),
]


def _changes(name: str, key: str, before: str, after: str) -> str:
    keys, old_keys = f"SELECT {key} FROM ({after})", f"SELECT {key} FROM ({before})"
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM ({before})) AS rows_before, (SELECT count(*) FROM ({after})) AS rows_after,
       (SELECT count(*) FROM ({keys} EXCEPT {old_keys})) AS added_rows,
       (SELECT count(*) FROM ({old_keys} EXCEPT {keys})) AS removed_rows,
       (SELECT count(*) FROM ({keys} INTERSECT {old_keys}))
         - (SELECT count(*) FROM (SELECT * FROM ({after}) INTERSECT SELECT * FROM ({before}))) AS changed_rows"""


INCREMENTAL_WAREHOUSE_REFRESH_SQL = f"""
SELECT 'stg_transactions' AS table_name, b.n AS rows_before, a.n AS rows_after, a.n - b.n AS added_rows, 0 AS removed_rows, 0 AS changed_rows
FROM (WITH {CLEAN_LINES_CTE} SELECT count(*) AS n FROM lines) b, (WITH {UNION_LINES_CTE} SELECT count(*) AS n FROM lines) a
""" + "".join(f"UNION ALL {_changes(name, key, sql(), sql(UNION_LINES_CTE))}\n" for name, key, sql in KEYED_TABLES)

_WITHOUT_EXTRACT = STAGING.replace("source_sheet, ", "")
RESTATED_LINES_CTE = f"""
{clean_lines_cte("every_line", RAW_SELECT)},
per_extract AS (SELECT {STAGING}, count(*) AS n FROM every_line GROUP BY ALL),
most AS (SELECT {_WITHOUT_EXTRACT}, arg_max(source_sheet, n) AS source_sheet, max(n) AS n FROM per_extract GROUP BY {_WITHOUT_EXTRACT}),
lines AS (SELECT {STAGING} FROM (SELECT *, unnest(range(n)) FROM most))
"""

RESTATE_OVERLAPPING_EXTRACTS_SQL = f"""
SELECT kpi_name, kpi_unit, r.kpi_value AS reported_value, s.kpi_value AS restated_value, s.kpi_value - r.kpi_value AS correction
FROM ({m.EXECUTIVE_KPIS_SQL}) r JOIN ({m.executive_kpis_sql(RESTATED_LINES_CTE)}) s USING (kpi_name, kpi_unit)
"""
