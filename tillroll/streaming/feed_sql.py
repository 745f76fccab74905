"""Independent DuckDB statements of the feed queries, used as test oracles.

A stream's final result equals a batch computation over the same rows, so
these state the streams' results as one-off queries over ``line_feed``.
"""

from tillroll.operators.cleaning_sql import RAW_SELECT, TS_SHAPE, clean_lines_cte
from tillroll.operators.marts_sql import (
    customer_rfm_sql,
    dim_customer_sql,
    dim_date_sql,
    executive_kpis_sql,
    monthly_revenue_sql,
    revenue_at_risk_sql,
)

STAGING = (
    "invoice_no, stock_code, description, quantity, invoice_date, invoice_month, unit_price, customer_id, "
    "country, source_sheet, is_canceled, is_return, is_missing_customer, is_missing_description, "
    "is_zero_or_negative_price, is_invalid_invoice_date, line_revenue"
)
FEED_SELECT = (
    "SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, "
    "source_sheet, batch_id, received_at FROM line_feed"
)

# Distinct feed rows (all eleven columns), cleaned, as ``feed_lines``.
FEED_LINES_CTE = clean_lines_cte("feed_lines", FEED_SELECT, extra=", batch_id, received_at")

# Feed lines alone, named ``lines`` for the mart statements.
FEED_ONLY_LINES_CTE = f"{FEED_LINES_CTE}, lines AS (SELECT {STAGING} FROM feed_lines)"

# Cleaned extracts and feed lines together, named ``lines``.
UNION_LINES_CTE = f"""
{clean_lines_cte("retail_clean", RAW_SELECT)},
{FEED_LINES_CTE},
lines AS (SELECT {STAGING} FROM retail_clean UNION ALL SELECT {STAGING} FROM feed_lines)
"""

FEED_INCREMENTAL_LOAD_SQL = f"WITH {FEED_LINES_CTE} SELECT {STAGING}, batch_id, received_at FROM feed_lines"

STREAM_MONTHLY_REVENUE_SQL = monthly_revenue_sql(UNION_LINES_CTE)

STREAM_EXECUTIVE_KPIS_SQL = executive_kpis_sql(UNION_LINES_CTE)

STREAM_SEGMENT_COUNTS_SQL = f"""
SELECT customer_segment, count(*) AS customers FROM ({customer_rfm_sql(UNION_LINES_CTE)}) GROUP BY 1
"""

STREAM_REVENUE_AT_RISK_SQL = revenue_at_risk_sql(UNION_LINES_CTE)

STREAM_DAILY_SALES_SQL = f"""
WITH {FEED_LINES_CTE}
SELECT CAST(invoice_date AS DATE) AS sales_date,
       coalesce(sum(line_revenue) FILTER (WHERE NOT is_canceled), 0) AS sales_revenue,
       count(*) AS lines,
       count(DISTINCT invoice_no) FILTER (WHERE NOT is_canceled) AS orders,
       count(*) FILTER (WHERE is_canceled) AS canceled_lines
FROM feed_lines WHERE invoice_date IS NOT NULL GROUP BY 1
"""

FEED_BATCH_PROFILE_SQL = f"""
WITH f AS (SELECT *, CASE WHEN regexp_full_match(invoice_date, '{TS_SHAPE}')
                          THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS ts
           FROM line_feed),
d AS (SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * EXCLUDE (ts) FROM f) GROUP BY 1)
SELECT f.batch_id, min(received_at) AS received_at, count(*) AS rows,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_rows,
       count(*) FILTER (WHERE starts_with(invoice, 'C')) AS canceled_lines,
       count(*) FILTER (WHERE ts IS NULL) AS invalid_dates,
       count(*) FILTER (WHERE ts IS NOT NULL AND CAST(received_at AS DATE) - CAST(ts AS DATE) > 1) AS late_lines,
       min(ts) AS min_invoice_date, max(ts) AS max_invoice_date
FROM f JOIN d USING (batch_id) GROUP BY f.batch_id
"""

UPSERT_DIM_CUSTOMER_SQL = f"""
WITH old AS ({dim_customer_sql()}), new AS ({dim_customer_sql(FEED_ONLY_LINES_CTE)})
SELECT * FROM new
UNION ALL
SELECT * FROM old WHERE customer_id NOT IN (SELECT customer_id FROM new)
"""

UPSERT_DIM_DATE_SQL = f"""
WITH old AS ({dim_date_sql()}), new AS ({dim_date_sql(FEED_ONLY_LINES_CTE)})
SELECT * FROM old
UNION ALL
SELECT * FROM new WHERE date_key NOT IN (SELECT date_key FROM old)
"""
