"""Independent DuckDB statements of the summaries and reports, used as test oracles."""

from tillroll.operators.marts_sql import (
    COHORT_RETENTION_SQL,
    COUNTRY_PERFORMANCE_SQL,
    CUSTOMER_ORDERS_SQL,
    CUSTOMER_RFM_SQL,
    DIM_CUSTOMER_SQL,
    EXECUTIVE_KPIS_SQL,
    MONTHLY_REVENUE_SQL,
    PRODUCT_PERFORMANCE_SQL,
    REVENUE_AT_RISK_SQL,
    customer_rfm_sql,
)
from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE


def _pct(num: str, den: str) -> str:
    return f"round(CAST({num} AS DECIMAL(38,10)) * 100 / NULLIF(CAST({den} AS DECIMAL(38,10)), 0), 4)"


def _mean(total: str, count: str) -> str:
    return f"round(CAST({total} AS DECIMAL(38,10)) / NULLIF(CAST({count} AS DECIMAL(38,10)), 0), 4)"


COHORT_SUMMARY_SQL = f"""
SELECT count(*) AS cohort_cells, count(DISTINCT cohort_month) AS cohort_count,
       coalesce({_mean('sum(retention_rate) FILTER (WHERE months_since_first_purchase = 3)',
                       'count(retention_rate) FILTER (WHERE months_since_first_purchase = 3)')}, 0)
         AS avg_month3_retention_rate,
       coalesce({_mean('sum(revenue_retention_rate) FILTER (WHERE months_since_first_purchase = 3)',
                       'count(revenue_retention_rate) FILTER (WHERE months_since_first_purchase = 3)')}, 0)
         AS avg_month3_revenue_retention_rate
FROM ({COHORT_RETENTION_SQL})
"""

RFM_SUMMARY_SQL = f"""
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE customer_segment = 'Champions') AS champions,
       count(*) FILTER (WHERE customer_segment = 'At Risk') AS at_risk,
       coalesce({_mean('sum(recency_days)', 'count(recency_days)')}, 0) AS avg_recency_days,
       coalesce({_mean('sum(frequency_orders)', 'count(frequency_orders)')}, 0) AS avg_frequency_orders,
       coalesce({_mean('sum(monetary_value)', 'count(monetary_value)')}, 0) AS avg_monetary_value
FROM ({CUSTOMER_RFM_SQL})
"""

SEGMENT_COUNTS_SQL = f"""
SELECT customer_segment, count(*) AS customers FROM ({CUSTOMER_RFM_SQL}) GROUP BY 1
"""

RISK_SUMMARY_SQL = f"""
SELECT count(*) AS at_risk_customers, coalesce(sum(historical_revenue), 0) AS revenue_at_risk,
       coalesce(sum(potential_recoverable_revenue), 0) AS recoverable_revenue,
       count(*) FILTER (WHERE inactivity_window = '90d') AS customers_90d,
       count(*) FILTER (WHERE inactivity_window = '120d') AS customers_120d,
       count(*) FILTER (WHERE inactivity_window = '180d') AS customers_180d
FROM ({REVENUE_AT_RISK_SQL})
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH co AS ({CUSTOMER_ORDERS_SQL}),
pr AS (SELECT total_revenue, percent_rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS p FROM co),
cuts AS (SELECT * FROM (VALUES (0.01), (0.10)) t(cut))
SELECT CAST(cut AS DECIMAL(6,4)) AS cut,
       (SELECT count(*) FROM pr WHERE p <= cut + 1e-12) AS customers,
       coalesce({_pct('(SELECT sum(total_revenue) FROM pr WHERE p <= cut + 1e-12)', '(SELECT sum(total_revenue) FROM co)')}, 0)
         AS revenue_share_pct
FROM cuts
"""

MARKET_LEADERS_SQL = f"""
WITH p AS ({PRODUCT_PERFORMANCE_SQL}), c AS ({COUNTRY_PERFORMANCE_SQL}),
tp AS (SELECT * FROM p ORDER BY total_revenue DESC, stock_code COLLATE "C" ASC NULLS LAST LIMIT 1),
tc AS (SELECT * FROM c ORDER BY total_revenue DESC, country COLLATE "C" ASC NULLS LAST LIMIT 1)
SELECT (SELECT count(*) FROM p) AS product_count, (SELECT count(*) FROM c) AS country_count,
       tp.stock_code AS top_stock_code, tp.description AS top_description, tp.total_revenue AS top_product_revenue,
       tp.cancellation_rate AS top_product_cancellation_rate, tc.country AS top_country,
       tc.total_revenue AS top_country_revenue, tc.total_orders AS top_country_orders
FROM tp, tc
"""

HOME_MARKET_SHARE_SQL = f"""
WITH c AS ({COUNTRY_PERFORMANCE_SQL})
SELECT 'United Kingdom' AS home,
       coalesce((SELECT sum(total_revenue) FROM c WHERE country = 'United Kingdom'), 0) AS home_revenue,
       coalesce((SELECT sum(total_revenue) FROM c), 0) AS total_revenue,
       CASE WHEN NOT EXISTS (SELECT 1 FROM c WHERE country = 'United Kingdom') THEN 0
            ELSE {_pct('(SELECT sum(total_revenue) FROM c WHERE country = ' + "'United Kingdom')", '(SELECT sum(total_revenue) FROM c)')} END
         AS home_share_pct
"""

GUEST_REVENUE_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT count(*) AS guest_lines, round_even(coalesce(sum(line_revenue), 0), 2) AS guest_revenue
FROM lines WHERE customer_id IS NULL
"""

RETENTION_CURVE_SQL = f"""
SELECT months_since_first_purchase, count(*) AS cohorts,
       {_mean('sum(retention_rate)', 'count(retention_rate)')} AS avg_retention_rate,
       {_mean('sum(revenue_retention_rate)', 'count(revenue_retention_rate)')} AS avg_revenue_retention_rate
FROM ({COHORT_RETENTION_SQL}) GROUP BY 1
"""

_MATRIX_CELLS = ",\n".join(
    f"""CASE WHEN count(*) FILTER (WHERE months_since_first_purchase = {n}) > 0
          THEN max(retention_rate) FILTER (WHERE months_since_first_purchase = {n})
          WHEN (CAST(substr(cohort_month, 1, 4) AS INT) * 12 + CAST(substr(cohort_month, 6, 2) AS INT)) + {n}
               <= (SELECT max(CAST(substr(activity_month, 1, 4) AS INT) * 12 + CAST(substr(activity_month, 6, 2) AS INT)) FROM cr)
          THEN 0 END AS m{n}"""
    for n in range(13)
)

RETENTION_MATRIX_SQL = f"""
WITH cr AS ({COHORT_RETENTION_SQL})
SELECT cohort_month, max(cohort_size) AS cohort_size,
{_MATRIX_CELLS}
FROM cr GROUP BY cohort_month
"""

SEGMENT_REVENUE_SQL = f"""
WITH s AS (SELECT customer_segment, count(*) AS customers, sum(monetary_value) AS revenue
           FROM ({CUSTOMER_RFM_SQL}) GROUP BY 1)
SELECT customer_segment, customers, revenue,
       {_pct('revenue', '(SELECT sum(revenue) FROM s)')} AS revenue_share_pct,
       {_mean('revenue', 'customers')} AS avg_revenue
FROM s
"""

PARETO_CURVE_SQL = f"""
WITH co AS ({CUSTOMER_ORDERS_SQL}),
o AS (SELECT customer_id, total_revenue,
             row_number() OVER (ORDER BY total_revenue DESC NULLS FIRST, customer_id COLLATE "C") AS position,
             sum(total_revenue) OVER (ORDER BY total_revenue DESC NULLS FIRST, customer_id COLLATE "C"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
      FROM co)
SELECT customer_id, total_revenue, position, cumulative_revenue,
       {_pct('cumulative_revenue', '(SELECT sum(total_revenue) FROM co)')} AS cumulative_revenue_pct,
       {_pct('position', '(SELECT count(*) FROM co)')} AS customer_pct
FROM o
"""

RISK_BY_TIER_SQL = f"""
SELECT inactivity_window, count(*) AS customers, sum(historical_revenue) AS historical_revenue,
       sum(potential_recoverable_revenue) AS recoverable_revenue
FROM ({REVENUE_AT_RISK_SQL}) GROUP BY 1
"""

WINBACK_LIST_SQL = f"""
WITH r AS ({REVENUE_AT_RISK_SQL}), s AS ({CUSTOMER_RFM_SQL})
SELECT CAST(row_number() OVER (ORDER BY historical_revenue DESC, r.customer_id COLLATE "C") AS INT) AS rank,
       r.customer_id, historical_revenue, days_since_last_purchase, inactivity_window,
       potential_recoverable_revenue, s.customer_segment
FROM r LEFT JOIN s USING (customer_id)
ORDER BY historical_revenue DESC, r.customer_id COLLATE "C" LIMIT 20
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, stock_code COLLATE "C") AS INT) AS rank,
       stock_code, description, total_revenue, total_quantity, cancellation_rate
FROM ({PRODUCT_PERFORMANCE_SQL})
WHERE stock_code IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM admin_codes WHERE stock_code IS NOT NULL)
ORDER BY total_revenue DESC, stock_code COLLATE "C" LIMIT 15
"""

CANCELLATION_HOTSPOTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cancellation_rate DESC, total_revenue DESC, stock_code COLLATE "C") AS INT) AS rank,
       stock_code, description, total_revenue, cancellation_rate
FROM ({PRODUCT_PERFORMANCE_SQL})
WHERE cancellation_rate > 20 AND total_revenue > 10000
ORDER BY cancellation_rate DESC, total_revenue DESC, stock_code COLLATE "C" LIMIT 10
"""

EXPORT_MARKETS_SQL = f"""
WITH c AS ({COUNTRY_PERFORMANCE_SQL})
SELECT country, total_revenue, total_orders, active_customers,
       {_pct('total_revenue', '(SELECT sum(total_revenue) FROM c)')} AS revenue_share_pct
FROM c WHERE country IS NOT NULL AND country <> 'United Kingdom'
"""

REPEAT_REVENUE_SPLIT_SQL = f"""
WITH co AS ({CUSTOMER_ORDERS_SQL}),
g AS (SELECT is_repeat_customer, count(*) AS customers, sum(total_revenue) AS revenue FROM co GROUP BY 1)
SELECT is_repeat_customer, customers, revenue,
       {_pct('revenue', '(SELECT sum(revenue) FROM g)')} AS revenue_share_pct,
       {_pct('customers', '(SELECT sum(customers) FROM g)')} AS customer_share_pct
FROM g
"""

CAMPAIGN_AUDIENCES_SQL = f"""
WITH s AS ({CUSTOMER_RFM_SQL}),
p AS (SELECT DISTINCT campaign, segment FROM campaign_playbook)
SELECT p.campaign, s.customer_id, s.customer_segment, s.recency_days, s.frequency_orders, s.monetary_value
FROM s JOIN p ON p.segment = s.customer_segment
"""

IMPACT_SCENARIOS_SQL = f"""
WITH b AS (
  SELECT 'win_back' AS scenario, (SELECT sum(historical_revenue) FROM ({REVENUE_AT_RISK_SQL})) AS base, 0.10 AS lo, 0.10 AS hi
  UNION ALL
  SELECT 'vip', (SELECT sum(monetary_value) FROM ({CUSTOMER_RFM_SQL})
                 WHERE customer_segment IN ('Champions', 'Cannot Lose Them')), 0.30, 0.30
  UNION ALL
  SELECT 'second_order', (SELECT count(*) FROM ({CUSTOMER_ORDERS_SQL}) WHERE total_orders = 1)
                       * (SELECT kpi_value FROM ({EXECUTIVE_KPIS_SQL}) WHERE kpi_name = 'revenue_per_customer'), 0.10, 0.10
  UNION ALL
  SELECT 'cancellation_fix', (SELECT sum(total_revenue) FROM ({PRODUCT_PERFORMANCE_SQL})
                              WHERE cancellation_rate > 20 AND total_revenue > 10000), 0.25, 0.50
  UNION ALL
  SELECT 'international', (SELECT sum(total_revenue) FROM ({COUNTRY_PERFORMANCE_SQL})
                           WHERE country IS NULL OR country <> 'United Kingdom'), 0.05, 0.05
), r AS (SELECT scenario, round(CAST(coalesce(base, 0) AS DECIMAL(38,10)), 4) AS base, lo, hi FROM b)
SELECT scenario, base, CAST(lo AS DECIMAL(4,2)) AS rate_low, CAST(hi AS DECIMAL(4,2)) AS rate_high,
       round(base * CAST(lo AS DECIMAL(4,2)), 4) AS estimate_low, round(base * CAST(hi AS DECIMAL(4,2)), 4) AS estimate_high
FROM r
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}), rs AS ({RISK_SUMMARY_SQL}), cs AS ({COHORT_SUMMARY_SQL})
SELECT (SELECT kpi_value FROM ({EXECUTIVE_KPIS_SQL}) WHERE kpi_name = 'repeat_purchase_rate') AS repeat_purchase_rate,
       rs.revenue_at_risk, rs.recoverable_revenue,
       cs.avg_month3_retention_rate AS month3_retention_rate,
       cs.avg_month3_revenue_retention_rate AS month3_revenue_retention_rate,
       (SELECT invoice_month FROM m ORDER BY active_customers DESC, invoice_month LIMIT 1) AS peak_month,
       (SELECT active_customers FROM m ORDER BY active_customers DESC, invoice_month LIMIT 1) AS peak_active_customers,
       (SELECT max(invoice_month) FROM m) AS latest_month,
       (SELECT active_customers FROM m ORDER BY invoice_month DESC LIMIT 1) AS latest_active_customers
FROM rs, cs
"""

SEGMENT_SHIFTS_SQL = f"""
WITH after_rfm AS ({customer_rfm_sql()}),
before_rfm AS ({customer_rfm_sql(as_of="(SELECT max(invoice_date) FROM lines) - INTERVAL 90 DAY")})
SELECT b.customer_segment AS from_segment, a.customer_segment AS to_segment, count(*) AS customers
FROM after_rfm a LEFT JOIN before_rfm b USING (customer_id)
GROUP BY 1, 2
"""

CUSTOMER_360_SQL = f"""
WITH dim AS ({DIM_CUSTOMER_SQL}), co AS ({CUSTOMER_ORDERS_SQL}), rfm AS ({CUSTOMER_RFM_SQL}),
risk AS ({REVENUE_AT_RISK_SQL}), aud AS ({CAMPAIGN_AUDIENCES_SQL}),
camp AS (SELECT customer_id, list_sort(list_distinct(list(campaign))) AS campaigns FROM aud GROUP BY 1)
SELECT d.customer_id, d.first_purchase_date, d.primary_country, d.total_revenue,
       co.total_orders AS orders, co.total_revenue AS net_revenue, co.last_order_date,
       rfm.rfm_score, rfm.customer_segment, risk.inactivity_window,
       coalesce(camp.campaigns, []) AS campaigns
FROM dim d
LEFT JOIN co USING (customer_id) LEFT JOIN rfm USING (customer_id)
LEFT JOIN risk USING (customer_id) LEFT JOIN camp USING (customer_id)
"""
