"""Independent DuckDB statements of the marts and dimensions, used as test oracles.

Each starts from the staging lines CTE of the cleaning oracle. Ratios are
computed in exact decimals and rounded half away from zero.
"""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE


def scope(lines_cte: str = CLEAN_LINES_CTE, as_of: str | None = None) -> str:
    """CTEs over a relation ``lines``: the as-of day (default: latest invoice day),
    lines not dated after it (``scoped``) and their attributed subset (``att``)."""
    day = as_of or "(SELECT max(invoice_date) FROM lines)"
    return f"""
{lines_cte},
as_of AS (SELECT CAST({day} AS DATE) AS d),
scoped AS (SELECT * FROM lines WHERE invoice_date IS NULL OR CAST(invoice_date AS DATE) <= (SELECT d FROM as_of)),
att AS (SELECT * FROM scoped WHERE NOT is_canceled AND customer_id IS NOT NULL)
"""


_SCOPE = scope()


def _pct(num: str, den: str) -> str:
    return f"round(CAST({num} AS DECIMAL(38,10)) * 100 / NULLIF(CAST({den} AS DECIMAL(38,10)), 0), 4)"


def _ratio(num: str, den: str) -> str:
    return f"round(CAST({num} AS DECIMAL(38,10)) / NULLIF(CAST({den} AS DECIMAL(38,10)), 0), 4)"


def executive_kpis_sql(lines_cte: str = CLEAN_LINES_CTE, as_of: str | None = None) -> str:
    return f"""
WITH {scope(lines_cte, as_of)},
l AS (SELECT coalesce(sum(line_revenue) FILTER (WHERE NOT is_canceled), 0) AS rev,
             coalesce(sum(line_revenue) FILTER (WHERE NOT is_canceled AND customer_id IS NOT NULL), 0) AS arev,
             count(DISTINCT invoice_no) FILTER (WHERE NOT is_canceled AND customer_id IS NOT NULL) AS orders,
             count(*) FILTER (WHERE is_canceled) AS canceled, count(*) AS n FROM scoped),
pc AS (SELECT customer_id, count(DISTINCT invoice_no) AS o FROM att GROUP BY 1),
c AS (SELECT count(*) AS customers, count(*) FILTER (WHERE o >= 2) AS rep,
             count(*) FILTER (WHERE o = 1) AS one FROM pc)
SELECT k.name AS kpi_name, k.value AS kpi_value, k.unit AS kpi_unit, (SELECT d FROM as_of) AS as_of_date
FROM l, c, LATERAL (VALUES
  ('total_revenue', CAST(l.rev AS DECIMAL(38,4)), 'GBP'),
  ('total_revenue_customer_attributed', CAST(l.arev AS DECIMAL(38,4)), 'GBP'),
  ('total_orders', CAST(l.orders AS DECIMAL(38,4)), 'count'),
  ('total_customers', CAST(c.customers AS DECIMAL(38,4)), 'count'),
  ('average_order_value', {_ratio('l.arev', 'l.orders')}, 'GBP'),
  ('revenue_per_customer', {_ratio('l.arev', 'c.customers')}, 'GBP'),
  ('repeat_purchase_rate', {_pct('c.rep', 'c.customers')}, 'percent'),
  ('one_time_buyer_rate', {_pct('c.one', 'c.customers')}, 'percent'),
  ('cancellation_line_rate', {_pct('l.canceled', 'l.n')}, 'percent')
) AS k(name, value, unit)
"""


EXECUTIVE_KPIS_SQL = executive_kpis_sql()

_CUSTOMER_MONTHS = """
cm AS (SELECT customer_id, invoice_month, sum(line_revenue) AS rev, count(DISTINCT invoice_no) AS orders
       FROM att WHERE invoice_month IS NOT NULL GROUP BY 1, 2),
cmf AS (SELECT *, min(invoice_month) OVER (PARTITION BY customer_id) AS first_month FROM cm)
"""

def monthly_revenue_sql(lines_cte: str = CLEAN_LINES_CTE) -> str:
    return f"""
WITH {scope(lines_cte)}, {_CUSTOMER_MONTHS}
SELECT invoice_month, sum(rev) AS total_revenue, sum(orders) AS total_orders, count(*) AS active_customers,
       coalesce(sum(rev) FILTER (WHERE invoice_month = first_month), 0) AS new_customer_revenue,
       coalesce(sum(rev) FILTER (WHERE invoice_month <> first_month), 0) AS returning_customer_revenue
FROM cmf GROUP BY invoice_month
"""


MONTHLY_REVENUE_SQL = monthly_revenue_sql()

def customer_orders_sql(lines_cte: str = CLEAN_LINES_CTE) -> str:
    return f"""
WITH {scope(lines_cte)}
SELECT customer_id, count(DISTINCT invoice_no) AS total_orders, sum(line_revenue) AS total_revenue,
       CAST(min(invoice_date) AS DATE) AS first_order_date, CAST(max(invoice_date) AS DATE) AS last_order_date,
       count(DISTINCT invoice_no) >= 2 AS is_repeat_customer
FROM att GROUP BY customer_id
"""


CUSTOMER_ORDERS_SQL = customer_orders_sql()

def cohort_retention_sql(lines_cte: str = CLEAN_LINES_CTE) -> str:
    return f"""
WITH {scope(lines_cte)}, {_CUSTOMER_MONTHS},
sizes AS (SELECT first_month, count(*) AS size FROM cmf WHERE invoice_month = first_month GROUP BY 1),
cells AS (SELECT first_month AS cohort_month, invoice_month AS activity_month, count(*) AS retained,
                 sum(rev) AS revenue FROM cmf GROUP BY 1, 2),
m0 AS (SELECT cohort_month, revenue AS rev0 FROM cells WHERE activity_month = cohort_month)
SELECT c.cohort_month, c.activity_month,
       (CAST(substr(c.activity_month, 1, 4) AS INT) * 12 + CAST(substr(c.activity_month, 6, 2) AS INT))
     - (CAST(substr(c.cohort_month, 1, 4) AS INT) * 12 + CAST(substr(c.cohort_month, 6, 2) AS INT))
         AS months_since_first_purchase,
       s.size AS cohort_size, c.retained AS retained_customers,
       {_pct('c.retained', 's.size')} AS retention_rate,
       c.revenue AS cohort_revenue,
       {_pct('c.revenue', 'm0.rev0')} AS revenue_retention_rate
FROM cells c JOIN sizes s ON s.first_month = c.cohort_month LEFT JOIN m0 ON m0.cohort_month = c.cohort_month
"""


COHORT_RETENTION_SQL = cohort_retention_sql()

_ORDERS = """
co AS (SELECT customer_id, count(DISTINCT invoice_no) AS total_orders, sum(line_revenue) AS total_revenue,
              CAST(max(invoice_date) AS DATE) AS last_order_date FROM att GROUP BY 1),
cod AS (SELECT co.*, (SELECT d FROM as_of) - last_order_date AS days_idle FROM co)
"""

def customer_rfm_sql(lines_cte: str = CLEAN_LINES_CTE, as_of: str | None = None) -> str:
    return f"""
WITH {scope(lines_cte, as_of)}, {_ORDERS},
s AS (SELECT customer_id, days_idle AS recency_days, total_orders AS frequency_orders, total_revenue AS monetary_value,
             ntile(5) OVER (ORDER BY days_idle DESC NULLS FIRST, customer_id) AS r,
             ntile(5) OVER (ORDER BY total_orders ASC NULLS LAST, customer_id) AS f,
             ntile(5) OVER (ORDER BY total_revenue ASC NULLS LAST, customer_id) AS m
      FROM cod)
SELECT customer_id, recency_days, frequency_orders, monetary_value, r AS r_score, f AS f_score, m AS m_score,
       CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_score,
       CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
            WHEN r >= 3 AND f >= 4 AND m >= 4 THEN 'Loyal Customers'
            WHEN r >= 4 AND f <= 2 THEN 'New Customers'
            WHEN r >= 4 AND f = 3 THEN 'Potential Loyalists'
            WHEN r = 3 AND f <= 2 THEN 'Promising'
            WHEN r = 3 AND f = 3 THEN 'Need Attention'
            WHEN r = 2 AND f <= 2 THEN 'About to Sleep'
            WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'Cannot Lose Them'
            WHEN r <= 2 AND f >= 3 THEN 'At Risk'
            WHEN r <= 2 AND f <= 2 THEN 'Hibernating'
            ELSE 'Others' END AS customer_segment
FROM s
"""


CUSTOMER_RFM_SQL = customer_rfm_sql()

def revenue_at_risk_sql(lines_cte: str = CLEAN_LINES_CTE) -> str:
    return f"""
WITH {scope(lines_cte)}, {_ORDERS},
q AS (SELECT *, ntile(4) OVER (ORDER BY total_revenue ASC NULLS LAST, customer_id) AS tile FROM cod)
SELECT customer_id, last_order_date AS last_purchase_date, days_idle AS days_since_last_purchase,
       total_revenue AS historical_revenue,
       CASE WHEN days_idle >= 180 THEN '180d' WHEN days_idle >= 120 THEN '120d' ELSE '90d' END AS inactivity_window,
       round(total_revenue * 0.10, 4) AS potential_recoverable_revenue
FROM q WHERE tile = 4 AND days_idle >= 90
"""


REVENUE_AT_RISK_SQL = revenue_at_risk_sql()

def product_performance_sql(lines_cte: str = CLEAN_LINES_CTE) -> str:
    return f"""
WITH {lines_cte}
SELECT stock_code, max(description COLLATE "C") AS description,
       coalesce(sum(line_revenue) FILTER (WHERE NOT is_canceled), 0) AS total_revenue,
       coalesce(sum(quantity) FILTER (WHERE NOT is_canceled), 0) AS total_quantity,
       {_pct('count(*) FILTER (WHERE is_canceled)', 'count(*)')} AS cancellation_rate
FROM lines GROUP BY stock_code
"""


PRODUCT_PERFORMANCE_SQL = product_performance_sql()

def country_performance_sql(lines_cte: str = CLEAN_LINES_CTE) -> str:
    return f"""
WITH {lines_cte}
SELECT country, coalesce(sum(line_revenue) FILTER (WHERE NOT is_canceled), 0) AS total_revenue,
       count(DISTINCT invoice_no) FILTER (WHERE NOT is_canceled AND customer_id IS NOT NULL) AS total_orders,
       count(DISTINCT customer_id) FILTER (WHERE NOT is_canceled) AS active_customers
FROM lines GROUP BY country
"""


COUNTRY_PERFORMANCE_SQL = country_performance_sql()

def dim_customer_sql(lines_cte: str = CLEAN_LINES_CTE) -> str:
    return f"""
WITH {lines_cte},
ident AS (SELECT * FROM lines WHERE customer_id IS NOT NULL),
cc AS (SELECT customer_id, country, count(*) AS n FROM ident WHERE country IS NOT NULL GROUP BY 1, 2),
top AS (SELECT customer_id, country FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country COLLATE "C") AS rk FROM cc)
        WHERE rk = 1),
agg AS (SELECT customer_id, CAST(min(invoice_date) AS DATE) AS first_purchase_date,
               count(DISTINCT invoice_no) FILTER (WHERE NOT is_canceled) AS total_orders,
               coalesce(sum(line_revenue), 0) AS total_revenue
        FROM ident GROUP BY 1)
SELECT a.customer_id, a.first_purchase_date, strftime(a.first_purchase_date, '%Y-%m') AS first_purchase_month,
       t.country AS primary_country, a.total_orders, a.total_revenue, a.total_orders >= 2 AS is_repeat_customer
FROM agg a LEFT JOIN top t USING (customer_id)
"""


DIM_CUSTOMER_SQL = dim_customer_sql()

def dim_date_sql(lines_cte: str = CLEAN_LINES_CTE) -> str:
    return f"""
WITH {lines_cte},
b AS (SELECT CAST(min(invoice_date) AS DATE) AS s, CAST(max(invoice_date) AS DATE) AS e FROM lines),
d AS (SELECT CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS full_date FROM b)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INT) AS date_key, full_date, year(full_date) AS year,
       month(full_date) AS month, strftime(full_date, '%B') AS month_name, quarter(full_date) AS quarter,
       strftime(full_date, '%Y-%m') AS year_month
FROM d
"""


DIM_DATE_SQL = dim_date_sql()
