"""DuckDB statements of the basket reports, used as test oracles."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE

COUNTRY_BUNDLES_SQL = f"""
WITH {CLEAN_LINES_CTE},
o AS (SELECT DISTINCT country, invoice_no, stock_code FROM lines
      WHERE NOT is_canceled AND invoice_no IS NOT NULL AND stock_code IS NOT NULL AND country IS NOT NULL
        AND stock_code NOT IN (SELECT stock_code FROM admin_codes)),
n AS (SELECT country, stock_code, count(*) AS orders FROM o GROUP BY 1, 2),
c AS (SELECT country, count(DISTINCT invoice_no) AS orders FROM o GROUP BY 1),
p AS (SELECT country, a.stock_code AS product_a, b.stock_code AS product_b, count(*) AS orders_together
      FROM o a JOIN o b USING (country, invoice_no) WHERE a.stock_code < b.stock_code GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY orders_together DESC, product_a, product_b) AS rank FROM p)
SELECT r.country, CAST(r.rank AS INT) AS rank, r.product_a, r.product_b, r.orders_together,
       round(CAST(r.orders_together * c.orders AS DECIMAL(28, 4)) / (a.orders * b.orders), 4) AS lift
FROM r JOIN c ON c.country = r.country
JOIN n a ON a.country = r.country AND a.stock_code = r.product_a
JOIN n b ON b.country = r.country AND b.stock_code = r.product_b
WHERE r.rank <= 15
"""

POST_PURCHASE_EMAILS_SQL = f"""
WITH {CLEAN_LINES_CTE},
t AS (SELECT CAST(max(invoice_date) AS DATE) AS as_of FROM lines),
own AS (SELECT DISTINCT customer_id, stock_code FROM lines WHERE NOT is_canceled AND customer_id IS NOT NULL),
b AS (SELECT customer_id, CAST(min(invoice_date) AS DATE) AS first_day FROM lines
      WHERE NOT is_canceled AND customer_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT invoice_no) = 1),
m AS (SELECT customer_id, d AS email_day, first_day + d AS send_date FROM b, (VALUES (14), (45)) v(d), t WHERE first_day + d > as_of),
p AS (SELECT stock_code, coalesce(sum(line_revenue) FILTER (WHERE NOT is_canceled), 0) AS revenue FROM lines
      WHERE stock_code IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM admin_codes) GROUP BY 1)
SELECT customer_id, email_day, send_date,
       (SELECT coalesce(list(stock_code ORDER BY revenue DESC, stock_code)[1:3], [])
        FROM p WHERE NOT EXISTS (FROM own WHERE own.customer_id = m.customer_id AND own.stock_code = p.stock_code)) AS offers
FROM m
"""
