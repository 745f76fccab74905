"""DuckDB statement of the cancellation causes, used as a test oracle."""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE

CANCELLATION_CAUSES_SQL = f"""
WITH {CLEAN_LINES_CTE},
l AS (SELECT invoice_no, is_canceled, stock_code, country, invoice_month,
             CAST(unit_price >= 1 AS INT) + CAST(unit_price >= 5 AS INT) + CAST(unit_price >= 20 AS INT) AS price_band,
             CAST(abs(quantity) >= 10 AS INT) + CAST(abs(quantity) >= 100 AS INT) AS quantity_band
      FROM lines WHERE invoice_no IS NOT NULL),
g AS (SELECT stock_code AS s, country AS c, invoice_month AS m, price_band AS p, quantity_band AS q,
             grouping(stock_code) AS gs, grouping(country) AS gc, grouping(invoice_month) AS gm, grouping(price_band) AS gp,
             grouping(quantity_band) AS gq, count(DISTINCT invoice_no) AS n,
             count(DISTINCT invoice_no) FILTER (WHERE is_canceled) AS k
      FROM l GROUP BY CUBE (stock_code, country, invoice_month, price_band, quantity_band)
      HAVING count(DISTINCT invoice_no) >= 200),
v AS (SELECT * FROM g WHERE (s IS NOT NULL OR gs = 1) AND (c IS NOT NULL OR gc = 1) AND (m IS NOT NULL OR gm = 1)
                        AND (p IS NOT NULL OR gp = 1) AND (q IS NOT NULL OR gq = 1))
SELECT s AS stock_code, c AS country, m AS invoice_month, p AS price_band, q AS quantity_band, n AS invoices,
       k AS canceled_invoices, round(CAST(k * 100 AS DECIMAL(28, 4)) / n, 4) AS cancellation_rate
FROM v WHERE gs + gc + gm + gp + gq < 5 AND k * 100 > n * 20 AND NOT EXISTS (
  FROM v w WHERE w.gs + w.gc + w.gm + w.gp + w.gq = v.gs + v.gc + v.gm + v.gp + v.gq + 1
    AND (w.gs = 1 OR w.s = v.s) AND (w.gc = 1 OR w.c = v.c) AND (w.gm = 1 OR w.m = v.m)
    AND (w.gp = 1 OR w.p = v.p) AND (w.gq = 1 OR w.q = v.q)
    AND v.k * w.n < 2 * w.k * v.n)
"""
