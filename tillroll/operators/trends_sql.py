"""Independent DuckDB statement of the product trend, used as a test oracle.

It starts from the staging lines CTE of the cleaning oracle and finds the
previous month by a self-join on the calendar month before, where the Spark
operator uses a window.
"""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE


def _pct(num: str, den: str) -> str:
    return f"round(CAST({num} AS DECIMAL(38,10)) * 100 / NULLIF(CAST({den} AS DECIMAL(38,10)), 0), 4)"


def product_monthly_trend_sql(lines_cte: str = CLEAN_LINES_CTE) -> str:
    return f"""
WITH {lines_cte},
pm AS (SELECT stock_code, invoice_month,
              coalesce(sum(line_revenue) FILTER (WHERE NOT is_canceled), 0) AS total_revenue,
              coalesce(sum(quantity) FILTER (WHERE NOT is_canceled), 0) AS total_quantity,
              count(*) AS total_lines, count(*) FILTER (WHERE is_canceled) AS canceled_lines
       FROM lines GROUP BY stock_code, invoice_month)
SELECT pm.stock_code, pm.invoice_month, pm.total_revenue, pm.total_quantity, pm.total_lines,
       pm.canceled_lines, {_pct('pm.canceled_lines', 'pm.total_lines')} AS cancellation_rate,
       prev.total_revenue AS previous_month_revenue,
       CASE WHEN prev.total_revenue > 0
            THEN {_pct('pm.total_revenue - prev.total_revenue', 'prev.total_revenue')} END AS revenue_change_pct
FROM pm LEFT JOIN pm AS prev
  ON prev.stock_code IS NOT DISTINCT FROM pm.stock_code
 AND prev.invoice_month = strftime(CAST(pm.invoice_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


PRODUCT_MONTHLY_TREND_SQL = product_monthly_trend_sql()
