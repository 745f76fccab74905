"""Independent DuckDB statements of the cleaning queries, used as test oracles.

Tables are visible as views under their own names (``retail_lines``).
"""

# Unicode white space, the same character class as the Spark side uses.
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
TS_SHAPE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"
NUMBER_SHAPE = r"[+-]?(\d+(\.\d*)?|\.\d+)"


def conformed_sql(source: str, extra: str = "") -> str:
    """SELECT of the conformed (typed, untrimmed) columns of a raw-line relation."""
    return f"""
SELECT invoice AS invoice_no, stock_code, description, quantity,
       CASE WHEN regexp_full_match(invoice_date, '{TS_SHAPE}')
            THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS invoice_date,
       TRY_CAST(round(price, 4) AS DECIMAL(12,4)) AS unit_price,
       CAST(CASE WHEN n - floor(n) > 0.5 OR (n - floor(n) = 0.5 AND floor(n) % 2 <> 0)
                 THEN floor(n) + 1 ELSE floor(n) END AS DECIMAL(38,0))::VARCHAR AS customer_id,
       country, source_sheet{extra}
FROM (SELECT *, CASE WHEN regexp_full_match(customer_id, '{NUMBER_SHAPE}')
                     THEN TRY_CAST(customer_id AS DECIMAL(38,8)) END AS n
      FROM {source})
"""


def flagged_sql(source: str, extra: str = "") -> str:
    """SELECT of the 17 staging columns from a relation of conformed columns."""
    return f"""
SELECT invoice_no, stock_code, description, quantity, invoice_date,
       strftime(invoice_date, '%Y-%m') AS invoice_month, unit_price, customer_id, country, source_sheet,
       coalesce(starts_with(invoice_no, 'C'), false) AS is_canceled,
       coalesce(quantity < 0, false) AS is_return,
       customer_id IS NULL AS is_missing_customer,
       coalesce(description = '', false) AS is_missing_description,
       coalesce(unit_price <= 0, false) AS is_zero_or_negative_price,
       invoice_date IS NULL AS is_invalid_invoice_date,
       CAST(quantity * unit_price AS DECIMAL(22,4)) AS line_revenue{extra}
FROM (SELECT regexp_replace(invoice_no, '^{WS}+|{WS}+$', '', 'g') AS invoice_no,
             regexp_replace(stock_code, '^{WS}+|{WS}+$', '', 'g') AS stock_code,
             regexp_replace(coalesce(description, 'Unknown'), '^{WS}+|{WS}+$', '', 'g') AS description,
             quantity, invoice_date, unit_price, customer_id,
             regexp_replace(regexp_replace(country, '{WS}+', ' ', 'g'), '^{WS}+|{WS}+$', '', 'g') AS country,
             source_sheet{extra}
      FROM {source})
"""


RAW_SELECT = (
    "SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, "
    "source_sheet FROM retail_lines"
)



def clean_lines_cte(name: str = "lines", raw_select: str = RAW_SELECT, extra: str = "") -> str:
    """CTEs that de-duplicate raw rows and clean them into a relation ``name``."""
    return f"""
{name}_deduplicated AS (SELECT DISTINCT * FROM ({raw_select})),
{name}_conformed AS ({conformed_sql(f'{name}_deduplicated', extra)}),
{name} AS ({flagged_sql(f'{name}_conformed', extra)})
"""


# The staging lines as a CTE named ``lines``; other oracles start from it.
CLEAN_LINES_CTE = clean_lines_cte()

CONFORM_RAW_LINES_SQL = conformed_sql("retail_lines")

DROP_DUPLICATE_LINES_SQL = f"SELECT DISTINCT * FROM ({RAW_SELECT})"

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM lines"

IDENTIFIED_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM lines WHERE customer_id IS NOT NULL"

CLEANING_SUMMARY_SQL = f"""
WITH {CLEAN_LINES_CTE}
SELECT r.n AS raw_input_rows, r.n - c.n AS duplicate_rows_removed, c.n AS clean_output_rows,
       c.identified AS customer_level_rows, c.guests AS excluded_rows_missing_customer_id,
       round_even(c.guests * 100.0 / c.n, 2) AS excluded_rows_missing_customer_id_pct_of_clean,
       c.canceled AS canceled_invoice_lines, c.returns AS return_lines,
       c.bad_price AS zero_or_negative_price_lines, c.bad_date AS invalid_invoice_dates,
       c.blank AS missing_description_after_fill
FROM (SELECT count(*) AS n FROM retail_lines) r,
     (SELECT count(*) AS n, count(customer_id) AS identified,
             count(*) FILTER (WHERE customer_id IS NULL) AS guests,
             count(*) FILTER (WHERE is_canceled) AS canceled,
             count(*) FILTER (WHERE is_return) AS returns,
             count(*) FILTER (WHERE is_zero_or_negative_price) AS bad_price,
             count(*) FILTER (WHERE is_invalid_invoice_date) AS bad_date,
             count(*) FILTER (WHERE description = '') AS blank
      FROM lines) c
"""
