"""Independent DuckDB statements of the quality checks and profiles, used as test oracles.

The checks take no expected values here, so every comparison with a missing
expectation reports ``fail`` and the invariants compare with zero.
"""

from tillroll.operators.cleaning_sql import CLEAN_LINES_CTE, TS_SHAPE
from tillroll.operators.marts_sql import COHORT_RETENTION_SQL


def _unpivot(values: str, source: str, zero: bool = False) -> str:
    expected = "0" if zero else "NULL"
    status = "CASE WHEN actual_value = 0 THEN 'ok' ELSE 'fail' END" if zero else "'fail'"
    return f"""
SELECT check_name, CAST({expected} AS BIGINT) AS expected_value, CAST(actual_value AS BIGINT) AS actual_value,
       {status} AS status
FROM (SELECT * FROM {source}) t, LATERAL (VALUES {values}) v(check_name, actual_value)
"""


CHECK_FLAG_VOLUMES_SQL = f"""
WITH {CLEAN_LINES_CTE},
a AS (SELECT count(*) FILTER (WHERE is_missing_customer) AS m, count(*) FILTER (WHERE is_canceled) AS c,
             count(*) FILTER (WHERE is_return) AS r, count(*) FILTER (WHERE is_zero_or_negative_price) AS z,
             count(*) FILTER (WHERE is_invalid_invoice_date) AS d FROM lines)
{_unpivot("('missing_customer_lines', t.m), ('canceled_lines', t.c), ('return_lines', t.r), "
          "('zero_or_negative_price_lines', t.z), ('invalid_invoice_date_lines', t.d)", "a")}
"""

CHECK_DATE_RANGE_SQL = f"""
WITH {CLEAN_LINES_CTE},
a AS (SELECT CAST(strftime(min(invoice_date), '%Y%m%d') AS BIGINT) AS lo,
             CAST(strftime(max(invoice_date), '%Y%m%d') AS BIGINT) AS hi FROM lines)
{_unpivot("('min_invoice_date_key', t.lo), ('max_invoice_date_key', t.hi)", "a")}
"""

CHECK_DISTINCT_COUNTS_SQL = f"""
WITH {CLEAN_LINES_CTE},
a AS (SELECT (SELECT count(DISTINCT cohort_month) FROM ({COHORT_RETENTION_SQL})) AS months,
             (SELECT count(DISTINCT customer_id) FROM lines) AS customers)
{_unpivot("('mart_cohort_distinct_months', t.months), ('stg_distinct_customers', t.customers)", "a")}
"""

CHECK_INVARIANTS_SQL = f"""
WITH {CLEAN_LINES_CTE},
a AS (SELECT count(*) FILTER (WHERE is_canceled IS DISTINCT FROM starts_with(invoice_no, 'C')) AS c,
             count(*) FILTER (WHERE is_return IS DISTINCT FROM (quantity < 0)) AS r,
             count(*) FILTER (WHERE is_missing_customer IS DISTINCT FROM (customer_id IS NULL)) AS m,
             count(*) FILTER (WHERE is_zero_or_negative_price IS DISTINCT FROM (unit_price <= 0)) AS z,
             count(*) FILTER (WHERE line_revenue IS DISTINCT FROM quantity * unit_price) AS l,
             (SELECT count(*) FROM ({COHORT_RETENTION_SQL})
              WHERE months_since_first_purchase = 0 AND retention_rate IS DISTINCT FROM 100) AS zero
      FROM lines)
{_unpivot("('canceled_flag_mismatch', t.c), ('return_flag_mismatch', t.r), "
          "('missing_customer_flag_mismatch', t.m), ('zero_price_flag_mismatch', t.z), "
          "('line_revenue_mismatch', t.l), ('cohort_month_zero_retention_mismatch', t.zero)", "a", zero=True)}
"""

PROFILE_TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, value COLLATE "C") AS INT) AS rank, value, rows
FROM (SELECT coalesce(country, 'NULL') AS value, count(*) AS rows FROM retail_lines GROUP BY 1)
ORDER BY rows DESC, value COLLATE "C" LIMIT 15
"""

PROFILE_RAW_SQL = f"""
WITH r AS (SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, source_sheet,
                  CASE WHEN regexp_full_match(invoice_date, '{TS_SHAPE}')
                       THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END AS ts,
                  CAST(quantity AS DOUBLE) * price AS v
           FROM retail_lines),
q AS (SELECT quantile_cont(v, 0.99) AS p99, quantile_cont(v, 0.999) AS p999 FROM r),
tc AS (SELECT value, rows FROM ({PROFILE_TOP_VALUES_SQL})),
ss AS (SELECT source_sheet AS value, count(*) AS rows FROM r WHERE source_sheet IS NOT NULL GROUP BY 1)
SELECT count(*) AS row_count, 9 AS column_count, min(ts) AS min_date, max(ts) AS max_date,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date,
                                          price, customer_id, country, source_sheet FROM r)) AS duplicate_rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer_id,
       round_even(count(*) FILTER (WHERE customer_id IS NULL) * 100.0 / count(*), 2) AS missing_customer_id_pct,
       count(*) FILTER (WHERE description IS NULL) AS missing_description,
       round_even(count(*) FILTER (WHERE description IS NULL) * 100.0 / count(*), 2) AS missing_description_pct,
       count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
       count(*) FILTER (WHERE quantity = 0) AS zero_quantity,
       count(*) FILTER (WHERE price < 0) AS negative_unit_price,
       count(*) FILTER (WHERE price = 0) AS zero_unit_price,
       count(*) FILTER (WHERE starts_with(invoice, 'C')) AS canceled_invoice_lines,
       count(DISTINCT invoice) FILTER (WHERE starts_with(invoice, 'C')) AS distinct_canceled_invoices,
       count(*) FILTER (WHERE country IS NULL) AS null_country,
       count(*) FILTER (WHERE ts IS NULL) AS invalid_dates,
       count(DISTINCT invoice) AS distinct_invoices, count(DISTINCT customer_id) AS distinct_customers,
       count(DISTINCT stock_code) AS distinct_stock_codes, count(DISTINCT country) AS distinct_countries,
       (SELECT p99 FROM q) AS line_value_p99, (SELECT p999 FROM q) AS line_value_p999,
       count(*) FILTER (WHERE v > (SELECT p999 FROM q)) AS outlier_lines_above_p999,
       (SELECT map(list(value), list(rows)) FROM tc) AS top_countries,
       (SELECT map(list(value), list(rows)) FROM ss) AS source_sheets
FROM r
"""


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


def row_counts_sql() -> str:
    from tillroll.operators import marts_sql as m

    tables = [
        ("raw_row_count", "SELECT * FROM retail_lines"),
        ("stg_row_count", f"WITH {CLEAN_LINES_CTE} SELECT * FROM lines"),
        ("dim_customer_count", m.DIM_CUSTOMER_SQL),
        ("dim_date_count", m.DIM_DATE_SQL),
        ("mart_monthly_revenue_rows", m.MONTHLY_REVENUE_SQL),
        ("mart_customer_orders_rows", m.CUSTOMER_ORDERS_SQL),
        ("mart_executive_kpis_rows", m.EXECUTIVE_KPIS_SQL),
        ("mart_cohort_retention_rows", m.COHORT_RETENTION_SQL),
        ("mart_customer_rfm_rows", m.CUSTOMER_RFM_SQL),
        ("mart_revenue_at_risk_rows", m.REVENUE_AT_RISK_SQL),
        ("mart_product_performance_rows", m.PRODUCT_PERFORMANCE_SQL),
        ("mart_country_performance_rows", m.COUNTRY_PERFORMANCE_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, CAST(NULL AS BIGINT) AS expected_value, "
        f"CAST({_count(sql)} AS BIGINT) AS actual_value, 'fail' AS status"
        for name, sql in tables
    )


CHECK_ROW_COUNTS_SQL = row_counts_sql()

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({sql})"
    for sql in (
        CHECK_ROW_COUNTS_SQL,
        CHECK_DISTINCT_COUNTS_SQL,
        CHECK_FLAG_VOLUMES_SQL,
        CHECK_INVARIANTS_SQL,
        CHECK_DATE_RANGE_SQL,
    )
)


def _reconcile_sql() -> str:
    from tillroll.operators import marts_sql as m

    return f"""
WITH co AS ({m.CUSTOMER_ORDERS_SQL}), rfm AS ({m.CUSTOMER_RFM_SQL}), risk AS ({m.REVENUE_AT_RISK_SQL}),
k AS ({m.EXECUTIVE_KPIS_SQL}),
a AS (SELECT count(*) FILTER (WHERE co.total_orders IS DISTINCT FROM rfm.frequency_orders) AS f,
             count(*) FILTER (WHERE co.total_revenue IS DISTINCT FROM rfm.monetary_value) AS m
      FROM co FULL JOIN rfm USING (customer_id)),
b AS (SELECT count(*) FILTER (WHERE risk.historical_revenue IS DISTINCT FROM co.total_revenue) AS r
      FROM risk LEFT JOIN co USING (customer_id)),
c AS (SELECT CASE WHEN (SELECT sum(total_revenue) FROM co) IS NOT DISTINCT FROM
                       (SELECT kpi_value FROM k WHERE kpi_name = 'total_revenue_customer_attributed')
                  THEN 0 ELSE 1 END AS t),
t AS (SELECT * FROM a, b, c)
{_unpivot("('rfm_frequency_mismatch', t.f), ('rfm_monetary_mismatch', t.m), "
          "('risk_revenue_mismatch', t.r), ('attributed_total_mismatch', t.t)", "t", zero=True)}
"""


RECONCILE_MARTS_SQL = _reconcile_sql()


def _constraints_sql() -> str:
    from tillroll.operators import marts_sql as m

    stg = f"WITH {CLEAN_LINES_CTE} SELECT * FROM lines"
    # (table, statement, unique keys, required columns)
    tables = [
        ("stg_transactions", stg, [], ["invoice_no", "is_canceled", "is_return", "is_missing_customer",
                                       "is_missing_description", "is_zero_or_negative_price",
                                       "is_invalid_invoice_date"]),
        ("dim_date", m.DIM_DATE_SQL, ["date_key", "full_date"], ["date_key"]),
        ("dim_customer", m.DIM_CUSTOMER_SQL, ["customer_id"], ["customer_id"]),
        ("customer_orders", m.CUSTOMER_ORDERS_SQL, ["customer_id"], ["customer_id"]),
        ("customer_rfm", m.CUSTOMER_RFM_SQL, ["customer_id"], ["customer_id"]),
        ("revenue_at_risk", m.REVENUE_AT_RISK_SQL, ["customer_id"], ["customer_id"]),
        ("monthly_revenue", m.MONTHLY_REVENUE_SQL, ["invoice_month"], ["invoice_month"]),
        ("cohort_retention", m.COHORT_RETENTION_SQL, ["cohort_month, activity_month"], ["cohort_month", "activity_month"]),
        ("product_performance", m.PRODUCT_PERFORMANCE_SQL, ["stock_code"], ["stock_code"]),
        ("country_performance", m.COUNTRY_PERFORMANCE_SQL, ["country"], ["country"]),
        ("executive_kpis", m.EXECUTIVE_KPIS_SQL, ["kpi_name"], ["kpi_name"]),
    ]
    parts = []
    for table, sql, uniques, required in tables:
        for key in uniques:
            parts.append(
                f"SELECT '{table}' AS table_name, 'unique:{key.replace(', ', ',')}' AS constraint_name, "
                f"CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM ({sql}) GROUP BY {key}) WHERE n > 1), 0) AS BIGINT) AS violations"
            )
        for col in required:
            parts.append(
                f"SELECT '{table}' AS table_name, 'not_null:{col}' AS constraint_name, "
                f"CAST((SELECT count(*) FROM ({sql}) WHERE {col} IS NULL) AS BIGINT) AS violations"
            )
    return f"""
SELECT table_name, constraint_name, violations, CASE WHEN violations = 0 THEN 'ok' ELSE 'fail' END AS status
FROM ({' UNION ALL '.join(parts)})
"""


CHECK_CONSTRAINTS_SQL = _constraints_sql()
