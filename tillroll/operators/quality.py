"""Data-quality checks over the built warehouse.

Every check is a row ``(check_name, expected_value, actual_value, status)``
with status ``ok`` on equality and ``fail`` otherwise. Checks on one table are
fused into a single aggregation and then unpivoted, so each table is scanned
once however many checks read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_COUNT_CHECKS = [
    ("raw_row_count", "raw"),
    ("stg_row_count", "stg_transactions"),
    ("dim_customer_count", "dim_customer"),
    ("dim_date_count", "dim_date"),
    ("mart_monthly_revenue_rows", "mart_monthly_revenue"),
    ("mart_customer_orders_rows", "mart_customer_orders"),
    ("mart_executive_kpis_rows", "mart_executive_kpis"),
    ("mart_cohort_retention_rows", "mart_cohort_retention"),
    ("mart_customer_rfm_rows", "mart_customer_rfm"),
    ("mart_revenue_at_risk_rows", "mart_revenue_at_risk"),
    ("mart_product_performance_rows", "mart_product_performance"),
    ("mart_country_performance_rows", "mart_country_performance"),
]


class QualityCheckFailed(RuntimeError):
    """At least one data-quality check failed."""


def _status(expected: Column, actual: Column) -> Column:
    ok = expected.isNotNull() & actual.eqNullSafe(expected)
    return F.when(ok, F.lit("ok")).otherwise(F.lit("fail"))


def _checks_from_row(row: DataFrame, names: list[str], expected: dict[str, int] | None) -> DataFrame:
    """Unpivot one row of actual values into check rows."""
    expected = expected or {}
    long = row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("actual_value"))
                    for n in names
                ]
            )
        )
    )
    out = long.withColumn("expected_value", _expected_column(names, expected))
    return out.select(
        "check_name",
        "expected_value",
        "actual_value",
        _status(F.col("expected_value"), F.col("actual_value")).alias("status"),
    )


def _expected_column(names: list[str], expected: dict[str, int]) -> Column:
    given = {n: expected[n] for n in names if expected.get(n) is not None}
    if not given:
        return F.lit(None).cast("bigint")
    mapping = F.create_map(*[x for n, v in given.items() for x in (F.lit(n), F.lit(int(v)).cast("bigint"))])
    return F.element_at(mapping, F.col("check_name"))


def _row_counts(tables: dict[str, DataFrame], checks: list[tuple[str, str]]) -> DataFrame:
    """One row with the number of rows of each table named in ``checks``."""
    counts = None
    for check, table in checks:
        one = tables[table].agg(F.count(F.lit(1)).alias(check))
        counts = one if counts is None else counts.crossJoin(one)
    return counts


def check_row_counts(tables: dict[str, DataFrame], expected: dict[str, int] | None = None) -> DataFrame:
    """Twelve row-count checks of raw, staging, both dimensions and the eight marts."""
    return _checks_from_row(_row_counts(tables, ROW_COUNT_CHECKS), [c for c, _ in ROW_COUNT_CHECKS], expected)


DISTINCT_CHECKS = ["mart_cohort_distinct_months", "stg_distinct_customers"]


def _distinct_cohorts() -> Column:
    return F.count_distinct("cohort_month").alias("mart_cohort_distinct_months")


def _distinct_customers() -> Column:
    return F.count_distinct("customer_id").alias("stg_distinct_customers")


def check_distinct_counts(lines: DataFrame, cohorts: DataFrame, expected: dict[str, int] | None = None) -> DataFrame:
    """Distinct cohorts in the cohort mart and distinct customers in staging."""
    row = cohorts.agg(_distinct_cohorts()).crossJoin(lines.agg(_distinct_customers()))
    return _checks_from_row(row, DISTINCT_CHECKS, expected)


FLAG_CHECKS = [
    ("missing_customer_lines", "is_missing_customer"),
    ("canceled_lines", "is_canceled"),
    ("return_lines", "is_return"),
    ("zero_or_negative_price_lines", "is_zero_or_negative_price"),
    ("invalid_invoice_date_lines", "is_invalid_invoice_date"),
]


def _flag_volumes() -> list[Column]:
    return [F.count_if(F.col(flag)).alias(name) for name, flag in FLAG_CHECKS]


def check_flag_volumes(lines: DataFrame, expected: dict[str, int] | None = None) -> DataFrame:
    """Counts of the five defect flags."""
    return _checks_from_row(lines.agg(*_flag_volumes()), [name for name, _ in FLAG_CHECKS], expected)


INVARIANTS = [
    "canceled_flag_mismatch",
    "return_flag_mismatch",
    "missing_customer_flag_mismatch",
    "zero_price_flag_mismatch",
    "line_revenue_mismatch",
    "cohort_month_zero_retention_mismatch",
]


def _mismatch(stored: str, recomputed: Column) -> Column:
    return F.count_if(~F.col(stored).eqNullSafe(recomputed))


def _line_mismatches(cancel_prefix: str) -> list[Column]:
    return [
        _mismatch("is_canceled", F.col("invoice_no").startswith(cancel_prefix)).alias("canceled_flag_mismatch"),
        _mismatch("is_return", F.col("quantity") < 0).alias("return_flag_mismatch"),
        _mismatch("is_missing_customer", F.col("customer_id").isNull()).alias("missing_customer_flag_mismatch"),
        _mismatch("is_zero_or_negative_price", F.col("unit_price") <= 0).alias("zero_price_flag_mismatch"),
        _mismatch("line_revenue", F.col("quantity") * F.col("unit_price")).alias("line_revenue_mismatch"),
    ]


def _cohort_mismatch() -> Column:
    month_zero = F.col("months_since_first_purchase") == 0
    return F.count_if(month_zero & ~F.col("retention_rate").eqNullSafe(F.lit(100))).alias(
        "cohort_month_zero_retention_mismatch"
    )


def check_invariants(lines: DataFrame, cohorts: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Six checks expecting zero: stored flags and revenue agree with their rules,
    and every cohort keeps 100 % of its members in month 0."""
    row = lines.agg(*_line_mismatches(cancel_prefix)).crossJoin(cohorts.agg(_cohort_mismatch()))
    return _checks_from_row(row, INVARIANTS, dict.fromkeys(INVARIANTS, 0))


def _date_key(ts: Column) -> Column:
    day = F.to_date(ts)
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


DATE_CHECKS = ["min_invoice_date_key", "max_invoice_date_key"]


def _date_range() -> list[Column]:
    return [_date_key(f("invoice_date")).alias(name) for f, name in zip((F.min, F.max), DATE_CHECKS)]


def check_date_range(lines: DataFrame, expected: dict[str, int] | None = None) -> DataFrame:
    """Earliest and latest invoice day as ``yyyyMMdd`` numbers."""
    return _checks_from_row(lines.agg(*_date_range()), DATE_CHECKS, expected)


def quality_report(tables: dict[str, DataFrame], expected: dict[str, int] | None = None, cancel_prefix: str = "C") -> DataFrame:
    """All 27 checks: row counts, distinct counts, flag volumes, invariants, date range.

    Staging and the cohort mart are each aggregated once for all their checks.
    """
    counted = {table: F.count(F.lit(1)).alias(check) for check, table in ROW_COUNT_CHECKS}
    staging = tables["stg_transactions"].agg(
        counted["stg_transactions"], _distinct_customers(), *_flag_volumes(), *_line_mismatches(cancel_prefix), *_date_range()
    )
    cohorts = tables["mart_cohort_retention"].agg(counted["mart_cohort_retention"], _distinct_cohorts(), _cohort_mismatch())
    rest = [(c, t) for c, t in ROW_COUNT_CHECKS if t not in ("stg_transactions", "mart_cohort_retention")]
    names = [c for c, _ in ROW_COUNT_CHECKS] + DISTINCT_CHECKS + [c for c, _ in FLAG_CHECKS] + INVARIANTS + DATE_CHECKS
    row = staging.crossJoin(cohorts).crossJoin(_row_counts(tables, rest))
    return _checks_from_row(row, names, {**(expected or {}), **dict.fromkeys(INVARIANTS, 0)})


# Key and required columns of each built table; key columns are required too.
CONSTRAINTS = [
    (
        "stg_transactions",
        [],
        [
            "invoice_no",
            "is_canceled",
            "is_return",
            "is_missing_customer",
            "is_missing_description",
            "is_zero_or_negative_price",
            "is_invalid_invoice_date",
        ],
    ),
    ("dim_date", [["date_key"], ["full_date"]], ["date_key"]),
    ("dim_customer", [["customer_id"]], ["customer_id"]),
    ("customer_orders", [["customer_id"]], ["customer_id"]),
    ("customer_rfm", [["customer_id"]], ["customer_id"]),
    ("revenue_at_risk", [["customer_id"]], ["customer_id"]),
    ("monthly_revenue", [["invoice_month"]], ["invoice_month"]),
    ("cohort_retention", [["cohort_month", "activity_month"]], ["cohort_month", "activity_month"]),
    ("product_performance", [["stock_code"]], ["stock_code"]),
    ("country_performance", [["country"]], ["country"]),
    ("executive_kpis", [["kpi_name"]], ["kpi_name"]),
]


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys (every row of a repeated key counts) and NULLs in required columns."""
    parts = []
    for table, uniques, required in CONSTRAINTS:
        df = tables[table]
        for cols in uniques:
            dup = (
                df.groupBy(*cols)
                .agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
                .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
            )
            parts.append(
                dup.select(
                    F.lit(table).alias("table_name"),
                    F.lit("unique:" + ",".join(cols)).alias("constraint_name"),
                    "violations",
                )
            )
        if required:
            nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
            parts.append(
                nulls.select(
                    F.inline(
                        F.array(
                            *[
                                F.struct(
                                    F.lit(table).alias("table_name"),
                                    F.lit("not_null:" + c).alias("constraint_name"),
                                    F.col(c).cast("bigint").alias("violations"),
                                )
                                for c in required
                            ]
                        )
                    )
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("violations") == 0, "ok").otherwise("fail"))


def reconcile_marts(customers: DataFrame, rfm: DataFrame, risk: DataFrame, kpis: DataFrame) -> DataFrame:
    """Four checks expecting zero: RFM and at-risk figures equal customer orders,
    and the customer revenue total equals the attributed revenue KPI."""
    co = customers.select("customer_id", "total_orders", "total_revenue")
    vs_rfm = co.join(rfm.select("customer_id", "frequency_orders", "monetary_value"), "customer_id", "full")
    rfm_row = vs_rfm.agg(
        F.count_if(~F.col("frequency_orders").eqNullSafe(F.col("total_orders"))).alias("rfm_frequency_mismatch"),
        F.count_if(~F.col("monetary_value").eqNullSafe(F.col("total_revenue"))).alias("rfm_monetary_mismatch"),
    )
    vs_risk = risk.select("customer_id", "historical_revenue").join(co, "customer_id", "left")
    risk_row = vs_risk.agg(
        F.count_if(~F.col("historical_revenue").eqNullSafe(F.col("total_revenue"))).alias("risk_revenue_mismatch")
    )
    kpi = kpis.where(F.col("kpi_name") == "total_revenue_customer_attributed").agg(F.max("kpi_value").alias("kpi"))
    total_row = co.agg(F.sum("total_revenue").alias("total")).crossJoin(kpi).select(
        F.when(F.col("total").eqNullSafe(F.col("kpi")), 0).otherwise(1).alias("attributed_total_mismatch")
    )
    row = rfm_row.crossJoin(risk_row).crossJoin(total_row)
    names = ["rfm_frequency_mismatch", "rfm_monetary_mismatch", "risk_revenue_mismatch", "attributed_total_mismatch"]
    return _checks_from_row(row, names, dict.fromkeys(names, 0))


def overall(report: DataFrame) -> DataFrame:
    """One row: number of checks, number failed and the verdict."""
    return report.agg(
        F.count(F.lit(1)).cast("int").alias("checks_total"),
        F.count_if(F.col("status") == "fail").cast("int").alias("checks_failed"),
    ).withColumn("overall_status", F.when(F.col("checks_failed") == 0, "pass").otherwise("fail"))

