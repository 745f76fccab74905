"""Named analyses over a folder of input tables.

Each function takes a session and the folder holding ``retail_lines``,
``line_feed``, ``csv_landing``, ``admin_codes`` and ``campaign_playbook`` as
Parquet, reads what it needs and returns the result as a DataFrame. Keyword
arguments expose the parameters of the underlying operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULTS
from tillroll.operators import (
    baskets,
    cancellations,
    causes,
    cleaning,
    demand,
    dimensions,
    history,
    marts,
    outlook,
    profiling,
    quality,
    reports,
    seasons,
    summaries,
    trends,
)
from tillroll.plans import refresh, restatement, warehouse
from tillroll.session import materialize, stored
from tillroll.sources import csv_exports, extracts, sinks, staged_csv
from tillroll.sources.tables import read_table, table_path
from tillroll.streaming import feed


def retail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly extracts of raw invoice lines, as they arrive."""
    return read_table(spark, tables_dir, "retail_lines")


def staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging lines: the yearly extracts cleaned."""
    return cleaning.clean_transactions(retail_lines(spark, tables_dir))


# Cleaning -----------------------------------------------------------------


def conform_raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines renamed to staging names with date, price and customer id typed; no row dropped."""
    return cleaning.conform_raw_lines(retail_lines(spark, tables_dir))


def drop_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines with exact repeats (equal in all nine columns) removed."""
    return cleaning.drop_duplicate_lines(retail_lines(spark, tables_dir))


def clean_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw lines turned into typed, trimmed, flagged staging lines; only exact repeats removed.

    Writes the staging table, the identified subset as CSV and the cleaning
    summary as JSON, and returns the staging table as written.
    """
    out = out_dir or _job_dir(spark, tables_dir, "cleaning")
    return warehouse.run_cleaning(retail_lines(spark, tables_dir), out)


def identified_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staging lines that carry a customer id, cancellations and returns included.

    The subset is also written as headed CSV by the cleaning job.
    """
    return cleaning.identified_lines(clean_transactions(spark, tables_dir, out_dir))


def cleaning_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row: rows in, repeats removed, rows out and the count of each defect flag.

    The summary is also written as JSON.
    """
    out = out_dir or _job_dir(spark, tables_dir, "cleaning_summary")
    raw = retail_lines(spark, tables_dir)
    summary = materialize(cleaning.cleaning_summary(raw, cleaning.clean_transactions(raw)))
    sinks.write_json(summary, f"{out}/cleaning_summary")
    return summary


# Dimensions and marts -----------------------------------------------------


def dim_date(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Calendar dimension, one row per day over the invoice date range (or given bounds)."""
    return dimensions.dim_date(spark, start, end, lines=staged_lines(spark, tables_dir))


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension over every identified customer, canceled lines included."""
    return dimensions.dim_customer(staged_lines(spark, tables_dir))


def executive_kpis(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The nine headline KPIs in long form with unit and as-of date."""
    return marts.executive_kpis(staged_lines(spark, tables_dir), as_of)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly attributed revenue, orders and active customers, split into new and returning."""
    return marts.monthly_revenue(staged_lines(spark, tables_dir))


def customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid customer: orders, revenue, first and last order date, repeat flag."""
    return marts.customer_orders(staged_lines(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly acquisition cohorts with customer and revenue retention by month."""
    return marts.cohort_retention(staged_lines(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and monetary quintiles and a named segment per valid customer."""
    return marts.customer_rfm(staged_lines(spark, tables_dir), as_of)


def revenue_at_risk(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Top-revenue-quartile customers idle for 90 days or more, with tier and recoverable revenue."""
    return marts.revenue_at_risk(staged_lines(spark, tables_dir), as_of)


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock code: description, sales revenue, units and share of lines canceled."""
    return marts.product_performance(staged_lines(spark, tables_dir))


def country_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: sales revenue with guests, orders and active customers."""
    return marts.country_performance(staged_lines(spark, tables_dir))


def product_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stock code and month: sales revenue, units, cancellation rate and change on the month before."""
    return trends.product_monthly_trend(staged_lines(spark, tables_dir))


# Summaries ----------------------------------------------------------------


def cohort_summary(spark: SparkSession, tables_dir: str, month: int = 3) -> DataFrame:
    """One row: cohort cells, cohorts and mean month-3 retention rates."""
    return summaries.cohort_summary(cohort_retention(spark, tables_dir), month)


def rfm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: customers, Champions and At Risk counts, mean recency, frequency and value."""
    return summaries.rfm_summary(customer_rfm(spark, tables_dir))


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per RFM segment."""
    return summaries.segment_counts(customer_rfm(spark, tables_dir))


def risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: customers and revenue at risk, recoverable revenue, customers per tier."""
    return summaries.risk_summary(revenue_at_risk(spark, tables_dir))


def revenue_concentration(spark: SparkSession, tables_dir: str, cuts=(0.01, 0.10)) -> DataFrame:
    """Revenue share of the top 1 % and 10 % of customers by percent rank."""
    return summaries.revenue_concentration(customer_orders(spark, tables_dir), tuple(cuts))


def market_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product and country counts with the top product and the top country."""
    lines = staged_lines(spark, tables_dir)
    return summaries.market_leaders(marts.product_performance(lines), marts.country_performance(lines))


def home_market_share(spark: SparkSession, tables_dir: str, home: str = DEFAULTS.home_country) -> DataFrame:
    """The home country's revenue and share of all country revenue."""
    return summaries.home_market_share(country_performance(spark, tables_dir), home)


def guest_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and revenue of lines without a customer, canceled lines included."""
    return summaries.guest_revenue(staged_lines(spark, tables_dir))


# Reports ------------------------------------------------------------------


def retention_matrix(
    spark: SparkSession, tables_dir: str, metric: str = "retention_rate", horizon: int = 12
) -> DataFrame:
    """Cohort retention as a matrix, one column per month since first purchase."""
    return reports.retention_matrix(cohort_retention(spark, tables_dir), metric, horizon)


def retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean customer and revenue retention per month since first purchase."""
    return reports.retention_curve(cohort_retention(spark, tables_dir))


def segment_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, revenue, revenue share and mean revenue per RFM segment."""
    return reports.segment_revenue(customer_rfm(spark, tables_dir))


def pareto_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by descending revenue with running revenue and cumulative shares."""
    return reports.pareto_curve(customer_orders(spark, tables_dir))


def risk_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At-risk customers, historical and recoverable revenue per inactivity tier."""
    return reports.risk_by_tier(revenue_at_risk(spark, tables_dir))


def winback_list(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The top at-risk customers by historical revenue with their RFM segment."""
    lines = stored(staged_lines(spark, tables_dir))
    orders = materialize(marts.customer_orders(lines))
    return reports.winback_list(
        marts.revenue_at_risk(lines, orders=orders), marts.customer_rfm(lines, orders=orders), k
    )


def top_products(spark: SparkSession, tables_dir: str, k: int = 15, exclude=None) -> DataFrame:
    """Best-selling products by revenue without administrative stock codes."""
    codes = read_table(spark, tables_dir, "admin_codes") if exclude is None else list(exclude)
    return reports.top_products(product_performance(spark, tables_dir), codes, k)


def cancellation_hotspots(
    spark: SparkSession, tables_dir: str, rate: float = 20, revenue: float = 10000, k: int = 10
) -> DataFrame:
    """Products above both the cancellation-rate and the revenue threshold, worst first."""
    return reports.cancellation_hotspots(product_performance(spark, tables_dir), rate, revenue, k)


def export_markets(spark: SparkSession, tables_dir: str, home: str = DEFAULTS.home_country) -> DataFrame:
    """Countries other than home with revenue share, orders and customers."""
    return reports.export_markets(country_performance(spark, tables_dir), home)


def repeat_revenue_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and revenue of repeat versus one-time buyers, with shares."""
    return reports.repeat_revenue_split(customer_orders(spark, tables_dir))


def campaign_audiences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer lists per campaign from RFM segments and the campaign playbook."""
    playbook = read_table(spark, tables_dir, "campaign_playbook")
    return reports.campaign_audiences(customer_rfm(spark, tables_dir), playbook)


def impact_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five revenue-impact estimates, each a base amount times a low and a high rate."""
    lines = stored(staged_lines(spark, tables_dir))
    orders = materialize(marts.customer_orders(lines))
    return reports.impact_scenarios(
        marts.revenue_at_risk(lines, orders=orders),
        marts.customer_rfm(lines, orders=orders),
        orders,
        marts.executive_kpis(lines),
        marts.product_performance(lines),
        marts.country_performance(lines),
    )


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: repeat rate, revenue at risk, month-3 retention, peak and latest activity."""
    lines = stored(staged_lines(spark, tables_dir))
    return reports.executive_summary(
        marts.executive_kpis(lines),
        summaries.risk_summary(marts.revenue_at_risk(lines)),
        summaries.cohort_summary(marts.cohort_retention(lines)),
        marts.monthly_revenue(lines),
    )


def segment_shifts(spark: SparkSession, tables_dir: str, before=None, after=None) -> DataFrame:
    """Customers moving between RFM segments from one as-of date to another."""
    return reports.segment_shifts(stored(staged_lines(spark, tables_dir)), before, after)


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per identified customer across every customer-level table."""
    lines = stored(staged_lines(spark, tables_dir))
    orders = materialize(marts.customer_orders(lines))
    rfm = marts.customer_rfm(lines, orders=orders)
    playbook = read_table(spark, tables_dir, "campaign_playbook")
    return reports.customer_360(
        dimensions.dim_customer(lines),
        orders,
        rfm,
        marts.revenue_at_risk(lines, orders=orders),
        reports.campaign_audiences(rfm, playbook),
    )


# Customers and products in detail ----------------------------------------------


def cancellation_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canceled units matched to the purchases they reverse, last in first out."""
    return cancellations.cancellation_matching(staged_lines(spark, tables_dir))


def country_bundles(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The pairs of products most often bought together in each country, with their lift."""
    return baskets.country_bundles(staged_lines(spark, tables_dir), read_table(spark, tables_dir, "admin_codes"), k)


def cancellation_causes(
    spark: SparkSession, tables_dir: str, min_invoices: int = 200, min_rate: float = 20, lift: float = 2
) -> DataFrame:
    """Products, countries, months, prices and quantities, alone or combined, that are canceled far more often."""
    return causes.cancellation_causes(staged_lines(spark, tables_dir), min_invoices, min_rate, lift)


def weekly_customer_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM segment sizes and at-risk tier counts at every weekly date."""
    return history.weekly_customer_review(stored(staged_lines(spark, tables_dir)))


def repurchase_propensity(spark: SparkSession, tables_dir: str, horizon: int = 90, score_date=None) -> DataFrame:
    """How likely each customer is to buy again within 90 days, and whether it did."""
    return outlook.repurchase_propensity(staged_lines(spark, tables_dir), horizon, score_date)


def customer_lifetime_value(spark: SparkSession, tables_dir: str, horizon: int = 182, score_date=None) -> DataFrame:
    """Expected orders and revenue of each customer over the next half-year."""
    return outlook.customer_lifetime_value(staged_lines(spark, tables_dir), horizon, score_date)


def stock_demand_forecast(spark: SparkSession, tables_dir: str, horizon: int = 91, start_date=None) -> DataFrame:
    """Units of each product expected in the next quarter, beside those sold."""
    return demand.stock_demand_forecast(staged_lines(spark, tables_dir), read_table(spark, tables_dir, "admin_codes"), horizon, start_date)


def market_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's monthly revenue split into trend, season and rest."""
    return seasons.market_seasonality(staged_lines(spark, tables_dir))


def post_purchase_emails(spark: SparkSession, tables_dir: str, as_of=None, days=(14, 45), k: int = 3) -> DataFrame:
    """E-mails due to one-time buyers, each with best sellers the buyer doesn't have yet."""
    lines = stored(staged_lines(spark, tables_dir))
    return baskets.post_purchase_emails(lines, read_table(spark, tables_dir, "admin_codes"), as_of, days, k)


# Profiling ----------------------------------------------------------------


def profile_raw(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One-row profile of raw lines: size, dates, repeats, defects, cardinality, outliers.

    The profile is also written as JSON.
    """
    out = out_dir or _job_dir(spark, tables_dir, "profile")
    profile = profiling.profile_raw(retail_lines(spark, tables_dir))
    sinks.write_table(profile, f"{out}/profile", stamp=False)
    sinks.write_json(spark.read.parquet(f"{out}/profile"), f"{out}/profile_json")
    return spark.read.parquet(f"{out}/profile")


def profile_top_values(spark: SparkSession, tables_dir: str, column: str = "country", k: int = 15) -> DataFrame:
    """Most frequent raw values of one column with their row counts."""
    return profiling.top_values(retail_lines(spark, tables_dir), column, k)


def profile_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct counts of the raw key columns (HyperLogLog++)."""
    return profiling.profile_cardinality_approx(retail_lines(spark, tables_dir))


def profile_outliers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p99 and p99.9 of raw line value, exact count above the latter."""
    return profiling.profile_outliers_approx(retail_lines(spark, tables_dir))


def monthly_active_customers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active customers per month, with exact line counts."""
    return profiling.monthly_active_customers_approx(staged_lines(spark, tables_dir))


# Quality checks -------------------------------------------------------------


def _built_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Staging, dimensions and the eight marts under defaults, keyed by table name."""
    raw = retail_lines(spark, tables_dir)
    lines = stored(cleaning.clean_transactions(raw))
    orders = materialize(marts.customer_orders(lines))
    return {
        "raw": raw,
        "stg_transactions": lines,
        "dim_date": dimensions.dim_date(spark, lines=lines),
        "dim_customer": dimensions.dim_customer(lines),
        "mart_executive_kpis": marts.executive_kpis(lines),
        "mart_monthly_revenue": marts.monthly_revenue(lines),
        "mart_customer_orders": orders,
        "mart_cohort_retention": marts.cohort_retention(lines),
        "mart_customer_rfm": marts.customer_rfm(lines, orders=orders),
        "mart_revenue_at_risk": marts.revenue_at_risk(lines, orders=orders),
        "mart_product_performance": marts.product_performance(lines),
        "mart_country_performance": marts.country_performance(lines),
    }


def check_row_counts(spark: SparkSession, tables_dir: str, expected=None) -> DataFrame:
    """Row-count checks of raw, staging, both dimensions and the eight marts."""
    return quality.check_row_counts(_built_tables(spark, tables_dir), expected)


def check_distinct_counts(spark: SparkSession, tables_dir: str, expected=None) -> DataFrame:
    """Distinct cohorts in the cohort mart and distinct customers in staging."""
    lines = stored(staged_lines(spark, tables_dir))
    return quality.check_distinct_counts(lines, marts.cohort_retention(lines), expected)


def check_flag_volumes(spark: SparkSession, tables_dir: str, expected=None) -> DataFrame:
    """Counts of the five line defect flags against expectations."""
    return quality.check_flag_volumes(staged_lines(spark, tables_dir), expected)


def check_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks expecting zero: stored flags and revenue agree with their rules."""
    lines = stored(staged_lines(spark, tables_dir))
    return quality.check_invariants(lines, marts.cohort_retention(lines))


def check_date_range(spark: SparkSession, tables_dir: str, expected=None) -> DataFrame:
    """Earliest and latest invoice day as yyyyMMdd numbers against expectations."""
    return quality.check_date_range(staged_lines(spark, tables_dir), expected)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys and NULLs in required columns of every built table."""
    built = _built_tables(spark, tables_dir)
    return quality.check_constraints(
        {
            "stg_transactions": built["stg_transactions"],
            "dim_date": built["dim_date"],
            "dim_customer": built["dim_customer"],
            "customer_orders": built["mart_customer_orders"],
            "customer_rfm": built["mart_customer_rfm"],
            "revenue_at_risk": built["mart_revenue_at_risk"],
            "monthly_revenue": built["mart_monthly_revenue"],
            "cohort_retention": built["mart_cohort_retention"],
            "product_performance": built["mart_product_performance"],
            "country_performance": built["mart_country_performance"],
            "executive_kpis": built["mart_executive_kpis"],
        }
    )


def reconcile_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-mart checks: RFM and at-risk figures agree with customer orders and KPIs.

    Each mart aggregates the lines on its own here (no shared orders), so the
    checks compare independent computations.
    """
    lines = stored(staged_lines(spark, tables_dir))
    return quality.reconcile_marts(
        marts.customer_orders(lines), marts.customer_rfm(lines), marts.revenue_at_risk(lines), marts.executive_kpis(lines)
    )


def quality_report(
    spark: SparkSession, tables_dir: str, expected=None, out_dir: str | None = None, raise_on_failure: bool = False
) -> DataFrame:
    """All 27 data-quality checks over the built tables.

    The checks are also written as JSON, with the verdict and the count and
    revenue of guest lines. With ``raise_on_failure`` a failed check raises
    after the report is written.
    """
    out = out_dir or _job_dir(spark, tables_dir, "quality_report")
    return warehouse.report_quality(_built_tables(spark, tables_dir), out, expected, raise_on_failure)[0]


# Sources ----------------------------------------------------------------------


def _job_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A fresh output folder for one run of a writing job over ``tables_dir``."""
    return f"{warehouse.default_warehouse_dir(spark, tables_dir)}/{job}/{uuid.uuid4().hex[:12]}"


def ingest_csv_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the landed CSV exports; write typed rows, quarantine and rejected files."""
    out = out_dir or _job_dir(spark, tables_dir, "ingest_csv_exports")
    ingest = csv_exports.parse_csv_exports(read_table(spark, tables_dir, "csv_landing"))
    sinks.write_table(ingest.rows, f"{out}/csv_lines", stamp=False)
    sinks.write_table(ingest.quarantine, f"{out}/csv_quarantine", stamp=False)
    sinks.write_table(ingest.rejected_files, f"{out}/csv_rejected_files", stamp=False)
    return spark.read.parquet(f"{out}/csv_lines")


def _csv_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_exports.parse_csv_exports(read_table(spark, tables_dir, "csv_landing")).rows


def stacked_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly extracts, the daily feed and the parsed CSV exports as one raw table."""
    return extracts.stack_extracts(
        {
            "retail_lines": retail_lines(spark, tables_dir),
            "line_feed": read_table(spark, tables_dir, "line_feed"),
            "csv_landing": _csv_raw_rows(spark, tables_dir),
        }
    )


def stack_extracts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the yearly extracts, the feed and the parsed CSV exports as one raw table."""
    out = out_dir or _job_dir(spark, tables_dir, "stack_extracts")
    return sinks.write_table(stacked_extracts(spark, tables_dir), f"{out}/raw_lines", stamp=False)


def reload_staged_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the staging lines as headed CSV, then read them back fully typed."""
    out = out_dir or _job_dir(spark, tables_dir, "reload_staged_lines")
    all_path, _ = warehouse.write_staged_csv(staged_lines(spark, tables_dir), out)
    return staged_csv.read_lines_csv(spark, all_path)


# Warehouse jobs -----------------------------------------------------------------


def _warehouse_dir(spark: SparkSession, tables_dir: str) -> str:
    """The one warehouse of the tables in ``tables_dir``; each build replaces its tables."""
    return f"{warehouse.default_warehouse_dir(spark, tables_dir)}/warehouse"


def _staging(spark: SparkSession, tables_dir: str, out: str, restage: bool) -> DataFrame:
    """Staging lines to build marts from: cleaned anew, or as the warehouse holds them."""
    if restage:
        return warehouse.stage_lines(retail_lines(spark, tables_dir), out)
    return warehouse.read_warehouse_table(spark, out, "stg_transactions")


def build_warehouse(spark: SparkSession, tables_dir: str, marts_chosen=None, out_dir: str | None = None) -> DataFrame:
    """Write raw, staging, both dimensions and the chosen marts; report row counts.

    Without ``out_dir`` the tables' own warehouse is built, replacing what it held.
    """
    out = out_dir or _warehouse_dir(spark, tables_dir)
    return sinks.small_frame(warehouse.build_warehouse(retail_lines(spark, tables_dir), out, marts_chosen))


def incremental_warehouse_refresh(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, expected=None
) -> DataFrame:
    """Bring a warehouse up to date with the daily feed, validate and export it; report what changed.

    ``out_dir`` names a warehouse that :func:`build_warehouse` left; only deliveries that have
    arrived since its last refresh are added. Without it, one is built first from the extracts.
    """
    out = out_dir
    if out is None:
        out = _job_dir(spark, tables_dir, "incremental_warehouse_refresh")
        warehouse.build_warehouse(retail_lines(spark, tables_dir), out)
    return refresh.refresh_warehouse(spark, out, feed.feed_stream(spark, table_path(tables_dir, "line_feed")), expected)


def restate_overlapping_extracts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the warehouse with lines of overlapping extracts counted once; show each KPI's correction."""
    out = out_dir or _job_dir(spark, tables_dir, "restate_overlapping_extracts")
    return restatement.restate_overlapping_extracts(staged_lines(spark, tables_dir), out)


def run_kpi_marts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, restage: bool = True) -> DataFrame:
    """Write the KPI, monthly revenue and customer order marts; report their sizes.

    Like the other mart jobs, this cleans the extracts first; with ``restage=False`` it
    starts from the staging table that the warehouse already has.
    """
    out = out_dir or _warehouse_dir(spark, tables_dir)
    return sinks.small_frame(warehouse.run_kpi_marts(_staging(spark, tables_dir, out, restage), out))


def run_cohort_retention(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, restage: bool = True
) -> DataFrame:
    """Write the cohort mart and return its summary."""
    out = out_dir or _warehouse_dir(spark, tables_dir)
    return sinks.small_frame(warehouse.run_cohort_retention(_staging(spark, tables_dir, out, restage), out))


def run_rfm_segmentation(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, restage: bool = True
) -> DataFrame:
    """Write the RFM mart and return its summary with segment counts."""
    out = out_dir or _warehouse_dir(spark, tables_dir)
    return sinks.small_frame(warehouse.run_rfm_segmentation(_staging(spark, tables_dir, out, restage), out))


def run_revenue_at_risk(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, restage: bool = True
) -> DataFrame:
    """Write the at-risk mart and return tier counts and revenue concentration."""
    out = out_dir or _warehouse_dir(spark, tables_dir)
    return sinks.small_frame(warehouse.run_revenue_at_risk(_staging(spark, tables_dir, out, restage), out))


def run_product_market_analysis(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, restage: bool = True
) -> DataFrame:
    """Write the product and country marts and return leaders and the home share."""
    out = out_dir or _warehouse_dir(spark, tables_dir)
    return sinks.small_frame(warehouse.run_product_market_analysis(_staging(spark, tables_dir, out, restage), out))


def validate_warehouse(
    spark: SparkSession,
    tables_dir: str,
    expected=None,
    out_dir: str | None = None,
    raise_on_failure: bool = False,
    rebuild: bool = True,
) -> DataFrame:
    """Build the warehouse, run the 27 checks and write the validation report.

    Returns the verdict row; with ``raise_on_failure`` a failed check raises
    after the report is written (the command-line job does this). With
    ``rebuild=False`` the warehouse is checked as it is.
    """
    out = out_dir or _warehouse_dir(spark, tables_dir)
    if rebuild:
        warehouse.build_warehouse(retail_lines(spark, tables_dir), out)
    return sinks.small_frame(warehouse.validate_warehouse(spark, out, expected, raise_on_failure))


def export_marts(
    spark: SparkSession, tables_dir: str, chosen=None, out_dir: str | None = None, restage: bool = True
) -> DataFrame:
    """Write one CSV per non-empty mart and a manifest for the report pages."""
    out = out_dir or _warehouse_dir(spark, tables_dir)
    warehouse.build_marts(_staging(spark, tables_dir, out, restage), out, chosen)
    return warehouse.export_marts(spark, out, f"{out}/exports", chosen)


def end_to_end_refresh(spark: SparkSession, tables_dir: str, root: str | None = None, expected=None) -> DataFrame:
    """Stack all extracts and run profile, clean, build, validate and export into a new run."""
    out = root or _job_dir(spark, tables_dir, "refresh")
    return warehouse.end_to_end_refresh(stacked_extracts(spark, tables_dir), out, expected)


def upsert_dim_customer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer dimension of the extracts, updated with customers of the daily feed."""
    out = out_dir or _job_dir(spark, tables_dir, "upsert_dim_customer")
    old = dimensions.dim_customer(staged_lines(spark, tables_dir))
    new = dimensions.dim_customer(feed.feed_lines(read_table(spark, tables_dir, "line_feed")))
    return warehouse.write_merged(warehouse.upsert_by_key(old, new, ["customer_id"], keep="new"), f"{out}/dim_customer")


def upsert_dim_date(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calendar of the extracts, extended with the days the daily feed covers."""
    out = out_dir or _job_dir(spark, tables_dir, "upsert_dim_date")
    old = dimensions.dim_date(spark, lines=staged_lines(spark, tables_dir))
    new = dimensions.dim_date(spark, lines=feed.feed_lines(read_table(spark, tables_dir, "line_feed")))
    return warehouse.write_merged(warehouse.upsert_by_key(old, new, ["date_key"], keep="old"), f"{out}/dim_date")


# Streams over the daily feed -------------------------------------------------------


def _run_feed(
    spark: SparkSession, tables_dir: str, name: str, marts_kept: list, out_dir: str | None
) -> feed.FeedLoader:
    """Load what the feed holds; with the ``out_dir`` of an earlier run, only what has arrived since."""
    out = out_dir or _job_dir(spark, tables_dir, name)
    loader = feed.FeedLoader(staging=f"{out}/stg_feed_lines", state_root=f"{out}/state", marts=marts_kept)
    loader.run(feed.feed_stream(spark, table_path(tables_dir, "line_feed")), f"{out}/checkpoint")
    return loader


def feed_incremental_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the daily feed into staging once, dropping re-delivered rows."""
    return _run_feed(spark, tables_dir, "feed_incremental_load", [], out_dir).lines(spark)


def stream_monthly_revenue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed and keep the monthly revenue mart current over extracts and feed."""
    mart = feed.monthly_revenue_state(staged_lines(spark, tables_dir))
    loader = _run_feed(spark, tables_dir, "stream_monthly_revenue", [mart], out_dir)
    return mart.current(spark, loader.state_root)


def stream_daily_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed and keep daily sales totals current, late lines in their own day."""
    mart = feed.daily_sales_state()
    loader = _run_feed(spark, tables_dir, "stream_daily_sales", [mart], out_dir)
    return mart.current(spark, loader.state_root)


def stream_executive_kpis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed and keep the nine KPIs current over extracts and feed."""
    mart = feed.executive_kpis_state(staged_lines(spark, tables_dir))
    loader = _run_feed(spark, tables_dir, "stream_executive_kpis", [mart], out_dir)
    return mart.current(spark, loader.state_root)


def stream_segment_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed and keep RFM segment counts current over extracts and feed."""
    mart = feed.segment_counts_state(staged_lines(spark, tables_dir))
    loader = _run_feed(spark, tables_dir, "stream_segment_counts", [mart], out_dir)
    return mart.current(spark, loader.state_root)


def stream_revenue_at_risk(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the feed and keep the at-risk customer list current over extracts and feed."""
    mart = feed.revenue_at_risk_state(staged_lines(spark, tables_dir))
    loader = _run_feed(spark, tables_dir, "stream_revenue_at_risk", [mart], out_dir)
    return mart.current(spark, loader.state_root)


def feed_batch_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-delivery profile of the raw feed, computed as the stream is read."""
    out = out_dir or _job_dir(spark, tables_dir, "feed_batch_profile")
    profiler = feed.BatchProfiler(state=f"{out}/state", profile=f"{out}/profile")
    profiler.run(feed.feed_stream(spark, table_path(tables_dir, "line_feed")), f"{out}/checkpoint")
    return profiler.current(spark)
