"""Repeatable warehouse builds: raw, staging, dimensions, marts, checks, exports.

A warehouse is a folder with one Parquet table per name. Building replaces
each table in full, so rerunning on the same input gives the same tables.
Marts are built from the staging table as written, so each mart plan starts
from a Parquet scan rather than from the cleaning plan.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULTS, Settings
from tillroll.operators import cleaning, dimensions, marts, profiling, quality, summaries
from tillroll.session import checkpoint_root, stored
from tillroll.sources.sinks import (
    export_csv_file,
    read_table_without_stamp,
    read_text_file,
    write_json,
    write_table,
    write_text_file,
)
from tillroll.sources.staged_csv import write_lines_csv

WAREHOUSE_CONF = "tillroll.warehouse.dir"

# Each builder takes the staging lines, the settings and the customer orders
# mart when it has already been written in the same build (else None).
MART_BUILDERS: dict[str, Callable[[DataFrame, Settings, DataFrame | None], DataFrame]] = {
    "mart_executive_kpis": lambda lines, s, orders: marts.executive_kpis(lines, None, s),
    "mart_monthly_revenue": lambda lines, s, orders: marts.monthly_revenue(lines),
    "mart_customer_orders": lambda lines, s, orders: marts.customer_orders(lines),
    "mart_cohort_retention": lambda lines, s, orders: marts.cohort_retention(lines),
    "mart_customer_rfm": lambda lines, s, orders: marts.customer_rfm(lines, None, s, orders=orders),
    "mart_revenue_at_risk": lambda lines, s, orders: marts.revenue_at_risk(lines, None, s, orders=orders),
    "mart_product_performance": lambda lines, s, orders: marts.product_performance(lines),
    "mart_country_performance": lambda lines, s, orders: marts.country_performance(lines),
}
ORDERS_MART = "mart_customer_orders"
ALL_MARTS = list(MART_BUILDERS)
BASE_TABLES = ["raw_online_retail", "stg_transactions", "dim_date", "dim_customer"]

# Marts each page of the reporting dashboard reads.
REPORT_PAGES = {
    "1 executive revenue overview": ["mart_executive_kpis", "mart_monthly_revenue"],
    "2 cohort retention": ["mart_cohort_retention"],
    "3 rfm customer segmentation": ["mart_customer_rfm"],
    "4 revenue concentration and at-risk customers": ["mart_revenue_at_risk", "mart_customer_orders"],
    "5 product and market performance": ["mart_product_performance", "mart_country_performance"],
    "6 retention action plan": [
        "mart_executive_kpis",
        "mart_revenue_at_risk",
        "mart_customer_rfm",
        "mart_cohort_retention",
    ],
}


def default_warehouse_dir(spark: SparkSession, key: str = "") -> str:
    """The configured warehouse folder, else one under the shared checkpoint folder.

    ``key`` (such as the input folder) picks a sub-folder, so warehouses of
    different inputs do not overwrite each other.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None) or f"{checkpoint_root(spark)}/warehouse"
    if not key:
        return root
    return f"{root.rstrip('/')}/{hashlib.sha1(key.encode()).hexdigest()[:12]}"


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def read_warehouse_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    return read_table_without_stamp(spark, table_path(warehouse, name))


def row_counts(spark: SparkSession, warehouse: str, names: list[str]) -> DataFrame:
    """``(table_name, rows)`` of written tables, counted from the files."""
    out = None
    for name in names:
        one = spark.read.parquet(table_path(warehouse, name)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        out = one if out is None else out.unionByName(one)
    return out


def stage_lines(raw: DataFrame, warehouse: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean raw lines and write the staging table; return it read back."""
    lines = cleaning.clean_transactions(raw, settings.cancel_prefix)
    write_table(lines, table_path(warehouse, "stg_transactions"))
    return read_warehouse_table(raw.sparkSession, warehouse, "stg_transactions")


def build_marts(
    lines: DataFrame, warehouse: str, chosen: list[str] | None = None, settings: Settings = DEFAULTS
) -> list[str]:
    """Write the chosen marts from staging lines; return their names in the order given.

    The customer orders mart, when chosen, is written first and read back, so
    the RFM and at-risk marts score customers from it instead of aggregating
    all lines per customer again.
    """
    chosen = ALL_MARTS if chosen is None else list(chosen)
    for name in chosen:
        if name not in MART_BUILDERS:
            raise ValueError(f"unknown mart: {name}")
    orders = None
    for name in sorted(chosen, key=lambda n: n != ORDERS_MART):
        write_table(MART_BUILDERS[name](lines, settings, orders), table_path(warehouse, name))
        if name == ORDERS_MART:
            orders = read_warehouse_table(lines.sparkSession, warehouse, name)
    return chosen


def build_warehouse(
    raw: DataFrame, warehouse: str, chosen: list[str] | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load raw lines, staging, both dimensions and the chosen marts.

    Every table is written in full, replacing an earlier version, and all but
    the calendar carry ``loaded_at``. Returns ``(table_name, rows)`` for every
    table written, and writes that report as JSON.
    """
    spark = raw.sparkSession
    cleaning.raw_lines(raw)
    raw = write_table(raw, table_path(warehouse, "raw_online_retail"))
    lines = stage_lines(raw, warehouse, settings)
    write_table(dimensions.dim_date(spark, lines=lines), table_path(warehouse, "dim_date"), stamp=False)
    write_table(dimensions.dim_customer(lines), table_path(warehouse, "dim_customer"))
    chosen = build_marts(lines, warehouse, chosen, settings)
    report = row_counts(spark, warehouse, BASE_TABLES + chosen)
    write_json(report, table_path(warehouse, "_reports/load_report"))
    return report


def run_kpi_marts(lines: DataFrame, warehouse: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the KPI, monthly revenue and customer order marts; report their sizes."""
    spark = lines.sparkSession
    names = build_marts(lines, warehouse, ["mart_executive_kpis", "mart_monthly_revenue", "mart_customer_orders"], settings)
    report = row_counts(spark, warehouse, names)
    write_json(report, table_path(warehouse, "_reports/kpi_marts"))
    return report


def run_cohort_retention(lines: DataFrame, warehouse: str, month: int = 3, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the cohort mart and summarise it."""
    spark = lines.sparkSession
    build_marts(lines, warehouse, ["mart_cohort_retention"], settings)
    summary = summaries.cohort_summary(read_warehouse_table(spark, warehouse, "mart_cohort_retention"), month)
    write_json(summary, table_path(warehouse, "_reports/cohort_retention"))
    return summary


def run_rfm_segmentation(lines: DataFrame, warehouse: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the RFM mart and summarise it with segment counts."""
    spark = lines.sparkSession
    build_marts(lines, warehouse, ["mart_customer_rfm"], settings)
    rfm = read_warehouse_table(spark, warehouse, "mart_customer_rfm")
    counts = summaries.segment_counts(rfm).agg(
        F.coalesce(
            F.map_from_entries(F.collect_list(F.struct("customer_segment", "customers"))),
            F.create_map().cast("map<string,bigint>"),
        ).alias("segment_counts")
    )
    summary = summaries.rfm_summary(rfm).crossJoin(counts)
    write_json(summary, table_path(warehouse, "_reports/rfm_segmentation"))
    return summary


def run_revenue_at_risk(lines: DataFrame, warehouse: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the at-risk mart; summarise tiers and revenue concentration."""
    spark = lines.sparkSession
    build_marts(lines, warehouse, ["mart_revenue_at_risk", "mart_customer_orders"], settings)
    risk = read_warehouse_table(spark, warehouse, "mart_revenue_at_risk")
    orders = read_warehouse_table(spark, warehouse, "mart_customer_orders")
    shares = summaries.revenue_concentration(orders, (0.01, 0.10)).agg(
        F.max(F.when(F.col("cut") == F.lit("0.01").cast("decimal(6,4)"), F.col("revenue_share_pct"))).alias(
            "top_1pct_revenue_share"
        ),
        F.max(F.when(F.col("cut") == F.lit("0.10").cast("decimal(6,4)"), F.col("revenue_share_pct"))).alias(
            "top_10pct_revenue_share"
        ),
    )
    summary = summaries.risk_summary(risk, settings).crossJoin(shares)
    write_json(summary, table_path(warehouse, "_reports/revenue_at_risk"))
    return summary


def run_product_market_analysis(lines: DataFrame, warehouse: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the product and country marts; summarise leaders and the home share."""
    spark = lines.sparkSession
    build_marts(lines, warehouse, ["mart_product_performance", "mart_country_performance"], settings)
    products = read_warehouse_table(spark, warehouse, "mart_product_performance")
    countries = read_warehouse_table(spark, warehouse, "mart_country_performance")
    home = summaries.home_market_share(countries, settings.home_country).select("home_share_pct")
    summary = summaries.market_leaders(products, countries).crossJoin(home)
    write_json(summary, table_path(warehouse, "_reports/product_market_analysis"))
    return summary


def warehouse_tables(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The built tables keyed as the quality checks expect them."""
    tables = {name: read_warehouse_table(spark, warehouse, name) for name in BASE_TABLES[1:] + ALL_MARTS}
    tables["raw"] = read_warehouse_table(spark, warehouse, "raw_online_retail")
    return tables


def validate_warehouse(
    spark: SparkSession,
    warehouse: str,
    expected: dict[str, int] | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Run the 27 checks over a built warehouse, report guest revenue, write the report.

    Raises :class:`~tillroll.operators.quality.QualityCheckFailed` after
    writing the report when any check fails and ``raise_on_failure`` is set.
    """
    return report_quality(warehouse_tables(spark, warehouse), warehouse, expected, raise_on_failure)[1]


def report_quality(
    tables: dict[str, DataFrame], out_dir: str, expected: dict[str, int] | None = None, raise_on_failure: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Run the 27 checks over ``tables`` and write them, the verdict and guest revenue under ``out_dir``.

    Returns the check rows and the verdict row as written; the JSON report has both.
    """
    report_path = table_path(out_dir, "_reports/quality_checks")
    checks = write_table(quality.quality_report(tables, expected), report_path, stamp=False)
    guests = summaries.guest_revenue(tables["stg_transactions"])
    verdict = quality.overall(checks).crossJoin(guests).select(
        "checks_total",
        "checks_failed",
        "overall_status",
        F.col("guest_lines").cast("bigint").alias("guest_lines"),
        F.col("guest_revenue").cast("decimal(22,2)").alias("guest_revenue"),
    )
    result = write_table(verdict, table_path(out_dir, "_reports/verdict"), stamp=False)
    full = result.crossJoin(
        checks.agg(F.collect_list(F.struct("check_name", "expected_value", "actual_value", "status")).alias("checks"))
    )
    write_json(full, table_path(out_dir, "_reports/validation"))
    if raise_on_failure:
        failed = [r["check_name"] for r in checks.where(F.col("status") == "fail").select("check_name").collect()]
        if failed:
            raise quality.QualityCheckFailed(f"{len(failed)} checks failed: {', '.join(failed)}")
    return checks, result


def export_marts(
    spark: SparkSession, warehouse: str, export_dir: str, chosen: list[str] | None = None
) -> DataFrame:
    """One headed CSV per chosen non-empty mart, plus a manifest for the report pages."""
    chosen = ALL_MARTS if chosen is None else list(chosen)
    exported_at = dt.datetime.now().isoformat(timespec="seconds")
    entries = []
    for name in chosen:
        mart = read_warehouse_table(spark, warehouse, name)
        rows = mart.count()
        path = export_csv_file(mart, f"{export_dir.rstrip('/')}/{name}.csv") if rows > 0 else None
        entries.append({"mart_name": name, "rows": rows, "exported": rows > 0, "path": path})
    exported = {e["mart_name"] for e in entries if e["exported"]}
    manifest = {
        "exported_at": exported_at,
        "marts": entries,
        "report_pages": [
            {"page": page, "required_marts": needed, "ready": exported.issuperset(needed)}
            for page, needed in REPORT_PAGES.items()
        ],
    }
    write_text_file(spark, f"{export_dir.rstrip('/')}/manifest.json", json.dumps(manifest, indent=2))
    return spark.createDataFrame(entries, "mart_name string, rows bigint, exported boolean, path string")


def upsert_by_key(old: DataFrame, new: DataFrame, key: list[str], keep: str) -> DataFrame:
    """Merge two keyed tables: on a clash keep the ``old`` or the ``new`` row."""
    if keep == "new":
        return new.unionByName(old.join(new.select(*key), key, "left_anti"))
    if keep == "old":
        return old.unionByName(new.join(old.select(*key), key, "left_anti"))
    raise ValueError("keep must be 'old' or 'new'")


def write_merged(df: DataFrame, target: str) -> DataFrame:
    """Write a merged table to a new location, leaving its inputs untouched until done."""
    write_table(df, target, stamp=False)
    return df.sparkSession.read.parquet(target)


def profile_and_summaries(raw: DataFrame, warehouse: str) -> None:
    """Write the raw profile and the cleaning summary as JSON."""
    write_json(profiling.profile_raw(raw), table_path(warehouse, "_reports/profile"))


def end_to_end_refresh(
    stacked: DataFrame,
    root: str,
    expected: dict[str, int] | None = None,
    fail_on_check: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Profile, clean, build, validate and export one run into a fresh folder.

    The run goes to ``<root>/runs/<id>``; only when every step has finished
    does ``<root>/LATEST`` point to it, so readers keep the previous complete
    run until then. A failed step raises and leaves the pointer unchanged.
    """
    spark = stacked.sparkSession
    raw = cleaning.raw_lines(stacked)
    run_id = dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    run = f"{root.rstrip('/')}/runs/{run_id}"
    profile_and_summaries(raw, run)
    report = build_warehouse(raw, run, None, settings)
    lines = read_warehouse_table(spark, run, "stg_transactions")
    write_json(cleaning.cleaning_summary(read_warehouse_table(spark, run, "raw_online_retail"), lines),
               table_path(run, "_reports/cleaning_summary"))
    validate_warehouse(spark, run, expected, raise_on_failure=fail_on_check)
    export_marts(spark, run, table_path(run, "exports"))
    write_text_file(spark, f"{root.rstrip('/')}/LATEST", run_id)
    return report


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Folder of the latest complete run under ``root``, if any."""
    run_id = read_text_file(spark, f"{root.rstrip('/')}/LATEST")
    return None if run_id is None else f"{root.rstrip('/')}/runs/{run_id.strip()}"


def write_staged_csv(lines: DataFrame, warehouse: str) -> tuple[str, str]:
    """Write all staging lines and the identified subset as headed CSV."""
    all_path = table_path(warehouse, "exports/stg_transactions_csv")
    identified_path = table_path(warehouse, "exports/identified_lines_csv")
    lines = stored(lines)
    write_lines_csv(lines, all_path)
    write_lines_csv(cleaning.identified_lines(lines), identified_path)
    return all_path, identified_path


def run_cleaning(raw: DataFrame, out_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean raw lines and write the staging table, the identified subset as
    headed CSV and the cleaning summary as JSON; return the staging lines."""
    spark = raw.sparkSession
    lines = stage_lines(raw, out_dir, settings)
    write_lines_csv(cleaning.identified_lines(lines), table_path(out_dir, "exports/identified_lines_csv"))
    write_json(cleaning.cleaning_summary(raw, lines), table_path(out_dir, "_reports/cleaning_summary"))
    return read_warehouse_table(spark, out_dir, "stg_transactions")
