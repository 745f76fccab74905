"""Refreshing a stored warehouse: equal to a full build, repeatable, and resumable. All deliveries are made up."""

import datetime as dt

import pytest

from tests.ledger import LEDGER, ledger
from tillroll import jobs
from tillroll.operators import cleaning, dimensions, marts
from tillroll.plans import warehouse

DELIVERIES = [
    [("11", "A", "Mug", 3, "2021-08-15 10:00:00", 10.0, "4.0", "UK", "FEED"), ("12", "C", "Rug", 1, None, 9.0, "6.0", None, "FEED")],
    [LEDGER[2], ("C13", "A", "Mug", -3, "2021-08-16 10:00:00", 10.0, "4.0", "UK", "FEED")],
    [("14", "B", "Lamp", 1, "2021-01-02 10:00:00", 25.0, "2.0", "FR", "FEED")],
]


def rows_of(df):
    columns = sorted(set(df.columns) - {"loaded_at"})
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def full_build(spark, numbers):
    """All tables computed from scratch over the extracts and the deliveries."""
    rows = [row for i in numbers for row in DELIVERIES[i]]
    added = cleaning.clean_lines_row_by_row(spark.createDataFrame(rows, ledger(spark).schema)) if rows else None
    lines = cleaning.clean_transactions(ledger(spark))
    lines = lines if added is None else lines.unionByName(added)
    built = {name: build(lines, warehouse.DEFAULTS, None) for name, build in warehouse.MART_BUILDERS.items()}
    return built | {"stg_transactions": lines, "dim_date": dimensions.dim_date(spark, lines=lines), "dim_customer": dimensions.dim_customer(lines)}


def report(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def assert_tables(spark, folder, tables):
    for name, table in tables.items():
        assert rows_of(warehouse.read_warehouse_table(spark, folder, name)) == rows_of(table), name


def test_default_builds_leave_one_current_warehouse(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    first, second = jobs.build_warehouse(spark, tables), jobs.build_warehouse(spark, tables)
    assert report(first) == report(second)
    folder = jobs._warehouse_dir(spark, tables)
    assert spark.read.parquet(f"{folder}/stg_transactions").count() == dict(map(tuple, first.collect()))["stg_transactions"]
    marts_only = report(jobs.run_kpi_marts(spark, tables, restage=False))
    assert marts_only == {k: v for k, v in report(first).items() if k in marts_only} and len(marts_only) == 3
    assert rows_of(warehouse.read_warehouse_table(spark, folder, "mart_customer_orders")) == rows_of(marts.customer_orders(jobs.staged_lines(spark, tables)))
