"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["retail_lines", "line_feed", "csv_landing", "admin_codes", "campaign_playbook"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, (Decimal, float)):
        if isinstance(value, float) and math.isnan(value):
            return "nan"
        return round(float(value), 3)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows, tol: float = 1e-3):
    """Multiset equality; numbers compared after rounding to 3 places."""
    left, right = normalized(spark_rows), normalized(duck_rows)
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(left.values())} vs oracle {sum(right.values())}\n"
            f"only in spark: {only_left}\nonly in oracle: {only_right}"
        )


def compare(spark_df, sql: str, tables_dir: str):
    columns = spark_df.columns
    expected = duck(tables_dir).execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    actual = [tuple(row) for row in spark_df.collect()]
    assert_same_rows(actual, expected)
