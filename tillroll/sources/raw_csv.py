"""Headered CSV files of raw invoice lines, as the original exports are delivered.

Columns are found by their export header names, in any order; every missing
required column is named in one error. Values are read as text and typed
leniently: a quantity that is not an integer or a price that is not a number
becomes NULL rather than failing the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import RAW_COLUMNS, require_columns
from tillroll.sources.csv_exports import HEADER_TO_COLUMN

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
}


def conform_export_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename export headers to raw column names and type quantity and price."""
    mapping = mapping or HEADER_TO_COLUMN
    require_columns(df.columns, list(mapping), "export file")
    renamed = df.select(*[F.col(f"`{header}`").alias(name) for header, name in mapping.items()])
    return renamed.select(
        *[
            F.col(c).try_cast("int").alias(c)
            if c == "quantity"
            else F.col(c).try_cast("double").alias(c)
            if c == "price"
            else F.col(c)
            for c in RAW_COLUMNS
        ]
    )


def read_transactions(spark: SparkSession, path: str, source_sheet: str | None = None) -> DataFrame:
    """Scan headered CSV export files (a file, folder or glob) into raw lines.

    A missing path is an error. Without a ``source_sheet`` column in the
    files, ``source_sheet`` must be given and tags every row.
    """
    df = spark.read.options(**READ_OPTIONS).csv(path)
    if source_sheet is not None and "source_sheet" not in df.columns:
        df = df.withColumn("source_sheet", F.lit(source_sheet))
    return conform_export_columns(df)
