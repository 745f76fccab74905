"""Cleaning of raw invoice lines into typed, trimmed and flagged staging lines.

Order matters: exact repeats are removed first, on the raw values (padding,
case and the extract name all count), and only then is text trimmed and
typed. So two lines that differ only in padding both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY
from tillroll.functions.parsing import canonical_customer_id, month_text, parse_timestamp_strict
from tillroll.functions.text import collapse_ws, strip_ws
from tillroll.schemas import RAW_COLUMNS, STAGING_COLUMNS, require_columns

UNKNOWN_DESCRIPTION = "Unknown"
# Words of 64 bits in the table that marks repeated rows; a power of two.
MARK_WORDS = 1 << 21


def raw_lines(df: DataFrame) -> DataFrame:
    """The nine raw columns, after checking that all are present."""
    require_columns(df.columns, RAW_COLUMNS, "raw lines")
    return df.select(*RAW_COLUMNS)


def conform_raw_lines(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename to staging names and type date, price and customer id; drop no rows.

    Text stays untrimmed. Dates must match ``yyyy-MM-dd HH:mm:ss`` exactly;
    prices are rounded half away from zero to 4 places; customer ids become
    canonical digit strings or NULL. Columns named in ``keep`` pass through.
    """
    require_columns(raw.columns, RAW_COLUMNS, "raw lines")
    return raw.select(
        F.col("invoice").alias("invoice_no"),
        "stock_code",
        "description",
        "quantity",
        parse_timestamp_strict(F.col("invoice_date")).alias("invoice_date"),
        F.round(F.col("price"), 4).try_cast("decimal(12,4)").alias("unit_price"),
        canonical_customer_id(F.col("customer_id")).alias("customer_id"),
        "country",
        "source_sheet",
        *keep,
    )


def drop_duplicate_lines(raw: DataFrame) -> DataFrame:
    """One row per set of rows equal in all nine raw columns (NULLs equal).

    Only a hash of each row is shuffled at first. Hashes that occur more than once are
    marked in a bit table of at most ``MARK_WORDS`` rows, whatever the input's size. Rows
    without a mark are unique and stay where they are; the others, repeats and
    the few that share a mark with one, are compared in full. Only input in so few
    partitions that most cores would idle is dealt out anew.
    """
    lines = raw_lines(raw)
    # Zeros of either sign are equal, so they need one hash.
    values = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if c == "price" else F.col(c) for c in RAW_COLUMNS]
    hashed = lines.withColumn("_hash", F.xxhash64(*values))
    word, bit = F.expr(f"shiftrightunsigned(_hash, 6) & {MARK_WORDS - 1}"), "CAST(_hash & 63 AS INT)"
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    marks = repeated.groupBy(word.alias("_word")).agg(F.bit_or(F.expr(f"shiftleft(1L, {bit})")).alias("_marks"))
    marked = hashed.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    may_repeat = F.coalesce(F.getbit("_marks", F.expr(bit)) == 1, F.lit(False))
    unique = marked.where(~may_repeat)
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() * 2 <= cores:
        unique = unique.repartition(cores, "_hash")
    return unique.select(*RAW_COLUMNS).unionByName(marked.where(may_repeat).select(*RAW_COLUMNS).dropDuplicates())


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim invoice and stock code, fill and trim the description, tidy the country."""
    return df.withColumns(
        {
            "invoice_no": strip_ws(F.col("invoice_no")),
            "stock_code": strip_ws(F.col("stock_code")),
            "description": strip_ws(F.coalesce(F.col("description"), F.lit(UNKNOWN_DESCRIPTION))),
            "country": collapse_ws(F.col("country")),
        }
    )


def flag_lines(df: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Add the six never-NULL defect flags, the month and the line revenue."""
    false = F.lit(False)
    return df.withColumns(
        {
            "invoice_month": month_text(F.col("invoice_date")),
            "is_canceled": F.coalesce(F.col("invoice_no").startswith(cancel_prefix), false),
            "is_return": F.coalesce(F.col("quantity") < 0, false),
            "is_missing_customer": F.col("customer_id").isNull(),
            "is_missing_description": F.coalesce(F.col("description") == "", false),
            "is_zero_or_negative_price": F.coalesce(F.col("unit_price") <= 0, false),
            "is_invalid_invoice_date": F.col("invoice_date").isNull(),
            "line_revenue": (F.col("quantity") * F.col("unit_price")).cast(MONEY),
        }
    )


def clean_transactions(raw: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """Raw lines to the 17 staging columns; only exact repeats are removed."""
    deduplicated = drop_duplicate_lines(raw)
    lines = flag_lines(normalize_text(conform_raw_lines(deduplicated)), cancel_prefix)
    return lines.select(*STAGING_COLUMNS)


def clean_lines_row_by_row(raw: DataFrame, keep: tuple[str, ...] = (), cancel_prefix: str = "C") -> DataFrame:
    """Clean without de-duplication, keeping extra columns such as delivery ids."""
    lines = flag_lines(normalize_text(conform_raw_lines(raw, keep)), cancel_prefix)
    return lines.select(*STAGING_COLUMNS, *keep)


def identified_lines(lines: DataFrame) -> DataFrame:
    """Lines with a customer id; cancellations, returns and undated lines stay."""
    return lines.where(F.col("customer_id").isNotNull())


def cleaning_summary(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: rows in, repeats removed, rows out and the count of each defect."""
    raw_count = raw.agg(F.count(F.lit(1)).alias("raw_input_rows"))
    measures = lines.agg(
        F.count(F.lit(1)).alias("clean_output_rows"),
        F.count_if(F.col("customer_id").isNotNull()).alias("customer_level_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("excluded_rows_missing_customer_id"),
        F.count_if("is_canceled").alias("canceled_invoice_lines"),
        F.count_if("is_return").alias("return_lines"),
        F.count_if("is_zero_or_negative_price").alias("zero_or_negative_price_lines"),
        F.count_if("is_invalid_invoice_date").alias("invalid_invoice_dates"),
        F.count_if(F.col("description") == "").alias("missing_description_after_fill"),
    )
    missing_pct = F.bround(
        F.try_divide(
            F.col("excluded_rows_missing_customer_id").cast("decimal(24,4)") * 100,
            F.col("clean_output_rows").cast("decimal(20,0)"),
        ),
        2,
    ).cast("decimal(5,2)")
    return raw_count.crossJoin(measures).select(
        "raw_input_rows",
        (F.col("raw_input_rows") - F.col("clean_output_rows")).alias("duplicate_rows_removed"),
        "clean_output_rows",
        "customer_level_rows",
        "excluded_rows_missing_customer_id",
        missing_pct.alias("excluded_rows_missing_customer_id_pct_of_clean"),
        "canceled_invoice_lines",
        "return_lines",
        "zero_or_negative_price_lines",
        "invalid_invoice_dates",
        "missing_description_after_fill",
    )
