"""Lenient-but-exact parsers for the text columns of raw invoice lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# Numbers whose digits before the point are the canonical form already.
WHOLE_PATTERN = r"^[1-9]\d{0,37}(\.0*)?\z"


def parse_timestamp_strict(col: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text without a zone; anything else is NULL.

    The shape is checked first so the cast cannot accept looser forms (a bare
    year, a trailing zone, padding); the cast then rejects impossible
    calendar values such as 30 February.
    """
    return F.when(col.rlike(TIMESTAMP_PATTERN), col.try_cast("timestamp_ntz"))


def canonical_customer_id(col: Column) -> Column:
    """Customer number as plain digits, rounded half to even.

    ``21034.0`` and ``21034`` give ``21034``; ``2.5`` gives ``2`` and ``3.5``
    gives ``4``. Text that is not a decimal number gives NULL.
    """
    digits = F.regexp_extract(col, r"^[+-]?(\d*)", 1)
    whole = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("decimal(38,0)")).cast("decimal(38,0)")
    fraction = F.regexp_extract(col, r"\.(\d*)", 1)
    up = fraction.rlike("^([6-9]|50*[1-9])") | (fraction.rlike("^50*$") & (whole % 2 == 1))
    size = whole + F.when(up, 1).otherwise(0)
    number = F.when(col.startswith("-"), -size).otherwise(size)
    rounded = F.when(col.rlike(DECIMAL_PATTERN), number.cast("decimal(38,0)").cast("string"))
    return F.when(col.rlike(WHOLE_PATTERN), F.substring_index(col, ".", 1)).otherwise(rounded)


def month_text(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp without zone or a date, whatever the session zone."""
    return F.substring(F.to_date(ts).cast("string"), 1, 7)


def month_index(month: Column) -> Column:
    """Months since year 0 of ``yyyy-MM`` text, for calendar month arithmetic."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
