"""Cleaning rules on small hand-built rows, including odd and dirty values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.schemas import RAW_SCHEMA, MissingColumnsError


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def base(**changes):
    row = dict(
        invoice="100",
        stock_code="A",
        description="Mug",
        quantity=1,
        invoice_date="2023-01-05 10:00:00",
        price=2.0,
        customer_id="17850.0",
        country="UK",
        source_sheet="S1",
    )
    row.update(changes)
    return tuple(row.values())


def test_customer_ids_round_half_to_even(spark):
    ids = ["21034.0", "21034", "2.5", "3.5", "abc", "N/A", "#REF!", "-", None, "20407.5", " 12"]
    out = cleaning.conform_raw_lines(raw(spark, [base(customer_id=i) for i in ids])).collect()
    assert [r.customer_id for r in out] == ["21034", "21034", "2", "4", None, None, None, None, None, "20408", None]


def test_strict_dates(spark):
    texts = ["2023-02-30 11:00:00", "n/a", "13/01/2023 09:15", "", None, "2023-01-05 10:00:00", "2023", " 2023-01-05 10:00:00"]
    out = cleaning.conform_raw_lines(raw(spark, [base(invoice_date=t) for t in texts])).collect()
    assert [r.invoice_date for r in out] == [None] * 5 + [dt.datetime(2023, 1, 5, 10, 0), None, None]


def test_price_rounds_half_away_from_zero(spark):
    out = cleaning.conform_raw_lines(raw(spark, [base(price=p) for p in (1.23455, -1.23455, 0.1)])).collect()
    assert [r.unit_price for r in out] == [Decimal("1.2346"), Decimal("-1.2346"), Decimal("0.1000")]


def test_white_space_and_cancel_prefix(spark):
    rows = [
        base(invoice=" C101", country="\tUnited  Kingdom\xa0", stock_code="85123A "),
        base(invoice="c102", description="  ", country="United　Kingdom"),
        base(invoice=None, description=None, quantity=None, price=None),
    ]
    out = cleaning.clean_transactions(raw(spark, rows)).orderBy("invoice_no").collect()
    by_invoice = {r.invoice_no: r for r in out}
    first = by_invoice["C101"]
    assert (first.is_canceled, first.country, first.stock_code) == (True, "United Kingdom", "85123A")
    lower = by_invoice["c102"]
    assert (lower.is_canceled, lower.description, lower.is_missing_description) == (False, "", True)
    assert lower.country == "United Kingdom"
    empty = by_invoice[None]
    assert empty.description == "Unknown" and not empty.is_missing_description
    assert (empty.is_canceled, empty.is_return, empty.is_zero_or_negative_price) == (False, False, False)
    assert empty.line_revenue is None


def test_only_exact_repeats_are_removed(spark):
    rows = [
        base(),
        base(),
        base(description="Mug "),
        base(source_sheet="S2"),
        base(customer_id=None),
        base(customer_id=None),
    ]
    out = cleaning.clean_transactions(raw(spark, rows))
    assert out.count() == 4
    summary = cleaning.cleaning_summary(raw(spark, rows), out).first()
    assert (summary.duplicate_rows_removed, summary.excluded_rows_missing_customer_id) == (2, 1)
    assert summary.excluded_rows_missing_customer_id_pct_of_clean == Decimal("25.00")


def test_flags_and_revenue(spark):
    rows = [base(quantity=-2, price=0.0), base(invoice="C1", quantity=3, price=-1.5, invoice_date="bad")]
    out = {r.invoice_no: r for r in cleaning.clean_transactions(raw(spark, rows)).collect()}
    ret = out["100"]
    assert (ret.is_return, ret.is_zero_or_negative_price, ret.line_revenue) == (True, True, Decimal("0"))
    canceled = out["C1"]
    assert (canceled.is_canceled, canceled.is_invalid_invoice_date, canceled.invoice_month) == (True, True, None)
    assert canceled.line_revenue == Decimal("-4.5")


def test_missing_columns_are_all_named(spark):
    df = raw(spark, [base()]).drop("price", "country")
    with pytest.raises(MissingColumnsError) as err:
        cleaning.clean_transactions(df)
    assert err.value.missing == ["price", "country"]


def test_empty_input(spark):
    out = cleaning.clean_transactions(raw(spark, []))
    assert out.count() == 0
    assert cleaning.cleaning_summary(raw(spark, []), out).first().raw_input_rows == 0


def test_unique_lines_are_not_shuffled(spark):
    cores = spark.sparkContext.defaultParallelism
    lines = raw(spark, [base(invoice=str(i)) for i in range(200)] + [base(invoice="7")]).repartition(cores, "invoice")
    place = F.spark_partition_id().alias("place")
    before = {r.invoice: r.place for r in lines.select("invoice", place).collect()}
    after = [(r.invoice, r.place) for r in cleaning.drop_duplicate_lines(lines).select("invoice", place).collect()]
    assert len(after) == 200 and all(before[invoice] == at for invoice, at in after if invoice != "7")


@pytest.mark.parametrize("words", [1, cleaning.MARK_WORDS])
def test_repeats_are_found_whatever_shares_their_mark(spark, monkeypatch, words):
    monkeypatch.setattr(cleaning, "MARK_WORDS", words)
    different = [base(invoice=str(i), price=None if i % 3 else 0.0, country=None if i % 2 else "UK") for i in range(300)]
    # Zeros of either sign are equal; a NULL in another column is another line.
    repeats = different[:100] * 2 + [base(invoice="0", price=-0.0), base(invoice=None, stock_code="0")]
    found = cleaning.drop_duplicate_lines(raw(spark, different + repeats)).collect()
    assert len(found) == 301 and len(set(map(tuple, found))) == 301
