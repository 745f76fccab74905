"""CSV export ingest, extract stacking and the staged-CSV round trip."""

import pytest
from tillroll.schemas import MissingColumnsError

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country,source_sheet"

# Made-up export files: quoted commas and quotes, a byte-order mark, stray
# carriage returns, short and long records, a file lacking a column and a
# header-only file.
FILES = {
    "a.csv": [
        "﻿" + HEADER + "\r",
        '1,A,"Mug, ""large""",2,2023-01-05 10:00:00,1.50,17850.0,UK,S1',
        "1,A,Mug,2,2023-01-05 10:00:00,1.50,17850.0,UK,S1\r",
        "",
        "2,B,Lamp,x,2023-01-05 10:00:00,1.50,,UK,S1",
        "3,B,Lamp,1,2023-01-05 10:00:00,abc,,UK,S1",
        "4,B,Lamp,1,2023-01-05 10:00:00,1.5",
        "5,B, padded ,,,,,,S1",
        '6,B,"broken,1,2023-01-05 10:00:00,1.5,,UK,S1',
        "1,A,Mug,2,2023-01-05 10:00:00,1.50,17850.0,UK,S1\r",
    ],
    "b.csv": [
        "Country,Price,Invoice,Quantity,Customer ID,StockCode,Description,InvoiceDate,source_sheet",
        "France,2.25,7,3,1.0,C,Cup,2023-02-01 09:00:00,S2",
    ],
    "c.csv": ["Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Country", "8,A,Mug,1,x,1,UK"],
    "d.csv": [HEADER],
}


def landing(spark):
    rows = [(name, i + 1, text) for name, lines in FILES.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_number int, record string")


def test_read_headered_export_files(spark, scratch_dir):
    path = f"{scratch_dir}/export.csv"
    with open(path, "w", newline="") as handle:
        handle.write("Country,Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID\n")
        handle.write('UK,1,A,"Mug, ""big""",2,2023-01-05 10:00:00,1.5,17850.0\n')
        handle.write("FR,2,B,Lamp,two,2023-01-06 10:00:00,x,\n")
    from tillroll.sources.raw_csv import read_transactions

    rows = read_transactions(spark, path, source_sheet="S9").orderBy("invoice").collect()
    assert [tuple(r) for r in rows] == [
        ("1", "A", 'Mug, "big"', 2, "2023-01-05 10:00:00", 1.5, "17850.0", "UK", "S9"),
        ("2", "B", "Lamp", None, "2023-01-06 10:00:00", None, None, "FR", "S9"),
    ]
    with pytest.raises(MissingColumnsError) as err:
        read_transactions(spark, path)
    assert err.value.missing == ["source_sheet"]
    with pytest.raises(Exception):
        read_transactions(spark, f"{scratch_dir}/absent.csv", source_sheet="S9").count()
