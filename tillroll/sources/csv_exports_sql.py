"""Independent DuckDB statements of CSV export ingest and extract stacking, used as test oracles.

Fields are taken as "comma, field" matches over the record with a comma put
in front (RE2 has no look-ahead, and every match is then non-empty), so this
parser is written differently from the Spark one.
"""

FIELD = '"(?:[^"]|"")*"|[^,"]*'
RECORD = f"({FIELD})(,({FIELD}))*"
HEADERS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country", "source_sheet"]
COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country", "source_sheet"]


def _field(header: str) -> str:
    return f"f[list_position(header, '{header}')]"


_TYPED = ",\n       ".join(
    f"TRY_CAST({_field(h)} AS INTEGER) AS {c}" if c == "quantity"
    else f"TRY_CAST({_field(h)} AS DOUBLE) AS {c}" if c == "price"
    else f"{_field(h)} AS {c}"
    for h, c in zip(HEADERS, COLUMNS)
)
_REQUIRED = ", ".join(f"'{h}'" for h in HEADERS)

CSV_ROWS_CTE = f"""
heads AS (SELECT file_name, string_split(regexp_replace(regexp_replace(record, '\\r$', ''), '^\\x{{FEFF}}', ''), ',') AS header
          FROM csv_landing WHERE line_number = 1),
accepted AS (SELECT * FROM heads WHERE list_has_all(header, [{_REQUIRED}])),
body AS (SELECT file_name, line_number, regexp_replace(record, '\\r$', '') AS text
         FROM csv_landing WHERE line_number > 1),
split AS (SELECT b.file_name, b.line_number, a.header,
                 list_transform(regexp_extract_all(',' || b.text, ',({FIELD})', 1),
                                lambda x: nullif(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                                                 THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END, '')) AS f
          FROM body b JOIN accepted a USING (file_name)
          WHERE b.text <> '' AND regexp_full_match(b.text, '{RECORD}')),
csv_rows AS (SELECT file_name, line_number,
       {_TYPED}
     FROM split
     WHERE len(f) = len(header)
       AND ({_field('Quantity')} IS NULL OR regexp_full_match({_field('Quantity')}, '[+-]?[0-9]+'))
       AND ({_field('Quantity')} IS NULL OR TRY_CAST({_field('Quantity')} AS INTEGER) IS NOT NULL)
       AND ({_field('Price')} IS NULL OR regexp_full_match({_field('Price')}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')))
"""

INGEST_CSV_EXPORTS_SQL = f"WITH {CSV_ROWS_CTE} SELECT * FROM csv_rows"

_RAW = ", ".join(COLUMNS)

STACKED_SELECT = (
    f"SELECT {_RAW}, 'retail_lines' AS extract FROM retail_lines "
    f"UNION ALL SELECT {_RAW}, 'line_feed' AS extract FROM line_feed "
    f"UNION ALL SELECT {_RAW}, 'csv_landing' AS extract FROM csv_rows"
)

STACK_EXTRACTS_SQL = f"WITH {CSV_ROWS_CTE} {STACKED_SELECT}"
