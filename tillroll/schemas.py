"""Column lists and types of the raw, staging and mart tables."""

from __future__ import annotations

RAW_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
    "source_sheet",
]

RAW_SCHEMA = (
    "invoice string, stock_code string, description string, quantity int, invoice_date string, "
    "price double, customer_id string, country string, source_sheet string"
)

FLAG_COLUMNS = [
    "is_canceled",
    "is_return",
    "is_missing_customer",
    "is_missing_description",
    "is_zero_or_negative_price",
    "is_invalid_invoice_date",
]

STAGING_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, invoice_month string, unit_price decimal(12,4), "
    "customer_id string, country string, source_sheet string, is_canceled boolean, "
    "is_return boolean, is_missing_customer boolean, is_missing_description boolean, "
    "is_zero_or_negative_price boolean, is_invalid_invoice_date boolean, line_revenue decimal(22,4)"
)

STAGING_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "invoice_month",
    "unit_price",
    "customer_id",
    "country",
    "source_sheet",
    *FLAG_COLUMNS,
    "line_revenue",
]

FEED_EXTRA_COLUMNS = ["batch_id", "received_at"]

CHECK_SCHEMA = "check_name string, expected_value bigint, actual_value bigint, status string"


class MissingColumnsError(ValueError):
    """Input lacks required columns; the message names every one of them."""

    def __init__(self, missing: list[str], where: str = "input"):
        self.missing = list(missing)
        super().__init__(f"{where} is missing required columns: {', '.join(self.missing)}")


def require_columns(columns: list[str], required: list[str], where: str = "input") -> None:
    missing = [c for c in required if c not in columns]
    if missing:
        raise MissingColumnsError(missing, where)
