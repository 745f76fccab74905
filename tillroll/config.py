"""Business parameters shared by the operators, with their usual defaults."""

from __future__ import annotations

from dataclasses import dataclass, field

# Stock codes that book charges rather than products: manual, discount,
# samples, postage, bank charges and marketplace fees.
ADMIN_STOCK_CODES = ("M", "D", "S", "DOT", "BANK CHARGES", "AMAZONFEE")


@dataclass(frozen=True)
class Settings:
    """Parameters of the marts and reports.

    ``as_of`` of ``None`` means the date of the latest invoice in the data.
    """

    currency: str = "GBP"
    home_country: str = "United Kingdom"
    cancel_prefix: str = "C"
    rfm_tiles: int = 5
    risk_tiles: int = 4
    min_idle_days: int = 90
    # Inactivity tiers: (label, lowest idle days), checked from the top.
    risk_tiers: tuple[tuple[str, int], ...] = (("180d", 180), ("120d", 120), ("90d", 90))
    recoverable_rate: str = "0.10"
    concentration_cuts: tuple[float, ...] = (0.01, 0.10)
    cohort_month: int = 3
    admin_codes: tuple[str, ...] = field(default=ADMIN_STOCK_CODES)


DEFAULTS = Settings()
