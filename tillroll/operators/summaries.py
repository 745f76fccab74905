"""One-row summaries over the marts, as the mart runners report them.

A NULL measure in these summaries becomes 0, and means are exact
(sum over count) rounded half away from zero to 4 places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULTS, Settings
from tillroll.functions.money import MONEY, mean, money, percent
from tillroll.functions.ranking import SortKey, global_positions


def _zero():
    return F.lit(0).cast(MONEY)


def cohort_summary(cohorts: DataFrame, month: int = 3) -> DataFrame:
    """Cells, cohorts and the unweighted mean retention rates at one month offset.

    Cohorts without a row at that offset are skipped, not counted as 0.
    """
    at = F.col("months_since_first_purchase") == month

    def avg_at(col: str):
        picked = F.when(at, F.col(col))
        return F.coalesce(mean(F.sum(picked), F.count(picked)), _zero())

    return cohorts.agg(
        F.count(F.lit(1)).alias("cohort_cells"),
        F.count_distinct("cohort_month").alias("cohort_count"),
        avg_at("retention_rate").alias("avg_month3_retention_rate"),
        avg_at("revenue_retention_rate").alias("avg_month3_revenue_retention_rate"),
    )


def rfm_summary(rfm: DataFrame) -> DataFrame:
    """Customers, Champions and At Risk counts, and mean recency, frequency and value."""

    def avg(col: str):
        return F.coalesce(mean(F.sum(col), F.count(col)), _zero())

    return rfm.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("customer_segment") == "Champions").alias("champions"),
        F.count_if(F.col("customer_segment") == "At Risk").alias("at_risk"),
        avg("recency_days").alias("avg_recency_days"),
        avg("frequency_orders").alias("avg_frequency_orders"),
        avg("monetary_value").alias("avg_monetary_value"),
    )


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Customers per segment; empty segments are absent."""
    return rfm.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customers"))


def risk_summary(risk: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Customers and revenue at risk, recoverable revenue and customers per tier."""
    tiers = {label: f"customers_{label}" for label, _ in settings.risk_tiers}
    return risk.agg(
        F.count(F.lit(1)).alias("at_risk_customers"),
        F.coalesce(money(F.sum("historical_revenue")), _zero()).alias("revenue_at_risk"),
        F.coalesce(money(F.sum("potential_recoverable_revenue")), _zero()).alias("recoverable_revenue"),
        *[F.count_if(F.col("inactivity_window") == label).alias(name) for label, name in sorted(
            tiers.items(), key=lambda kv: int(kv[0].rstrip("d"))
        )],
    )


def revenue_concentration(customers: DataFrame, cuts: tuple[float, ...] = (0.01, 0.10)) -> DataFrame:
    """Revenue share of the customers whose percent rank by revenue is within each cut.

    Percent rank is ``(rank - 1) / (n - 1)`` with tied revenues sharing the
    lowest rank, so ties go in or out together and the top customer is always
    in. Customers are grouped by revenue first, so ranking runs over distinct
    revenue values.
    """
    spark = customers.sparkSession
    grouped = customers.groupBy("total_revenue").agg(
        F.count(F.lit(1)).alias("holders"), F.sum("total_revenue").alias("held")
    )
    ranked = global_positions(
        grouped, [SortKey("total_revenue", descending=True)], weight="holders", running_col="through"
    )
    n = ranked.rows and (ranked.total_weight or 0)
    rank_minus_one = F.col("through") - F.col("holders")
    frame = ranked.frame
    rows = []
    for cut in cuts:
        exact_cut = Decimal(str(cut))
        inside = rank_minus_one.cast("decimal(20,0)") <= F.lit(exact_cut) * F.lit(max(n - 1, 0)).cast("decimal(20,0)")
        rows.append(
            frame.agg(
                F.lit(exact_cut).cast("decimal(6,4)").alias("cut"),
                F.coalesce(F.sum(F.when(inside, F.col("holders"))), F.lit(0)).cast("bigint").alias("customers"),
                F.coalesce(
                    percent(F.sum(F.when(inside, F.col("held"))), F.sum("held")), _zero()
                ).alias("revenue_share_pct"),
            )
        )
    if not rows:
        return spark.createDataFrame([], "cut decimal(6,4), customers bigint, revenue_share_pct decimal(22,4)")
    out = rows[0]
    for extra in rows[1:]:
        out = out.unionByName(extra)
    return out


def market_leaders(products: DataFrame, countries: DataFrame) -> DataFrame:
    """Product and country counts with the top product and top country by revenue.

    No row when either input is empty. Ties go to the smallest key, NULL last.
    """
    top_product = (
        products.orderBy(F.desc("total_revenue"), F.asc_nulls_last("stock_code"))
        .limit(1)
        .select(
            F.col("stock_code").alias("top_stock_code"),
            F.col("description").alias("top_description"),
            F.col("total_revenue").alias("top_product_revenue"),
            F.col("cancellation_rate").alias("top_product_cancellation_rate"),
        )
    )
    top_country = (
        countries.orderBy(F.desc("total_revenue"), F.asc_nulls_last("country"))
        .limit(1)
        .select(
            F.col("country").alias("top_country"),
            F.col("total_revenue").alias("top_country_revenue"),
            F.col("total_orders").alias("top_country_orders"),
        )
    )
    counts = products.agg(F.count(F.lit(1)).alias("product_count")).crossJoin(
        countries.agg(F.count(F.lit(1)).alias("country_count"))
    )
    return counts.crossJoin(top_product).crossJoin(top_country).select(
        "product_count",
        "country_count",
        "top_stock_code",
        "top_description",
        "top_product_revenue",
        "top_product_cancellation_rate",
        "top_country",
        "top_country_revenue",
        "top_country_orders",
    )


def home_market_share(countries: DataFrame, home: str = DEFAULTS.home_country) -> DataFrame:
    """The home country's revenue and its share of all country revenue."""
    is_home = F.col("country") == home
    totals = countries.agg(
        F.sum(F.when(is_home, F.col("total_revenue"))).alias("home_revenue"),
        F.count_if(is_home).alias("home_rows"),
        F.coalesce(money(F.sum("total_revenue")), _zero()).alias("total_revenue"),
    )
    return totals.select(
        F.lit(home).alias("home"),
        F.coalesce(money(F.col("home_revenue")), _zero()).alias("home_revenue"),
        "total_revenue",
        F.when(F.col("home_rows") == 0, _zero())
        .otherwise(percent(F.col("home_revenue"), F.col("total_revenue")))
        .alias("home_share_pct"),
    )


def guest_revenue(lines: DataFrame) -> DataFrame:
    """Count and revenue of lines without a customer, canceled lines included."""
    guests = lines.where(F.col("customer_id").isNull())
    return guests.agg(
        F.count(F.lit(1)).alias("guest_lines"),
        F.bround(F.coalesce(F.sum("line_revenue"), F.lit(0)), 2).cast("decimal(22,2)").alias("guest_revenue"),
    )
