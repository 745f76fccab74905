"""Report tables for the dashboard pages: matrices, curves, rankings and lists.

These reshape the marts for charts and campaign work. Top-k lists use Spark's
distributed top-k (``orderBy().limit(k)``); joins to lookup tables broadcast
them only after checking their size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULTS, Settings
from tillroll.functions.money import MONEY, mean, money, percent, round_money
from tillroll.functions.parsing import month_index
from tillroll.functions.ranking import SortKey, global_positions
from tillroll.operators import marts
from tillroll.operators.scope import AsOf

# Lookup tables of at most this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_ROW_LIMIT = 100_000


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a small lookup table, broadcasting it only when its size is checked small."""
    rows = lookup.limit(BROADCAST_ROW_LIMIT + 1).count()
    side = F.broadcast(lookup) if rows <= BROADCAST_ROW_LIMIT else lookup
    return big.join(side, on, how)


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``rank``; k bounds the window."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def retention_matrix(cohorts: DataFrame, metric: str = "retention_rate", horizon: int = 12) -> DataFrame:
    """One row per cohort, columns m0..m<horizon> of the chosen retention metric.

    A month with no row is 0 if it lies within the data (observed, nobody
    active) and NULL if it lies beyond the latest activity month.
    """
    if metric not in ("retention_rate", "revenue_retention_rate"):
        raise ValueError(f"unknown metric: {metric}")
    offset = F.col("months_since_first_purchase")
    per_cohort = cohorts.groupBy("cohort_month").agg(
        F.max("cohort_size").alias("cohort_size"),
        *[F.max(F.when(offset == n, F.lit(True))).alias(f"_seen{n}") for n in range(horizon + 1)],
        *[F.max(F.when(offset == n, F.col(metric))).alias(f"_val{n}") for n in range(horizon + 1)],
    )
    latest = cohorts.agg(F.max(month_index(F.col("activity_month"))).alias("_latest"))
    joined = per_cohort.crossJoin(F.broadcast(latest))
    start = month_index(F.col("cohort_month"))
    cells = [
        F.when(F.col(f"_seen{n}"), F.col(f"_val{n}"))
        .when(start + n <= F.col("_latest"), F.lit(0).cast(MONEY))
        .cast(MONEY)
        .alias(f"m{n}")
        for n in range(horizon + 1)
    ]
    return joined.select("cohort_month", "cohort_size", *cells)


def retention_curve(cohorts: DataFrame) -> DataFrame:
    """Unweighted mean customer and revenue retention per month offset."""
    return cohorts.groupBy("months_since_first_purchase").agg(
        F.count(F.lit(1)).alias("cohorts"),
        mean(F.sum("retention_rate"), F.count("retention_rate")).alias("avg_retention_rate"),
        mean(F.sum("revenue_retention_rate"), F.count("revenue_retention_rate")).alias(
            "avg_revenue_retention_rate"
        ),
    )


def segment_revenue(rfm: DataFrame) -> DataFrame:
    """Customers, revenue, revenue share and mean revenue per RFM segment."""
    per_segment = rfm.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), money(F.sum("monetary_value")).alias("revenue")
    )
    total = per_segment.agg(F.sum("revenue").alias("_total"))
    return per_segment.crossJoin(F.broadcast(total)).select(
        "customer_segment",
        "customers",
        "revenue",
        percent(F.col("revenue"), F.col("_total")).alias("revenue_share_pct"),
        mean(F.col("revenue"), F.col("customers")).alias("avg_revenue"),
    )


def pareto_curve(customers: DataFrame) -> DataFrame:
    """Customers by descending revenue with running revenue and cumulative shares."""
    ranked = global_positions(
        customers.select("customer_id", "total_revenue"),
        [SortKey("total_revenue", descending=True), SortKey("customer_id")],
        weight="total_revenue",
        running_col="cumulative_revenue",
    )
    total = F.lit(ranked.total_weight).cast(MONEY) if ranked.total_weight is not None else F.lit(None).cast(MONEY)
    return ranked.frame.select(
        "customer_id",
        "total_revenue",
        "position",
        money(F.col("cumulative_revenue")).alias("cumulative_revenue"),
        percent(F.col("cumulative_revenue"), total).alias("cumulative_revenue_pct"),
        percent(F.col("position"), F.lit(ranked.rows)).alias("customer_pct"),
    )


def risk_by_tier(risk: DataFrame) -> DataFrame:
    """At-risk customers, historical and recoverable revenue per inactivity tier."""
    return risk.groupBy("inactivity_window").agg(
        F.count(F.lit(1)).alias("customers"),
        money(F.sum("historical_revenue")).alias("historical_revenue"),
        money(F.sum("potential_recoverable_revenue")).alias("recoverable_revenue"),
    )


def winback_list(risk: DataFrame, rfm: DataFrame, k: int = 20) -> DataFrame:
    """The k at-risk customers with most historical revenue, with their RFM segment."""
    top = _ranked_top(risk, [F.desc("historical_revenue"), F.asc("customer_id")], k)
    # The top list has at most k rows, so broadcasting its keys is safe.
    segments = rfm.select("customer_id", "customer_segment").join(
        F.broadcast(top.select("customer_id")), "customer_id"
    )
    return top.join(segments, "customer_id", "left").select(
        "rank",
        "customer_id",
        "historical_revenue",
        "days_since_last_purchase",
        "inactivity_window",
        "potential_recoverable_revenue",
        "customer_segment",
    )


def top_products(products: DataFrame, exclude: DataFrame | list[str], k: int = 15) -> DataFrame:
    """Best sellers by revenue without administrative stock codes.

    ``exclude`` is a list of codes or a table with a ``stock_code`` column.
    """
    kept = products.where(F.col("stock_code").isNotNull())
    if isinstance(exclude, DataFrame):
        codes = exclude.select("stock_code").where(F.col("stock_code").isNotNull()).distinct()
        kept = join_lookup(kept, codes, "stock_code", "left_anti")
    elif exclude:
        kept = kept.where(~F.col("stock_code").isin(list(exclude)))
    top = _ranked_top(kept, [F.desc("total_revenue"), F.asc("stock_code")], k)
    return top.select("rank", "stock_code", "description", "total_revenue", "total_quantity", "cancellation_rate")


def hotspot_products(products: DataFrame, rate: float = 20, revenue: float = 10000) -> DataFrame:
    """Products strictly above both the cancellation-rate and the revenue threshold."""
    return products.where(
        (F.col("cancellation_rate") > F.lit(rate)) & (F.col("total_revenue") > F.lit(revenue))
    )


def cancellation_hotspots(products: DataFrame, rate: float = 20, revenue: float = 10000, k: int = 10) -> DataFrame:
    """The k worst products by cancellation rate among those above both thresholds."""
    order = [F.desc("cancellation_rate"), F.desc("total_revenue"), F.asc("stock_code")]
    top = _ranked_top(hotspot_products(products, rate, revenue), order, k)
    return top.select("rank", "stock_code", "description", "total_revenue", "cancellation_rate")


def export_markets(countries: DataFrame, home: str = DEFAULTS.home_country) -> DataFrame:
    """Countries other than home with their share of all country revenue."""
    total = countries.agg(F.sum("total_revenue").alias("_total"))
    others = countries.where(F.col("country").isNotNull() & (F.col("country") != home))
    return others.crossJoin(F.broadcast(total)).select(
        "country",
        "total_revenue",
        "total_orders",
        "active_customers",
        percent(F.col("total_revenue"), F.col("_total")).alias("revenue_share_pct"),
    )


def repeat_revenue_split(customers: DataFrame) -> DataFrame:
    """Customers and revenue of repeat versus one-time buyers, with shares."""
    groups = customers.groupBy("is_repeat_customer").agg(
        F.count(F.lit(1)).alias("customers"), money(F.sum("total_revenue")).alias("revenue")
    )
    totals = groups.agg(F.sum("customers").alias("_customers"), F.sum("revenue").alias("_revenue"))
    return groups.crossJoin(F.broadcast(totals)).select(
        "is_repeat_customer",
        "customers",
        "revenue",
        percent(F.col("revenue"), F.col("_revenue")).alias("revenue_share_pct"),
        percent(F.col("customers"), F.col("_customers")).alias("customer_share_pct"),
    )


def campaign_audiences(rfm: DataFrame, playbook: DataFrame) -> DataFrame:
    """One row per campaign and customer whose segment the campaign targets."""
    targets = (
        playbook.select("campaign", F.col("segment").alias("customer_segment"))
        .where(F.col("campaign").isNotNull() & F.col("customer_segment").isNotNull())
        .distinct()
    )
    # Targets are distinct and a customer has one segment, so each campaign
    # lists a customer once without a further shuffle.
    joined = join_lookup(rfm, targets, "customer_segment")
    return joined.select(
        "campaign", "customer_id", "customer_segment", "recency_days", "frequency_orders", "monetary_value"
    )


# Low and high rates of the recommended actions.
IMPACT_RATES = {
    "win_back": ("0.10", "0.10"),
    "vip": ("0.30", "0.30"),
    "second_order": ("0.10", "0.10"),
    "cancellation_fix": ("0.25", "0.50"),
    "international": ("0.05", "0.05"),
}


def impact_scenarios(
    risk: DataFrame,
    rfm: DataFrame,
    customers: DataFrame,
    kpis: DataFrame,
    products: DataFrame,
    countries: DataFrame,
    home: str = DEFAULTS.home_country,
    hotspot_rate: float = 20,
    hotspot_revenue: float = 10000,
    rates: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Five revenue-impact estimates: a base amount times a low and a high rate.

    ``rates`` overrides the (low, high) rate of any scenario.
    """
    rates = {**IMPACT_RATES, **(rates or {})}
    vip_segments = ["Champions", "Cannot Lose Them"]
    bases = [
        ("win_back", risk.agg(F.sum("historical_revenue").alias("base"))),
        (
            "vip",
            rfm.agg(F.sum(F.when(F.col("customer_segment").isin(vip_segments), F.col("monetary_value"))).alias("base")),
        ),
        (
            "second_order",
            customers.agg(F.count_if(F.col("total_orders") == 1).alias("one_time")).crossJoin(
                kpis.where(F.col("kpi_name") == "revenue_per_customer").select(F.col("kpi_value").alias("rpc"))
            ).select((F.col("one_time") * F.col("rpc")).alias("base")),
        ),
        (
            "cancellation_fix",
            hotspot_products(products, hotspot_rate, hotspot_revenue).agg(F.sum("total_revenue").alias("base")),
        ),
        (
            "international",
            countries.agg(
                F.sum(F.when(F.col("country").isNull() | (F.col("country") != home), F.col("total_revenue"))).alias(
                    "base"
                )
            ),
        ),
    ]
    rows = None
    for name, frame in bases:
        low, high = rates[name]
        base = round_money(F.coalesce(F.col("base"), F.lit(0)))
        row = frame.select(
            F.lit(name).alias("scenario"),
            base.alias("base"),
            F.lit(low).cast("decimal(4,2)").alias("rate_low"),
            F.lit(high).cast("decimal(4,2)").alias("rate_high"),
        ).select(
            "scenario",
            "base",
            "rate_low",
            "rate_high",
            round_money(F.col("base") * F.col("rate_low")).alias("estimate_low"),
            round_money(F.col("base") * F.col("rate_high")).alias("estimate_high"),
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


def executive_summary(kpis: DataFrame, risk_summary: DataFrame, cohort_summary: DataFrame, monthly: DataFrame) -> DataFrame:
    """One row: repeat rate, revenue at risk, month-3 retention, peak and latest activity."""
    repeat = kpis.where(F.col("kpi_name") == "repeat_purchase_rate").select(
        F.col("kpi_value").alias("repeat_purchase_rate")
    )
    months = monthly.agg(
        F.max_by(
            F.struct("invoice_month", "active_customers"),
            F.struct(F.col("active_customers"), F.negative(month_index(F.col("invoice_month")))),
        ).alias("peak"),
        F.max_by(F.struct("invoice_month", "active_customers"), F.col("invoice_month")).alias("latest"),
    )
    return (
        repeat.crossJoin(risk_summary.select("revenue_at_risk", "recoverable_revenue"))
        .crossJoin(
            cohort_summary.select(
                F.col("avg_month3_retention_rate").alias("month3_retention_rate"),
                F.col("avg_month3_revenue_retention_rate").alias("month3_revenue_retention_rate"),
            )
        )
        .crossJoin(months)
        .select(
            "repeat_purchase_rate",
            "revenue_at_risk",
            "recoverable_revenue",
            "month3_retention_rate",
            "month3_revenue_retention_rate",
            F.col("peak.invoice_month").alias("peak_month"),
            F.col("peak.active_customers").alias("peak_active_customers"),
            F.col("latest.invoice_month").alias("latest_month"),
            F.col("latest.active_customers").alias("latest_active_customers"),
        )
    )


def segment_shifts(lines: DataFrame, before: AsOf = None, after: AsOf = None, settings: Settings = DEFAULTS) -> DataFrame:
    """Customers moving from each RFM segment to each other between two dates.

    Each date is scored on its own customers and its own lines; a customer not
    yet valid at ``before`` comes from a NULL segment.
    """
    if after is None:
        latest = lines.agg(F.to_date(F.max("invoice_date")).alias("d")).first()["d"]
        after = latest
    after_day = dt.date.fromisoformat(str(after))
    before_day = dt.date.fromisoformat(str(before)) if before is not None else after_day - dt.timedelta(days=90)
    at_after = marts.customer_rfm(lines, after_day, settings).select(
        "customer_id", F.col("customer_segment").alias("to_segment")
    )
    at_before = marts.customer_rfm(lines, before_day, settings).select(
        "customer_id", F.col("customer_segment").alias("from_segment")
    )
    paired = at_after.join(at_before, "customer_id", "left")
    return paired.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def customer_360(
    dim: DataFrame,
    customers: DataFrame,
    rfm: DataFrame,
    risk: DataFrame,
    audiences: DataFrame,
) -> DataFrame:
    """One row per identified customer joining every customer-level table.

    All sides are unique per customer, so the joins are one-to-one and no key
    is hot.
    """
    campaigns = audiences.groupBy("customer_id").agg(F.sort_array(F.collect_set("campaign")).alias("campaigns"))
    joined = (
        dim.select("customer_id", "first_purchase_date", "primary_country", "total_revenue")
        .join(
            customers.select(
                "customer_id",
                F.col("total_orders").alias("orders"),
                F.col("total_revenue").alias("net_revenue"),
                "last_order_date",
            ),
            "customer_id",
            "left",
        )
        .join(rfm.select("customer_id", "rfm_score", "customer_segment"), "customer_id", "left")
        .join(risk.select("customer_id", "inactivity_window"), "customer_id", "left")
        .join(campaigns, "customer_id", "left")
    )
    return joined.select(
        "customer_id",
        "first_purchase_date",
        "primary_country",
        "total_revenue",
        "orders",
        "net_revenue",
        "last_order_date",
        "rfm_score",
        "customer_segment",
        "inactivity_window",
        F.coalesce(F.col("campaigns"), F.array().cast("array<string>")).alias("campaigns"),
    )
