"""How the customer base looked week by week: RFM segments and customers at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULTS, Settings
from tillroll.functions.money import money
from tillroll.functions.ranking import SortKey, with_ntiles_by
from tillroll.operators import marts
from tillroll.operators.scope import attributed
from tillroll.session import materialize


def customer_weeks(lines: DataFrame) -> DataFrame:
    """Each valid customer's orders, revenue and idle days at every weekly date since the first purchase.

    The dates are the latest invoice date and every seventh day before it. Lines are summed once
    into the first date that includes them, and running sums give all later dates. Undated lines
    count from the first date on.
    """
    span = lines.agg(F.to_date(F.max("invoice_date")).alias("latest"), F.to_date(F.min("invoice_date")).alias("earliest"))
    span = span.select("latest", F.floor(F.datediff("latest", "earliest") / 7).cast("int").alias("last_week"))
    weeks_before = F.floor(F.datediff("latest", F.to_date("invoice_date")) / 7)
    week = F.col("last_week") - F.coalesce(weeks_before, F.col("last_week"))
    per_invoice = (
        attributed(lines).crossJoin(F.broadcast(span))
        .groupBy("customer_id", "invoice_no", week.cast("int").alias("week"))
        .agg(F.sum("line_revenue").alias("revenue"), F.to_date(F.max("invoice_date")).alias("last_day"))
    )
    nth = F.row_number().over(Window.partitionBy("customer_id", "invoice_no").orderBy("week"))
    per_week = per_invoice.withColumn("nth", nth).groupBy("customer_id", "week").agg(
        F.count_if((F.col("nth") == 1) & F.col("invoice_no").isNotNull()).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.max("last_day").alias("last_day"),
    )
    by_week = Window.partitionBy("customer_id").orderBy("week")
    so_far = by_week.rowsBetween(Window.unboundedPreceding, 0)
    states = per_week.crossJoin(F.broadcast(span)).select(
        "customer_id",
        "week",
        "latest",
        "last_week",
        F.coalesce(F.lead("week").over(by_week) - 1, F.col("last_week")).alias("until"),
        F.sum("orders").over(so_far).alias("total_orders"),
        money(F.sum("revenue").over(so_far)).alias("total_revenue"),
        F.max("last_day").over(so_far).alias("last_day"),
    )
    states = states.withColumn("at_week", F.explode(F.sequence("week", "until")))
    as_of = F.date_sub("latest", (F.col("last_week") - F.col("at_week")) * 7)
    return states.select(
        as_of.alias("as_of_date"), "customer_id", "total_orders", "total_revenue", F.datediff(as_of, "last_day").alias("days_idle")
    )


def weekly_customer_review(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Customers per RFM segment at every weekly date, with those at risk by inactivity tier.

    Quintiles and quartiles are taken anew at each date over the customers valid by then, as
    the RFM and at-risk marts take them; all dates are ranked together, in one pass a score.
    """
    tie = SortKey("customer_id")
    scored = materialize(customer_weeks(lines))
    for keys, tiles in [
        ([SortKey("days_idle", descending=True), tie], {"r": settings.rfm_tiles}),
        ([SortKey("total_orders"), tie], {"f": settings.rfm_tiles}),
        ([SortKey("total_revenue"), tie], {"m": settings.rfm_tiles, "quartile": settings.risk_tiles}),
    ]:
        scored = materialize(with_ntiles_by(scored, "as_of_date", keys, tiles))
    at_risk = (F.col("quartile") == settings.risk_tiles) & (F.col("days_idle") >= settings.min_idle_days)
    tier = F.when(at_risk, marts.inactivity_tier(F.col("days_idle"), settings))
    counted = scored.withColumns({"customer_segment": marts.segment_of(F.col("r"), F.col("f"), F.col("m")), "tier": tier})
    return counted.groupBy("as_of_date", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        *(F.count_if(F.col("tier") == label).alias(f"customers_{label}") for label, _ in reversed(settings.risk_tiers)),
        money(F.coalesce(F.sum(F.when(F.col("tier").isNotNull(), F.col("total_revenue"))), F.lit(0))).alias("revenue_at_risk"),
    )
