"""The eight reporting marts, built from staging lines.

Each mart reads the lines once and aggregates before it shuffles: per
customer and month, per customer, per product or per country. Global rankings
(RFM quintiles, the revenue quartile) use the bucketed ranking helper rather
than a window over all customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import DEFAULTS, Settings
from tillroll.functions.money import MONEY, mean, money, percent, round_money
from tillroll.functions.parsing import month_index
from tillroll.functions.ranking import SortKey, with_ntile
from tillroll.operators.scope import AsOf, as_of_frame, attributed, is_attributed, is_sale, up_to
from tillroll.session import materialize

# Segment rules of the RFM model: (segment, rule on r, f, m), first match wins.
SEGMENT_RULES = [
    ("Champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("Loyal Customers", lambda r, f, m: (r >= 3) & (f >= 4) & (m >= 4)),
    ("New Customers", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("Potential Loyalists", lambda r, f, m: (r >= 4) & (f == 3)),
    ("Promising", lambda r, f, m: (r == 3) & (f <= 2)),
    ("Need Attention", lambda r, f, m: (r == 3) & (f == 3)),
    ("About to Sleep", lambda r, f, m: (r == 2) & (f <= 2)),
    ("Cannot Lose Them", lambda r, f, m: (r <= 2) & (f >= 4) & (m >= 4)),
    ("At Risk", lambda r, f, m: (r <= 2) & (f >= 3)),
    ("Hibernating", lambda r, f, m: (r <= 2) & (f <= 2)),
]
OTHER_SEGMENT = "Others"
SEGMENTS = [name for name, _ in SEGMENT_RULES] + [OTHER_SEGMENT]


def kpi_invoices(lines: DataFrame) -> DataFrame:
    """Lines reduced to one row per customer, invoice and cancel flag.

    Every KPI is a function of these sums, so the headline numbers need one
    shuffle of a table about twenty times smaller than the lines, and a feed
    can keep them current by merging new invoice rows into the old ones.
    """
    return lines.groupBy("customer_id", "invoice_no", "is_canceled").agg(
        F.sum("line_revenue").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.max("invoice_date").alias("latest"),
    )


def merge_kpi_invoices(invoices: DataFrame) -> DataFrame:
    """Merge invoice rows of several loads into one row per key."""
    return invoices.groupBy("customer_id", "invoice_no", "is_canceled").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"), F.max("latest").alias("latest")
    )


def executive_kpis(lines: DataFrame, as_of: AsOf = None, settings: Settings = DEFAULTS) -> DataFrame:
    """The nine headline KPIs in long form: name, value, unit and as-of date."""
    invoices = kpi_invoices(up_to(lines, as_of))
    day = as_of_frame(lines, as_of) if as_of is not None else None
    return kpis_from_invoices(invoices, day, settings)


def kpis_from_invoices(invoices: DataFrame, as_of: DataFrame | None = None, settings: Settings = DEFAULTS) -> DataFrame:
    """KPIs from invoice rows; ``as_of`` is a one-row frame, else the latest invoice day."""
    sale = ~F.col("is_canceled")
    attributed_row = sale & F.col("customer_id").isNotNull()
    line_level = invoices.agg(
        F.coalesce(F.sum(F.when(sale, F.col("revenue"))), F.lit(0)).alias("total_revenue"),
        F.coalesce(F.sum(F.when(attributed_row, F.col("revenue"))), F.lit(0)).alias("attributed_revenue"),
        F.count_distinct(F.when(attributed_row, F.col("invoice_no"))).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("is_canceled"), F.col("lines"))), F.lit(0)).alias("canceled_lines"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("all_lines"),
        F.to_date(F.max("latest")).alias("as_of"),
    )
    if as_of is not None:
        line_level = line_level.drop("as_of").crossJoin(F.broadcast(as_of))
    per_customer = invoices.where(attributed_row).groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("orders")
    )
    customer_level = per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
        F.count_if(F.col("orders") == 1).alias("one_time_customers"),
    )
    one_row = line_level.crossJoin(customer_level)
    c = F.col
    kpis = [
        ("total_revenue", money(c("total_revenue")), settings.currency),
        ("total_revenue_customer_attributed", money(c("attributed_revenue")), settings.currency),
        ("total_orders", money(c("orders")), "count"),
        ("total_customers", money(c("customers")), "count"),
        ("average_order_value", mean(c("attributed_revenue"), c("orders")), settings.currency),
        ("revenue_per_customer", mean(c("attributed_revenue"), c("customers")), settings.currency),
        ("repeat_purchase_rate", percent(c("repeat_customers"), c("customers")), "percent"),
        ("one_time_buyer_rate", percent(c("one_time_customers"), c("customers")), "percent"),
        ("cancellation_line_rate", percent(c("canceled_lines"), c("all_lines")), "percent"),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("kpi_name"), value.alias("kpi_value"), F.lit(unit).alias("kpi_unit"))
            for name, value, unit in kpis
        ]
    )
    return one_row.select(F.inline(rows), F.col("as_of").alias("as_of_date"))


def month_invoices(lines: DataFrame) -> DataFrame:
    """Attributed, dated lines per customer, month and invoice, with their revenue."""
    return (
        attributed(lines)
        .where(F.col("invoice_month").isNotNull())
        .groupBy("customer_id", "invoice_month", "invoice_no")
        .agg(F.sum("line_revenue").alias("revenue"))
    )


def customer_months(lines: DataFrame) -> DataFrame:
    """Attributed, dated lines per customer and month: revenue and distinct invoices.

    The building block of the monthly and cohort marts, counted in two phases
    (customer, month, invoice first), so a customer with a large share of all
    lines is spread over many tasks.
    """
    return customer_months_from_invoices(month_invoices(lines))


def customer_months_from_invoices(invoices: DataFrame) -> DataFrame:
    """Customer-month totals from (customer, month, invoice) rows, possibly of several loads."""
    per_invoice = invoices.groupBy("customer_id", "invoice_month", "invoice_no").agg(
        F.sum("revenue").alias("revenue")
    )
    return per_invoice.groupBy("customer_id", "invoice_month").agg(
        F.sum("revenue").alias("revenue"), F.count("invoice_no").alias("orders")
    )


def with_first_month(cm: DataFrame, out: str = "first_month") -> DataFrame:
    """Add each customer's first active month (a window over its few months)."""
    return cm.withColumn(out, F.min("invoice_month").over(Window.partitionBy("customer_id")))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Per month: attributed revenue, orders, active customers, new and returning revenue."""
    return monthly_revenue_from_customer_months(customer_months(lines))


def monthly_revenue_from_customer_months(cm: DataFrame) -> DataFrame:
    cm = with_first_month(cm)
    is_new = F.col("invoice_month") == F.col("first_month")
    return cm.groupBy("invoice_month").agg(
        money(F.sum("revenue")).alias("total_revenue"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.count(F.lit(1)).alias("active_customers"),
        money(F.coalesce(F.sum(F.when(is_new, F.col("revenue"))), F.lit(0))).alias("new_customer_revenue"),
        money(F.coalesce(F.sum(F.when(~is_new, F.col("revenue"))), F.lit(0))).alias(
            "returning_customer_revenue"
        ),
    )


def customer_orders(lines: DataFrame) -> DataFrame:
    """Per valid customer: distinct invoices, revenue, first and last order date."""
    per_customer = attributed(lines).groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("total_orders"),
        money(F.sum("line_revenue")).alias("total_revenue"),
        F.to_date(F.min("invoice_date")).alias("first_order_date"),
        F.to_date(F.max("invoice_date")).alias("last_order_date"),
    )
    return per_customer.withColumn("is_repeat_customer", F.col("total_orders") >= 2)


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Per acquisition cohort and later active month: retention and revenue retention.

    The table is sparse: a month in which no member bought has no row.
    """
    cm = with_first_month(customer_months(lines), "cohort_month")
    cells = cm.groupBy("cohort_month", F.col("invoice_month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("retained_customers"),
        money(F.sum("revenue")).alias("cohort_revenue"),
    )
    per_cohort = Window.partitionBy("cohort_month")
    month_zero = F.col("activity_month") == F.col("cohort_month")
    sized = cells.withColumns(
        {
            "cohort_size": F.sum(F.when(month_zero, F.col("retained_customers"))).over(per_cohort),
            "month0_revenue": F.sum(F.when(month_zero, F.col("cohort_revenue"))).over(per_cohort),
        }
    )
    return sized.select(
        "cohort_month",
        "activity_month",
        (month_index(F.col("activity_month")) - month_index(F.col("cohort_month"))).alias(
            "months_since_first_purchase"
        ),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        "retained_customers",
        percent(F.col("retained_customers"), F.col("cohort_size")).alias("retention_rate"),
        "cohort_revenue",
        percent(F.col("cohort_revenue"), F.col("month0_revenue")).alias("revenue_retention_rate"),
    )


def _orders_with_as_of(lines: DataFrame, as_of: AsOf, orders: DataFrame | None = None) -> DataFrame:
    """Customer orders up to ``as_of`` with the days each customer has been idle.

    ``orders`` may hold :func:`customer_orders` of all ``lines``, already
    built; with the default as-of date every line is in scope, so it is used
    instead of a second scan and shuffle of the lines per customer.
    """
    if orders is None or as_of is not None:
        orders = customer_orders(up_to(lines, as_of))
    day = F.broadcast(as_of_frame(lines, as_of))
    return orders.crossJoin(day).withColumn(
        "days_idle", F.datediff(F.col("as_of"), F.col("last_order_date"))
    )


def segment_of(r: Column, f: Column, m: Column, rules=None) -> Column:
    """The first segment whose rule holds for the three scores, else ``Others``."""
    expr = None
    for name, rule in rules or SEGMENT_RULES:
        cond = F.coalesce(rule(r, f, m), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_SEGMENT))


def customer_rfm(
    lines: DataFrame,
    as_of: AsOf = None,
    settings: Settings = DEFAULTS,
    rules=None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Recency, frequency and monetary quintiles and a named segment per valid customer.

    Quintiles break ties by customer id; 5 is always best (recent, frequent,
    high spend). ``rules`` replaces the segment rules: ``(name, rule(r, f, m))``
    pairs checked in order. ``orders`` optionally passes the customer orders
    mart of the same lines, built once and shared.
    """
    base = materialize(
        _orders_with_as_of(lines, as_of, orders).select(
            "customer_id",
            F.col("days_idle").alias("recency_days"),
            F.col("total_orders").alias("frequency_orders"),
            F.col("total_revenue").alias("monetary_value"),
        )
    )
    k = settings.rfm_tiles
    tie = SortKey("customer_id")
    scored = with_ntile(base, [SortKey("recency_days", descending=True), tie], k, "r_score", materialized=True)
    scored = with_ntile(scored, [SortKey("frequency_orders"), tie], k, "f_score")
    scored = with_ntile(scored, [SortKey("monetary_value"), tie], k, "m_score")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency_orders",
        "monetary_value",
        "r_score",
        "f_score",
        "m_score",
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_score"),
        segment_of(r, f, m, rules).alias("customer_segment"),
    )


def inactivity_tier(days: Column, settings: Settings = DEFAULTS) -> Column:
    expr = None
    for label, lowest in settings.risk_tiers:
        expr = F.when(days >= lowest, F.lit(label)) if expr is None else expr.when(days >= lowest, F.lit(label))
    return expr


def revenue_at_risk(
    lines: DataFrame, as_of: AsOf = None, settings: Settings = DEFAULTS, orders: DataFrame | None = None
) -> DataFrame:
    """Top-revenue-quartile customers idle for at least 90 days, with tier and recoverable revenue.

    The quartile is taken over all valid customers before the idle filter.
    ``orders`` optionally passes the customer orders mart of the same lines.
    """
    base = materialize(
        _orders_with_as_of(lines, as_of, orders).select(
            "customer_id", "last_order_date", "days_idle", "total_revenue"
        )
    )
    k = settings.risk_tiles
    quartiled = with_ntile(
        base, [SortKey("total_revenue"), SortKey("customer_id")], k, "revenue_tile", materialized=True
    )
    at_risk = quartiled.where((F.col("revenue_tile") == k) & (F.col("days_idle") >= settings.min_idle_days))
    return at_risk.select(
        "customer_id",
        F.col("last_order_date").alias("last_purchase_date"),
        F.col("days_idle").alias("days_since_last_purchase"),
        F.col("total_revenue").alias("historical_revenue"),
        inactivity_tier(F.col("days_idle"), settings).alias("inactivity_window"),
        round_money(F.col("total_revenue") * F.lit(settings.recoverable_rate).cast("decimal(4,2)")).alias(
            "potential_recoverable_revenue"
        ),
    )


def product_performance(lines: DataFrame) -> DataFrame:
    """Per stock code over all lines: greatest description, sales revenue and units, % canceled.

    Lines are first summed per code and description. The greatest text needs a
    sort-based aggregate, which then sorts that small table and not the lines.
    """
    per_text = lines.groupBy("stock_code", "description").agg(
        F.sum(F.when(is_sale(), F.col("line_revenue"))).alias("revenue"),
        F.sum(F.when(is_sale(), F.col("quantity"))).alias("units"),
        F.count_if("is_canceled").alias("canceled"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_text.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("total_revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("total_quantity"),
        percent(F.sum("canceled"), F.sum("lines")).alias("cancellation_rate"),
    )


def country_performance(lines: DataFrame) -> DataFrame:
    """Per country: sales revenue with guests; orders and customers of attributed lines.

    Lines are first reduced to one row per country, customer and invoice, so
    the two distinct counts expand a table about twenty times smaller.
    """
    per_invoice = lines.groupBy("country", "customer_id", "invoice_no").agg(
        F.sum(F.when(is_sale(), F.col("line_revenue"))).alias("revenue"),
        F.max(is_attributed()).alias("attributed"),
    )
    attributed_row = F.col("attributed")
    return per_invoice.groupBy("country").agg(
        money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("total_revenue"),
        F.count_distinct(F.when(attributed_row, F.col("invoice_no"))).alias("total_orders"),
        F.count_distinct(F.when(attributed_row, F.col("customer_id"))).alias("active_customers"),
    )
