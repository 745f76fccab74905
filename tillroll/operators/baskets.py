"""Products bought together, and best sellers to offer to those who don't have them yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import ratio
from tillroll.functions.ranking import SortKey, global_positions
from tillroll.operators import marts
from tillroll.operators.scope import AsOf, as_of_frame, attributed, sales, up_to
from tillroll.session import stored

# Products per country whose pairs are counted first, for a bound on the rest.
FIRST_PRODUCTS = 50


def _pairs(orders: DataFrame) -> DataFrame:
    """Orders that hold both of two products, from (country, invoice_no, stock_code) rows."""
    baskets = orders.groupBy("country", "invoice_no").agg(F.array_sort(F.collect_set("stock_code")).alias("codes"))
    first = baskets.select("country", F.posexplode("codes").alias("at", "product_a"), "codes")
    rest = F.slice("codes", F.col("at") + 2, F.size("codes"))
    both = first.select("country", "product_a", F.explode(rest).alias("product_b"))
    return both.groupBy("country", "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))


def country_bundles(lines: DataFrame, admin_codes: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` pairs of products that most orders of each country hold, with their lift.

    Pairs of each country's best-known products are counted first. A pair can't be in more
    orders than either of its products; so products in fewer orders than the ``k``-th of those
    pairs can't be in the result, and the pairs of rare products are never listed. Ties go to
    the smaller codes.
    """
    wanted = sales(lines).dropna(subset=["invoice_no", "stock_code", "country"])
    orders = stored(
        wanted.join(admin_codes.select("stock_code").dropna(), "stock_code", "left_anti")
        .select("country", "invoice_no", "stock_code").distinct()
    )
    held = stored(orders.groupBy("country", "stock_code").agg(F.count(F.lit(1)).alias("orders")))
    by_orders = Window.partitionBy("country").orderBy(F.desc("orders"), "stock_code")
    known = held.withColumn("nth", F.row_number().over(by_orders)).where(F.col("nth") <= FIRST_PRODUCTS)
    first_pairs = _pairs(orders.join(known.select("country", "stock_code"), ["country", "stock_code"], "left_semi"))
    by_together = Window.partitionBy("country").orderBy(F.desc("orders_together"), "product_a", "product_b")
    least = first_pairs.withColumn("rank", F.row_number().over(by_together)).where(F.col("rank") == k)
    possible = held.join(least.select("country", F.col("orders_together").alias("least")), "country", "left").where(
        F.col("orders") >= F.coalesce("least", F.lit(1))
    )
    pairs = _pairs(orders.join(possible.select("country", "stock_code"), ["country", "stock_code"], "left_semi"))
    best = pairs.withColumn("rank", F.row_number().over(by_together)).where(F.col("rank") <= k)
    country_orders = orders.select("country", "invoice_no").distinct().groupBy("country").agg(F.count(F.lit(1)).alias("all_orders"))
    for side in ("a", "b"):
        of_product = held.select("country", F.col("stock_code").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        best = best.join(of_product, ["country", f"product_{side}"])
    return best.join(country_orders, "country").select(
        "country",
        F.col("rank").cast("int").alias("rank"),
        "product_a",
        "product_b",
        "orders_together",
        ratio(F.col("orders_together") * F.col("all_orders"), F.col("orders_a") * F.col("orders_b")).alias("lift"),
    )


def post_purchase_emails(
    lines: DataFrame, admin_codes: DataFrame, as_of: AsOf = None, days: Sequence[int] = (14, 45), k: int = 3
) -> DataFrame:
    """E-mails still to be sent to one-time buyers, each with the ``k`` best sellers they don't have.

    Products are numbered by revenue. A buyer with n of them finds the offers among the first
    k + n numbers, so buyers meet only the products they're offered, never the whole catalogue.
    """
    known = up_to(lines, as_of)
    buyers = marts.customer_orders(known).where((F.col("total_orders") == 1) & F.col("first_order_date").isNotNull())
    sent = F.date_add("first_order_date", F.col("email_day"))
    mails = stored(
        buyers.select("customer_id", "first_order_date", F.explode(F.array(*map(F.lit, days))).alias("email_day"))
        .crossJoin(F.broadcast(as_of_frame(known, as_of)))
        .select("customer_id", "email_day", sent.alias("send_date"), "as_of")
        .where(F.col("send_date") > F.col("as_of"))
    )
    products = marts.product_performance(known).where(F.col("stock_code").isNotNull())
    products = products.join(admin_codes.select("stock_code").dropna(), "stock_code", "left_anti")
    order = [SortKey("total_revenue", descending=True), SortKey("stock_code")]
    ranked = stored(global_positions(products.select("stock_code", "total_revenue"), order).frame.select("stock_code", "position"))

    awaited = mails.select("customer_id").distinct()
    own = attributed(known).join(awaited, "customer_id", "left_semi").select("customer_id", "stock_code").distinct()
    owned = own.join(ranked, "stock_code").groupBy("customer_id").agg(F.collect_list("position").alias("owned"))
    nothing = F.array().cast("array<bigint>")
    offered = awaited.join(owned, "customer_id", "left").withColumn("owned", F.coalesce("owned", nothing))
    first = F.sequence(F.lit(1).cast("bigint"), F.size("owned") + F.lit(k).cast("bigint"))
    positions = F.slice(F.array_except(first, "owned"), 1, k)
    offers = (
        offered.select("customer_id", F.explode(positions).alias("position"))
        .join(ranked, "position")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list(F.struct("position", "stock_code")))["stock_code"].alias("offers"))
    )
    return mails.join(offers, "customer_id", "left").select(
        "customer_id", F.col("email_day").cast("int").alias("email_day"), "send_date",
        F.coalesce("offers", F.array().cast("array<string>")).alias("offers"),
    )
