"""What customers will do next, learned from how customers looked on earlier dates.

A customer is described by what was known on a date, such as the days since the last
order. Estimates are learned on several dates that lie at least one horizon before the
score date, so that what followed them is known by then, and applied to the
score date. Nothing dated later takes part in any estimate.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.scope import AsOf, attributed
from tillroll.session import stored

PAST_DATES, PAST_DAYS, MIN_HISTORY = 8, 30, 90
YEAR = 364
IDLE_CLASSES = (14, 30, 60, 90, 135, 180, 270, 365)
LARGEST_CLASS = 6


@dataclass(frozen=True)
class Outlook:
    """Orders by customer and day, and the date and horizon of the estimate."""

    orders: DataFrame
    score_date: dt.date
    earliest: dt.date
    latest: dt.date
    horizon: int

    def before(self, days: int) -> dt.date:
        return self.score_date - dt.timedelta(days=days)

    def past_dates(self) -> list[dt.date]:
        """Dates to learn from, a year before the score date among them; each with some history and a known future."""
        dates = {self.before(self.horizon + PAST_DAYS * i) for i in range(PAST_DATES)}
        if self.horizon <= YEAR:
            dates.add(self.before(YEAR))
        return sorted(d for d in dates if d >= self.earliest + dt.timedelta(days=MIN_HISTORY))

    def answer(self, value: Column) -> Column:
        """``value`` if the data reach the end of the forecast period, else NULL."""
        return F.when(F.lit(self.before(-self.horizon) <= self.latest), value)


def prepare(lines: DataFrame, horizon: int, score_date: AsOf = None) -> Outlook | None:
    """Attributed, dated lines as one row per customer, day and invoice; None if there are none."""
    orders = stored(
        attributed(lines).where(F.col("invoice_date").isNotNull())
        .groupBy("customer_id", F.to_date("invoice_date").alias("day"), "invoice_no")
        .agg(F.coalesce(F.sum("line_revenue"), F.lit(0)).alias("revenue"))
    )
    earliest, latest = orders.agg(F.min("day"), F.max("day")).first()
    if latest is None:
        return None
    day = latest - dt.timedelta(days=horizon) if score_date is None else dt.date.fromisoformat(str(score_date))
    return Outlook(orders, day, earliest, latest, horizon)


def customers_on(orders: DataFrame, dates: list[dt.date], horizon: int) -> DataFrame:
    """One row per date and customer known by then, with the orders of the horizon that followed.

    An order whose lines bear several days counts on the first of them.
    """
    at = F.explode(F.array(*map(F.lit, dates)).cast("array<date>")).alias("at")
    rows = orders.select("*", at).where(F.col("day") <= F.date_add("at", horizon))
    per_order = rows.groupBy("at", "customer_id", "invoice_no", (F.col("day") > F.col("at")).alias("ahead")).agg(
        F.min("day").alias("day"), F.max("day").alias("last_day"), F.sum("revenue").alias("revenue")
    )
    ago, past, named = F.datediff("at", "day"), ~F.col("ahead"), F.col("invoice_no").isNotNull()
    known = per_order.groupBy("at", "customer_id").agg(
        F.count_if(past).alias("known"),
        F.count_if(past & named).alias("orders"),
        *(F.count_if(past & named & (ago < days)).alias(f"orders_{days}") for days in (30, 90, 180, 365)),
        F.count_if(past & named & (ago < 365) & (ago >= 365 - horizon)).alias("orders_year_ago"),
        F.min(F.when(past, F.datediff("at", "last_day"))).alias("idle"),
        F.max(F.when(past, ago)).alias("age"),
        F.coalesce(F.sum(F.when(past, F.col("revenue"))), F.lit(0)).alias("revenue"),
        F.count_if(F.col("ahead") & named).alias("next_orders"),
        F.max("ahead").alias("bought_again"),
    )
    return known.where("known > 0").drop("known")


def _past_customers(outlook: Outlook) -> DataFrame:
    """Customers on the past dates, the same rows in the same order whatever is dated after the score date."""
    orders = outlook.orders.where(F.col("day") <= F.lit(outlook.score_date))
    past = customers_on(orders, outlook.past_dates(), outlook.horizon)
    return stored(past.repartition("customer_id").sortWithinPartitions("customer_id", "at"))


def _with_features(customers: DataFrame) -> DataFrame:
    """Add ``features`` on scales on which their effects add up."""
    rate = F.col("orders") / F.greatest("age", F.lit(MIN_HISTORY))
    counts = [f"orders{x}" for x in ("", "_30", "_90", "_180", "_365", "_year_ago")]
    scaled = {f"x_{name}": F.log1p(F.col(name).cast("double")) for name in [*counts, "idle", "age"]}
    scaled["x_rate"] = F.log(rate + 0.001)
    # How overdue the next order is, given the customer's usual gap.
    scaled["x_overdue"] = F.log1p(F.col("idle") * rate)
    scaled["x_revenue"] = F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0)))
    return VectorAssembler(inputCols=list(scaled), outputCol="features").transform(customers.withColumns(scaled))


def repurchase_propensity(lines: DataFrame, horizon: int = 90, score_date: AsOf = None) -> DataFrame:
    """How likely each customer known by the score date is to buy again within ``horizon`` days, and whether it did.

    A logistic regression over recency, order counts of several periods and spending. If
    the past is too short to learn from, customers with more orders are taken as likelier to return.
    """
    outlook = prepare(lines, horizon, score_date)
    if outlook is None:
        return lines.sparkSession.createDataFrame([], "customer_id string, bought_again boolean, probability double")
    customers = customers_on(outlook.orders, [outlook.score_date], horizon)
    probability = F.col("orders") / (F.col("orders") + 1)
    past = _past_customers(outlook).withColumn("label", F.col("bought_again").cast("double"))
    if past.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.001).fit(_with_features(past))
        customers = model.transform(_with_features(customers))
        probability = vector_to_array("probability")[1]
    return customers.select("customer_id", outlook.answer(F.col("bought_again")).alias("bought_again"), F.round(probability, 6).alias("probability"))


def _classes(customers: DataFrame, horizon: int) -> DataFrame:
    """Add the past rate over a horizon, and classes by number of orders and idle days."""
    idle = sum(((F.col("idle") >= days).cast("int") for days in IDLE_CLASSES), F.lit(0))
    return customers.withColumns(
        {
            "rate": F.col("orders") * horizon / F.greatest("age", F.lit(MIN_HISTORY)),
            "size_class": F.least(F.floor(F.log2(F.greatest("orders", F.lit(1)))), F.lit(LARGEST_CLASS)).cast("int"),
            "idle_class": idle,
        }
    )


def customer_lifetime_value(lines: DataFrame, horizon: int = 182, score_date: AsOf = None) -> DataFrame:
    """Expected orders and revenue of each customer over the ``horizon`` days after the score date, beside the actual orders.

    Each customer's past rate is multiplied by how such customers, by number of orders and days
    since the last, went on to buy on past dates compared with their rate. All estimates are then
    scaled so that they would have been right in total a year before the score date, in the
    same season. Customers weigh less the more they order, so that one large buyer doesn't decide
    for all. Lines without an invoice number don't count.
    """
    outlook = prepare(lines.where(F.col("invoice_no").isNotNull()), horizon, score_date)
    schema = "customer_id string, orders bigint, actual_orders bigint, expected_orders double, expected_revenue double"
    if outlook is None:
        return lines.sparkSession.createDataFrame([], schema)
    past = _classes(_past_customers(outlook), horizon)
    weight = 1 / (1 + F.col("rate"))
    # At most 63 classes on nine dates.
    sums = past.groupBy("at", "size_class", "idle_class").agg(
        F.sum(F.col("next_orders") * weight).alias("followed"), F.sum(F.col("rate") * weight).alias("expected")
    ).collect()
    total = sum(r["followed"] for r in sums) / (sum(r["expected"] for r in sums) or 1) if sums else 1.0
    classes: dict[tuple[int, int], list[float]] = {}
    for r in sums:
        held = classes.setdefault((r["size_class"], r["idle_class"]), [5 * total, 5.0])
        held[0] += r["followed"]
        held[1] += r["expected"]
    factors = {key: followed / expected for key, (followed, expected) in classes.items()}
    year_ago = [r for r in sums if r["at"] == outlook.before(YEAR)]
    foreseen = sum(r["expected"] * factors[r["size_class"], r["idle_class"]] for r in year_ago)
    season = sum(r["followed"] for r in year_ago) / foreseen if foreseen else 1.0

    factor = F.lit(total)
    for (size, idle), value in sorted(factors.items()):
        factor = F.when((F.col("size_class") == size) & (F.col("idle_class") == idle), value).otherwise(factor)
    customers = _classes(customers_on(outlook.orders, [outlook.score_date], horizon), horizon)
    expected = customers.withColumn("expected_orders", F.round(F.col("rate") * factor * season, 6))
    return expected.select(
        "customer_id",
        "orders",
        outlook.answer(F.col("next_orders")).alias("actual_orders"),
        "expected_orders",
        (F.col("expected_orders") * (F.col("revenue").cast("double") / F.col("orders"))).alias("expected_revenue"),
    )
