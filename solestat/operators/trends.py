"""How sales, customers and the circle niche develop from month to month.

Each report first reduces the purchases to a row per customer or per month, in one aggregation that
combines before the shuffle. Months without purchases are added afterwards, and running
totals are taken over months only, never over purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solestat.functions.columns import exact_sum, is_circle, is_star, rest_sum, total
from solestat.operators.feed import accepted, utc_day
from solestat.sources.schema import PURCHASE_COLUMNS


def month(date: str | Column) -> Column:
    """The first day of the date's calendar month."""
    return F.trunc(date, "month")


def months_between(first: Column, last: Column) -> Column:
    """The first days of all months from ``first`` to ``last``."""
    return F.sequence(first, last, F.expr("interval 1 month"))


def sales_restatement(purchases: DataFrame, feed: DataFrame) -> DataFrame:
    """Per sales month and month of arrival: what arrived then, and the sales month's totals as known at its end.

    The purchase history is known from the start. Repeats and redeliveries in the feed are one purchase, which arrives once.
    """
    sums = {"rows": F.count("*"), "exact": exact_sum("shoe_price"), "rest": rest_sum("shoe_price")}
    known = purchases.groupBy(month("purchase_date").alias("sales_month")).agg(*[f.alias(f"known_{n}") for n, f in sums.items()])
    arrived = accepted(feed).groupBy(*PURCHASE_COLUMNS).agg(F.min("arrived_at").alias("arrived_at"))
    keys = month("purchase_date").alias("sales_month"), month(utc_day("arrived_at")).alias("arrival_month")
    added = arrived.groupBy(*keys).agg(*[f.alias(n) for n, f in sums.items()])
    upto = Window.partitionBy("sales_month").orderBy("arrival_month")

    def so_far(name: str) -> Column:
        """The sum up to this month; NULL only if there is nothing to add."""
        running, before = F.sum(name).over(upto), F.col(f"known_{name}")
        return F.coalesce(running + before, running, before)

    return added.join(known, "sales_month", "left").select(
        "sales_month",
        "arrival_month",
        F.col("rows").alias("added_purchases"),
        total(F.col("exact"), F.col("rest")).alias("added_revenue"),
        so_far("rows").alias("purchases"),
        total(so_far("exact"), so_far("rest")).alias("revenue"),
    )


def niche_growth(purchases: DataFrame) -> DataFrame:
    """Per calendar month: customers so far, those in the no-star circle niche, and how many joined and left it.

    A customer joins with the first circle design, unless a star design came before or in the same month, and leaves for good with
    the first star design. So two dates per customer give all events, which are then summed over the months.
    """
    dates = purchases.groupBy("customer_id").agg(
        month(F.min("purchase_date")).alias("came"),
        month(F.min(F.when(is_circle(), F.col("purchase_date")))).alias("circle"),
        month(F.min(F.when(is_star(), F.col("purchase_date")))).alias("star"),
        month(F.max("purchase_date")).alias("last"),
    )
    member = F.col("circle").isNotNull() & (F.col("star").isNull() | (F.col("circle") < F.col("star")))
    kinds = {"new": F.col("came"), "joined": F.when(member, F.col("circle")), "left_niche": F.when(member, F.col("star")), "none": F.col("last")}
    events = F.array(*[F.struct(F.lit(kind).alias("kind"), at.alias("month")) for kind, at in kinds.items()])
    counted = dates.select(F.explode(events).alias("event")).where("event.month is not null").groupBy("event.month").agg(
        *[F.count_if(F.col("event.kind") == kind).alias(kind) for kind in ("new", "joined", "left_niche")]
    )
    all_months = counted.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    all_months = all_months.select(F.explode(months_between(F.col("first"), F.col("last"))).alias("month"))
    filled = all_months.join(counted, "month", "left").fillna(0)
    upto = Window.partitionBy(F.lit(0)).orderBy("month")  # one row a month
    customers, members = F.sum("new").over(upto), F.sum(F.col("joined") - F.col("left_niche")).over(upto)
    return filled.select(
        "month",
        customers.alias("customers"),
        members.alias("in_niche"),
        "joined",
        "left_niche",
        (members / customers).alias("niche_share"),
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: customers of the cohort who bought again, their share and revenue."""
    monthly = purchases.groupBy("customer_id", month("purchase_date").alias("month")).agg(
        exact_sum("shoe_price").alias("exact"), rest_sum("shoe_price").alias("rest")
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))  # a row per month at most
    active = monthly.withColumn("cohort", cohort).groupBy("cohort", "month").agg(
        F.count("*").alias("active"), F.sum("exact").alias("exact"), F.sum("rest").alias("rest")
    )
    last = F.max(F.max("month")).over(Window.partitionBy(F.lit(0)))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active")))
    cells = active.groupBy("cohort").agg(size.alias("cohort_customers"), last.alias("last"))
    cells = cells.select("cohort", "cohort_customers", F.posexplode(months_between(F.col("cohort"), F.col("last"))).alias("months_since", "month"))
    found = F.coalesce("active", F.lit(0))
    return cells.join(active, ["cohort", "month"], "left").select(
        "cohort",
        "months_since",
        "cohort_customers",
        found.alias("active_customers"),
        (found / F.col("cohort_customers")).alias("retention"),
        F.coalesce(total(F.col("exact"), F.col("rest")), F.lit(0.0)).alias("revenue"),
    )
