"""Who will buy again: a model of the next 90 days, learned from how earlier quarters went on.

The purchases up to a day describe each customer as of that day, and the 90 days after it show who bought. The model
learns from several such days in the past, all with their full 90 days in the table, and is applied as of the latest purchase.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solestat.session import stored

#: Days of the quarter to predict, and of the recent periods whose purchases are counted.
QUARTER, RECENT = 90, (30, 90, 180, 365)

FEATURES = ("recency", "tenure", "rows", "days", "pace", *[f"last_{n}" for n in RECENT])


def as_of(purchases: DataFrame, days: list[date]) -> DataFrame:
    """Per customer and each of ``days`` by which they had bought: the ``FEATURES``, and whether they bought in the quarter after it.

    ``purchases`` has a row per customer and day, with the number of ``rows``. One aggregation gives the
    features of all days, with a row per customer and day before the shuffle.
    """
    seen = purchases.withColumn("as_of", F.explode(F.array(*map(F.lit, days))))
    age = F.date_diff("as_of", "purchase_date")
    seen = seen.withColumn("age", age).where(F.col("age") >= -QUARTER)
    past = F.col("age") >= 0
    counts = [F.log1p(F.sum(F.when(past & (F.col("age") < n), F.col("rows")).otherwise(0))).alias(f"last_{n}") for n in RECENT]
    found = seen.groupBy("customer_id", "as_of").agg(
        F.min(F.when(past, F.col("age"))).alias("latest"),
        F.max("age").alias("first"),
        F.log1p(F.sum(F.when(past, F.col("rows")))).alias("rows"),
        F.count_if(past).alias("visits"),
        F.max((~past).cast("int")).alias("label"),
        *counts,
    )
    return found.where("latest is not null").select(
        "customer_id",
        "as_of",
        "label",
        F.log1p("latest").alias("recency"),
        F.log1p("first").alias("tenure"),
        "rows",
        F.log1p("visits").alias("days"),
        (F.col("visits") / (F.col("first") + QUARTER)).alias("pace"),
        *[f"last_{n}" for n in RECENT],
    )


def next_quarter_chances(purchases: DataFrame, quarters: int = 4) -> DataFrame:
    """(customer_id, p_buys): each customer's chance to buy within 90 days after the latest purchase in the table.

    Learns from the last ``quarters`` quarters before it. If the table is too short to hold one,
    or everybody or nobody bought in them, the chance is the share of customers who did, or one half.
    """
    daily = stored(purchases.groupBy("customer_id", "purchase_date").agg(F.count("*").alias("rows")), "purchase-days")
    first, last = daily.agg(F.min("purchase_date"), F.max("purchase_date")).first()
    if last is None:
        return daily.select("customer_id", F.lit(0.5).alias("p_buys"))
    past = [last - timedelta(QUARTER * n) for n in range(1, quarters + 1)]
    past = [day for day in past if day >= first]
    known = stored(as_of(daily, [last, *past]), "customers-as-of")
    now, earlier = known.where(F.col("as_of") == F.lit(last)), known.where(F.col("as_of") < F.lit(last))
    share = earlier.agg(F.avg("label")).first()[0]
    if share is None or share in (0, 1):
        return now.select("customer_id", F.lit(0.5 if share is None else float(share)).alias("p_buys"))
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(assemble.transform(earlier))
    chance = vector_to_array("probability")[1]
    return model.transform(assemble.transform(now)).select("customer_id", chance.alias("p_buys"))
