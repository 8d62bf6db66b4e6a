"""How far a day's arriving prices and ratings are from the purchase history.

The measure of distance is the largest difference between two cumulative distributions (Kolmogorov-Smirnov).
Both sides are first counted per value, so that only counts of distinct values are put in order, in ranges that all
tasks share. A day's own share changes only at its own values and the history's share only grows, so
the largest difference lies at a value of the day or just below one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solestat.functions.windows import prefix_sum
from solestat.operators.feed import utc_day

MEASURES = ("shoe_price", "shoe_rating")


def drift(days: DataFrame, history: DataFrame) -> DataFrame:
    """(day, usable_rows, outside_history, drift) of one measure, from (day, value) and (value) rows without NULL or NaN."""
    counts = days.groupBy("day", "value").agg(F.count("*").alias("n"))
    known = history.groupBy("value").agg(F.count("*").alias("known"))
    values = known.unionByName(counts.select("value", F.lit(0).cast("bigint").alias("known"))).groupBy("value").agg(F.sum("known").alias("known"))
    total = F.lit(known.agg(F.sum("known")).first()[0])
    ordered = prefix_sum(values, F.col("value"), "known", "upto")

    day = Window.partitionBy("day")
    rows = F.sum("n").over(day)
    here = F.sum("n").over(day.orderBy("value")) / rows
    before = here - F.col("n") / rows
    below = F.col("upto") - F.col("known")
    apart = F.greatest(F.abs(here - F.col("upto") / total), F.abs(before - below / total))
    outside = (F.col("upto") == 0) | (below == total)
    found = counts.join(ordered, "value").select("day", "n", apart.alias("apart"), F.when(outside, F.col("n")).otherwise(0).alias("outside"))
    return found.groupBy("day").agg(
        F.sum("n").alias("usable_rows"), F.sum("outside").alias("outside_history"), F.max("apart").alias("drift")
    )


def drift_report(feed: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per UTC day of arrival and measure: rows, usable rows, those outside the history's range, and the drift.

    Rows without a number in the measure count as rows only; a day without any usable row has no drift.
    """
    arrived = feed.select(utc_day("arrived_at").alias("day"), *MEASURES)
    rows = arrived.groupBy("day").agg(F.count("*").alias("rows"))
    reports = []
    for measure in MEASURES:
        usable = F.col(measure).isNotNull() & ~F.isnan(measure)
        values = arrived.where(usable).select("day", F.col(measure).alias("value"))
        found = rows.join(drift(values, purchases.where(usable).select(F.col(measure).alias("value"))), "day", "left")
        reports.append(found.withColumn("measure", F.lit(measure)))
    return reports[0].unionByName(reports[1]).select(
        F.col("day").alias("arrival_day"),
        "measure",
        "rows",
        F.coalesce("usable_rows", F.lit(0)).alias("usable_rows"),
        F.coalesce("outside_history", F.lit(0)).alias("outside_history"),
        "drift",
    )
