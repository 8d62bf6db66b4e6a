"""Whole-table and per-customer profiles of the purchases table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from solestat.functions.columns import exact_total, is_circle, is_star, ratio
from solestat.functions.windows import prefix_sum, rank_desc
from solestat.sources.schema import PURCHASE_COLUMNS


def purchase_bounds(purchases: DataFrame) -> DataFrame:
    """One row: row count, distinct customers and the min/max of id, date, price and rating."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers")]
    for c in ("customer_id", "purchase_date", "shoe_price", "shoe_rating"):
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return purchases.agg(*aggs)


def approx_purchase_profile(purchases: DataFrame, rsd: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """One row from mergeable sketches: HyperLogLog distinct counts and quantile summaries.

    Every aggregate here has a fixed-size partial state, so the profile is
    one pass with no shuffle of rows.
    """
    return purchases.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
        F.approx_count_distinct(F.xxhash64("customer_id", "customer_name"), rsd).alias("approx_spellings"),
        F.percentile_approx("shoe_price", 0.5, accuracy).alias("median_price"),
        F.percentile_approx("shoe_rating", 0.9, accuracy).alias("p90_rating"),
    )


def approx_daily_customers(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per purchase day: exact purchases and an HyperLogLog estimate of distinct customers."""
    return purchases.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
    )


def approx_rating_quantiles(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per customer: median and 90th-percentile rating from a mergeable quantile summary.

    The summary is merged map-side, so a customer with a third of all rows
    is never sorted in one task; for fewer than ``accuracy`` rows the value
    is exact.
    """
    q = F.percentile_approx("shoe_rating", [0.5, 0.9], accuracy)
    return purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), q.alias("_q")
    ).select("customer_id", "purchases", F.col("_q")[0].alias("median_rating"), F.col("_q")[1].alias("p90_rating"))


def rating_distribution(purchases: DataFrame) -> DataFrame:
    """Purchases and customers per rating value, with the cumulative share of rows."""
    per_value = purchases.groupBy("shoe_rating").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("customer_id").alias("customers")
    )
    # the row count is one number; it divides the prefix sums as a constant
    total = purchases.count()
    with_cum = prefix_sum(per_value, F.col("shoe_rating"), "purchases", "_cum")
    return with_cum.select(
        "shoe_rating", "purchases", "customers", (F.col("_cum") / F.lit(total)).alias("cumulative_share")
    )


def monthly_purchase_stats(purchases: DataFrame) -> DataFrame:
    """Purchases, active and new customers, revenue, mean price and mean rating per calendar month."""
    month = F.trunc("purchase_date", "month")
    firsts = purchases.groupBy("customer_id").agg(F.min("purchase_date").alias("_first"))
    new = firsts.groupBy(F.trunc("_first", "month").alias("month")).agg(F.count(F.lit(1)).alias("new_customers"))
    per_month = purchases.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("customer_id").alias("customers"),
        exact_total("shoe_price").alias("_revenue"),
        exact_total("shoe_rating").alias("_ratings"),
    )
    return per_month.join(new, "month", "left").select(
        "month",
        "purchases",
        "customers",
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        F.col("_revenue").alias("revenue"),
        ratio(F.col("_revenue"), F.col("purchases")).alias("average_price"),
        ratio(F.col("_ratings"), F.col("purchases")).alias("average_rating"),
    )


def top_spenders(purchases: DataFrame, k: int = 100) -> DataFrame:
    """Customers whose spend rank is at most ``k`` (ties at the cut included).

    Spend is the exact sum of prices rounded to whole cents. The cut is
    found with a bounded top-k (each task keeps ``k`` rows), then every
    customer at or above it is kept and ranked.
    """
    spend = purchases.groupBy("customer_id").agg(
        F.round(exact_total("shoe_price"), 2).alias("_spend"), F.count(F.lit(1)).alias("purchases")
    )
    # the cut is one number (the k-th largest spend); it filters the customers as a constant
    cut = spend.orderBy(F.desc("_spend")).limit(k).agg(F.min("_spend")).first()[0]
    top = spend.where(F.col("_spend") >= F.lit(cut)) if cut is not None else spend.limit(0)
    # only the top k customers and those tied with the k-th remain, so ranking them in one window is small
    return top.select(
        "customer_id",
        F.col("_spend").alias("total_spend"),
        "purchases",
        F.rank().over(Window.orderBy(F.desc("_spend"))).alias("spend_rank"),
    )


def name_frequencies(purchases: DataFrame) -> DataFrame:
    """Rows per exact (customer, spelling) pair."""
    return purchases.groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("name_rows"))


def name_ranking(purchases: DataFrame) -> DataFrame:
    """Each customer's spellings ranked by rows, ties sharing a rank."""
    w = Window.partitionBy("customer_id").orderBy(F.desc("name_rows"))
    return name_frequencies(purchases).select(
        "customer_id",
        "customer_name",
        "name_rows",
        F.rank().over(w).cast("bigint").alias("name_rank"),
    ).withColumn("is_usual", F.col("name_rank") == 1)


def purchases_by_rating(purchases: DataFrame) -> DataFrame:
    """Every row with its ascending rating rank among the customer's rows and the customer's row count.

    Ranks come from a per-(customer, rating) histogram, so a customer with
    a huge number of rows is never sorted in one task; rows are then joined
    back on (customer, rating), which spreads such a customer over many
    partitions.
    """
    hist = purchases.groupBy("customer_id", "shoe_rating").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("customer_id").orderBy("shoe_rating")
    ranks = hist.select(
        "customer_id",
        "shoe_rating",
        (F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1).alias(
            "rating_rank"
        ),
        F.sum("_n").over(Window.partitionBy("customer_id")).alias("rows_of_customer"),
    )
    return purchases.join(ranks, ["customer_id", "shoe_rating"]).select(
        *PURCHASE_COLUMNS, "rating_rank", "rows_of_customer"
    )


def purchase_repeats(purchases: DataFrame) -> DataFrame:
    """Purchases recorded two or more times in full, with their number of occurrences."""
    return (
        purchases.groupBy(*PURCHASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def distinct_designs(purchases: DataFrame) -> DataFrame:
    """Every distinct design string with its purchases, customers and star/circle flags."""
    per = purchases.groupBy("shoe_description").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("customer_id").alias("customers")
    )
    return per.select(
        "shoe_description",
        "purchases",
        "customers",
        is_star().alias("is_star"),
        is_circle().alias("is_circle"),
        F.char_length("shoe_description").alias("length"),
    )


def circle_design_popularity(purchases: DataFrame) -> DataFrame:
    """Circle designs of the no-star niche, ranked by how many niche customers bought each."""
    flags = purchases.groupBy("customer_id").agg(
        F.count(F.when(is_star(), 1)).alias("star_rows"), F.count(F.when(is_circle(), 1)).alias("circle_rows")
    )
    niche = flags.where((F.col("star_rows") == 0) & (F.col("circle_rows") > 0)).select("customer_id")
    per_pair = (
        purchases.where(is_circle())
        .groupBy("customer_id", "shoe_description")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(niche, "customer_id", "left_semi")
    )
    per_design = per_pair.groupBy("shoe_description").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("_n").alias("purchases")
    )
    return rank_desc(per_design, "customers", "popularity_rank").select(
        "shoe_description", "customers", "purchases", "popularity_rank"
    )
