"""Purchases compared with others of the same combination of shapes.

There are at most as many combinations as subsets of the catalog's shapes, a fixed vocabulary. So what is
known of each combination is a small table, and the purchases are joined to it where they are, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solestat.functions.columns import words
from solestat.operators.designs import vocabulary
from solestat.sources.schema import PURCHASE_COLUMNS


def shapes_of(catalog: DataFrame) -> Column:
    """The catalog shapes, as the catalog writes them, that equal a word of the design in any case; sorted, possibly none."""
    known = F.array(*map(F.lit, vocabulary(catalog).shapes)).cast("array<string>")
    return F.filter(known, lambda shape: F.array_contains(words(), F.lower(shape)))


def unusual_prices(purchases: DataFrame, catalog: DataFrame, factor: float = 2.0) -> DataFrame:
    """Purchases that cost over ``factor`` times the median price of their shapes, or less than that part of it.

    The median is exact, from one count per price. Free replacements and prices that are no numbers are left out.
    """
    paid = purchases.where((F.col("shoe_price") != 0) & ~F.isnan("shoe_price")).withColumn("shapes", shapes_of(catalog))
    usual = paid.groupBy("shapes").agg(F.median("shoe_price").alias("usual_price"))
    far = (F.col("shoe_price") > factor * F.col("usual_price")) | (factor * F.col("shoe_price") < F.col("usual_price"))
    return paid.join(F.broadcast(usual), "shapes").where(far).select(*PURCHASE_COLUMNS, "usual_price")


def open_ratings(purchases: DataFrame, catalog: DataFrame, least_customers: int = 5) -> DataFrame:
    """(quarter, shapes, shoe_rating) of the purchases whose quarter and shapes ``least_customers`` customers share.

    Many purchases of one customer count as one customer, so that nobody stands out by a rare design. For each quarter and combination
    of shapes, either all purchases are released or none.
    """
    rated = purchases.select(
        "customer_id", F.trunc("purchase_date", "quarter").alias("quarter"), shapes_of(catalog).alias("shapes"), "shoe_rating"
    )
    common = rated.select("quarter", "shapes", "customer_id").distinct().groupBy("quarter", "shapes").agg(F.count("customer_id").alias("customers"))
    common = common.where(F.col("customers") >= least_customers).drop("customers")
    return rated.join(F.broadcast(common), ["quarter", "shapes"]).select("quarter", "shapes", "shoe_rating")
