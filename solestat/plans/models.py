"""Model jobs over the purchases, catalog and accounts in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solestat.operators import demand, models, next_purchase, recommendations
from solestat.sources.tables import read_accounts, read_catalog, read_purchases


def rating_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.rating_model(read_purchases(spark, folder), read_catalog(spark, folder))


def circle_lover_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.circle_lover_scores(read_purchases(spark, folder), read_accounts(spark, folder))


def customer_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.taste_clusters(read_purchases(spark, folder))


def design_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five colored shapes for each customer that they haven't bought yet."""
    return recommendations.recommended_designs(read_purchases(spark, folder), read_catalog(spark, folder))


def next_quarter_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's chance to buy again in the next quarter."""
    return next_purchase.next_quarter_chances(read_purchases(spark, folder))


def colored_shape_demand(spark: SparkSession, folder: str) -> DataFrame:
    """How many purchases of the next quarter will hold each colored shape."""
    return demand.colored_shape_demand(read_purchases(spark, folder), read_catalog(spark, folder))
