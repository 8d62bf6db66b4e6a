"""Monthly reports for finance and marketing over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solestat.operators import trends
from solestat.sources.tables import read_feed, read_purchases


def monthly_sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's reported sales change as late purchases arrive."""
    return trends.sales_restatement(read_purchases(spark, folder), read_feed(spark, folder))


def niche_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in the no-star circle niche, joining it and leaving it, month by month."""
    return trends.niche_growth(read_purchases(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-purchase month come back, and what they spend."""
    return trends.cohort_retention(read_purchases(spark, folder))
