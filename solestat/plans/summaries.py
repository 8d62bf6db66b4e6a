"""Summary jobs over the purchases table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solestat.operators import grouped, profile, summary
from solestat.sources.tables import read_purchases


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-column summary per customer under the documented (v2) rules."""
    return summary.customer_summary(read_purchases(spark, folder), "v2")


def customer_summary_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-column summary per customer under the older (v1) rules."""
    return summary.customer_summary(read_purchases(spark, folder), "v1")


def summary_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty summaries by customer_id."""
    return summary.summary_preview(read_purchases(spark, folder))


def customer_names(spark: SparkSession, folder: str) -> DataFrame:
    return summary.customer_names(read_purchases(spark, folder))


def purchase_stats(spark: SparkSession, folder: str) -> DataFrame:
    return summary.purchase_stats(read_purchases(spark, folder))


def best_worst_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return summary.best_worst_purchases(read_purchases(spark, folder))


def best_star_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return summary.best_star_purchase(read_purchases(spark, folder))


def lowest_star_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return summary.lowest_star_purchase(read_purchases(spark, folder))


def circle_lover_designs(spark: SparkSession, folder: str) -> DataFrame:
    return summary.circle_lover_designs(read_purchases(spark, folder), "v2")


def circle_lover_designs_v1(spark: SparkSession, folder: str) -> DataFrame:
    return summary.circle_lover_designs(read_purchases(spark, folder), "v1")


def summary_shoe_rows(spark: SparkSession, folder: str) -> DataFrame:
    return summary.summary_shoe_rows(read_purchases(spark, folder))


def summary_rules_diff(spark: SparkSession, folder: str) -> DataFrame:
    return summary.summary_rules_diff(read_purchases(spark, folder))


def summary_segments(spark: SparkSession, folder: str) -> DataFrame:
    return summary.summary_segments(read_purchases(spark, folder))


def star_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return summary.star_purchases(read_purchases(spark, folder))


def circle_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return summary.circle_purchases(read_purchases(spark, folder))


def circle_design_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return profile.circle_design_popularity(read_purchases(spark, folder))


def summary_grouped_map(spark: SparkSession, folder: str) -> DataFrame:
    """The documented summary with a Python function per customer over the customer's partial rows."""
    return grouped.grouped_summary(read_purchases(spark, folder))


def summary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The documented summary per customer and calendar month of purchase (month as its first day)."""
    purchases = read_purchases(spark, folder).withColumn("month", F.trunc("purchase_date", "month"))
    return summary.summary_by(purchases, ("customer_id", "month"))
