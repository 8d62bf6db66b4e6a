"""Profiles of the purchases table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solestat.operators import profile
from solestat.sources.tables import read_purchases


def purchase_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return profile.purchase_bounds(read_purchases(spark, folder))


def approx_purchase_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_purchase_profile(read_purchases(spark, folder))


def approx_daily_customers(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_daily_customers(read_purchases(spark, folder))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_rating_quantiles(read_purchases(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.rating_distribution(read_purchases(spark, folder))


def monthly_purchase_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.monthly_purchase_stats(read_purchases(spark, folder))


def top_spenders(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_spenders(read_purchases(spark, folder), 100)


def name_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.name_frequencies(read_purchases(spark, folder))


def name_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return profile.name_ranking(read_purchases(spark, folder))


def purchases_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    return profile.purchases_by_rating(read_purchases(spark, folder))


def purchase_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.purchase_repeats(read_purchases(spark, folder))


def distinct_designs(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_designs(read_purchases(spark, folder))
