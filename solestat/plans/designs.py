"""Design vocabulary jobs over the purchases and design catalog in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solestat.operators import designs, shape_groups
from solestat.session import fresh_dir
from solestat.sources.tables import read_catalog, read_purchases


def design_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return designs.token_counts(read_purchases(spark, folder), read_catalog(spark, folder))


def shape_effects(spark: SparkSession, folder: str) -> DataFrame:
    return designs.shape_effects(read_purchases(spark, folder), read_catalog(spark, folder))


def shape_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return designs.shape_pairs(read_purchases(spark, folder), read_catalog(spark, folder))


def design_grammar_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed designs with their reason, written as a side table and read back."""
    path = fresh_dir(spark, "design_grammar_violations")
    designs.grammar_violations(read_purchases(spark, folder), read_catalog(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def unusual_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases priced far from what the same combination of shapes usually costs."""
    return shape_groups.unusual_prices(read_purchases(spark, folder), read_catalog(spark, folder))


def open_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings that can be published without singling out a customer, written as a table and read back."""
    path = fresh_dir(spark, "open_ratings")
    shape_groups.open_ratings(read_purchases(spark, folder), read_catalog(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)
