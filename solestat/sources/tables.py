"""Readers for the shop's tables.

Each reader takes the folder that holds the tables and binds the stored
layout to the expected schema by name, so extra or reordered columns and
safe widenings are accepted and anything else fails before a job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solestat.sources.schema import (
    ACCOUNT_SCHEMA,
    CATALOG_SCHEMA,
    EXPORT_SCHEMA,
    FEED_SCHEMA,
    PURCHASE_SCHEMA,
    conform,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """The curated purchase history in the six-column purchases layout."""
    return conform(spark.read.parquet(table_path(folder, "purchases")), PURCHASE_SCHEMA)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving purchases with their arrival batch and time, raw."""
    return conform(spark.read.parquet(table_path(folder, "purchase_feed")), FEED_SCHEMA)


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The customer master, one row per account."""
    return conform(spark.read.parquet(table_path(folder, "customer_accounts")), ACCOUNT_SCHEMA)


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Till exports in the till system's own layout."""
    return conform(spark.read.parquet(table_path(folder, "store_exports")), EXPORT_SCHEMA)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The design vocabulary: shapes and colors with their rates."""
    return conform(spark.read.parquet(table_path(folder, "design_catalog")), CATALOG_SCHEMA)
