"""Name spelling jobs over the purchases and accounts in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solestat.operators import names
from solestat.sources.tables import read_accounts, read_purchases


def normalized_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    return names.normalized_names(read_purchases(spark, folder))


def spelling_distance(spark: SparkSession, folder: str) -> DataFrame:
    return names.spelling_distance(read_purchases(spark, folder), read_accounts(spark, folder))


def shared_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    return names.shared_spelling_groups(read_purchases(spark, folder))
