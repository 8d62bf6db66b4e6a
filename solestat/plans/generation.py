"""Generation jobs driven by the customer accounts in a folder (average 30 purchases, a quarter circle lovers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solestat.operators import generate
from solestat.session import fresh_dir
from solestat.sources.tables import read_accounts, read_catalog

AVERAGE = 30
LOVER_SHARE = 0.25
SEED = 20230101


def _partitions(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def write_generated(df: DataFrame, path: str) -> None:
    """Write a generated table; each of its partitions becomes one Parquet file."""
    df.write.parquet(path)


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    accounts = read_accounts(spark, folder)
    return generate.customers(accounts, AVERAGE, LOVER_SHARE, _partitions(spark), SEED)


def generate_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases generated for every account id, written as Parquet and read back."""
    accounts = read_accounts(spark, folder)
    path = fresh_dir(spark, "generate_purchases")
    write_generated(generate.purchases(accounts, AVERAGE, LOVER_SHARE, _partitions(spark), SEED), path)
    return spark.read.parquet(path)


def generate_purchases_for_customers(spark: SparkSession, folder: str) -> DataFrame:
    accounts = read_accounts(spark, folder)
    catalog = read_catalog(spark, folder)
    return generate.purchases_for_accounts(accounts, catalog, AVERAGE, LOVER_SHARE, _partitions(spark), SEED)


def generate_purchases_from_count(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases of as many new customers as there are accounts; nothing else of the accounts is used."""
    n = read_accounts(spark, folder).count()
    return generate.purchases_of_new_customers(spark, n, AVERAGE, LOVER_SHARE, _partitions(spark), SEED)
