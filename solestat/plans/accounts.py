"""Jobs that check purchases against the customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solestat.operators import account_matching, accounts
from solestat.sources.tables import read_accounts, read_purchases


def accounts_without_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.without_purchases(read_accounts(spark, folder), read_purchases(spark, folder))


def duplicate_account_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of accounts that may belong to one customer."""
    return account_matching.duplicate_candidates(read_accounts(spark, folder))


def usual_name_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.usual_name_accuracy(read_purchases(spark, folder), read_accounts(spark, folder))


def niche_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.niche_label_agreement(read_purchases(spark, folder), read_accounts(spark, folder))
