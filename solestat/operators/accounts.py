"""Checks of purchases against the customer master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solestat.functions.columns import is_circle, is_star


def without_purchases(accounts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Accounts whose customer_id occurs in no purchase row."""
    return accounts.join(purchases.select("customer_id").distinct(), "customer_id", "left_anti").select(
        "customer_id", "account_name", "signup_date"
    )


def usual_name_accuracy(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per purchasing customer: rows under the exact account name against rows of the top spelling.

    Rows are counted per (customer, spelling) first, so the join with the
    accounts sees one row per spelling, not per purchase.
    """
    spellings = purchases.groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("n"))
    named = spellings.join(accounts.select("customer_id", "account_name"), "customer_id", "left")
    per = named.groupBy("customer_id").agg(
        F.max("account_name").alias("account_name"),
        F.sum("n").alias("total_purchases"),
        F.sum(F.when(F.col("customer_name") == F.col("account_name"), F.col("n")).otherwise(0)).alias(
            "account_name_rows"
        ),
        F.max("n").alias("top_name_rows"),
    )
    agrees = (F.col("account_name_rows") == F.col("top_name_rows")) & (F.col("account_name_rows") > 0)
    return per.select(
        "customer_id",
        "account_name",
        "total_purchases",
        "account_name_rows",
        "top_name_rows",
        F.when(F.col("account_name").isNotNull(), agrees).alias("usual_is_account"),
    )


def design_counts(purchases: DataFrame) -> DataFrame:
    """Star and circle rows per customer."""
    return purchases.groupBy("customer_id").agg(
        F.count(F.when(is_star(), 1)).alias("star_rows"),
        F.count(F.when(is_circle(), 1)).alias("circle_rows"),
    )


def niche_label_agreement(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Marketing's circle-lover label against the no-star circle niche found in purchases."""
    labeled = accounts.where(F.col("circle_lover").isNotNull()).select("customer_id", "circle_lover")
    by_rule = (F.col("circle_rows") > 0) & (F.col("star_rows") == 0)
    return design_counts(purchases).join(labeled, "customer_id").select(
        "customer_id",
        F.col("circle_lover").alias("label"),
        by_rule.alias("by_rule"),
        (F.col("circle_lover") == by_rule).alias("agrees"),
        "star_rows",
        "circle_rows",
    )
