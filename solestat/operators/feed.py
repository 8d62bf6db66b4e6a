"""Checks and clean-up of the arriving purchase feed.

Feed rows carry the six purchase columns plus ``batch_id`` and
``arrived_at``. A row can be summarized when none of the six purchase
columns is NULL and neither price nor rating is NaN; everything else
(negative prices, ratings on another scale, empty descriptions, late
dates) passes, because it is still a purchase the customer made.

All operators here are row-local filters or one grouped aggregation on
the purchase columns, so they run as narrow scans or one shuffle with
map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solestat.sources.schema import PURCHASE_COLUMNS, invalid_purchase

FEED_COLUMNS = ("batch_id", "arrived_at") + PURCHASE_COLUMNS

# Rejection reasons, in the order the checks are made; the first failing one is reported.
REJECT_CHECKS = (
    ("null_customer_id", "customer_id", "null"),
    ("null_customer_name", "customer_name", "null"),
    ("null_purchase_date", "purchase_date", "null"),
    ("null_shoe_description", "shoe_description", "null"),
    ("null_shoe_price", "shoe_price", "null"),
    ("nan_shoe_price", "shoe_price", "nan"),
    ("null_shoe_rating", "shoe_rating", "null"),
    ("nan_shoe_rating", "shoe_rating", "nan"),
)


def reject_reason() -> Column:
    """The first failing check of a feed row, NULL when the row can be summarized."""
    reason = None
    for label, column, kind in REJECT_CHECKS:
        failed = F.col(column).isNull() if kind == "null" else F.isnan(F.col(column))
        reason = F.when(failed, F.lit(label)) if reason is None else reason.when(failed, F.lit(label))
    return reason


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def is_late(date: str = "purchase_date", arrived: str = "arrived_at") -> Column:
    """The purchase day lies before the UTC day the row arrived."""
    return F.col(date) < utc_day(arrived)


def accepted(feed: DataFrame) -> DataFrame:
    """Feed rows that can be summarized, unchanged, repeats kept."""
    return feed.where(~invalid_purchase())


def quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be summarized, unchanged, with the first failing check as ``reason``."""
    return feed.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def batch_report(feed: DataFrame) -> DataFrame:
    """Per arrival batch: rows, rejected rows, late accepted rows and the arrival span."""
    bad = invalid_purchase()
    return feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(bad, 1)).alias("rejected"),
        F.count(F.when(~bad & is_late(), 1)).alias("late_rows"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def age_days(date: str = "purchase_date", arrived: str = "arrived_at") -> Column:
    """Whole days from the purchase day to the UTC day the row arrived (0 = same day, negative = dated ahead)."""
    return F.date_diff(utc_day(arrived), F.col(date))


def age_profile(feed: DataFrame) -> DataFrame:
    """Per arrival batch and age in days of its accepted rows: rows, and the share of the batch at most that old.

    The lateness histogram used to size watermarks and restatement windows:
    the smallest age whose ``share_at_most`` reaches a target (say 0.99)
    is the delay that covers that share of the batch. One aggregation per
    (batch, age) combines map-side; the cumulative share is a window over
    the aggregated rows of one batch (one row per distinct age), never over
    feed rows.
    """
    counts = accepted(feed).groupBy("batch_id", age_days().alias("age_days")).agg(F.count(F.lit(1)).alias("rows"))
    batch = Window.partitionBy("batch_id")
    upto = batch.orderBy("age_days").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        "batch_id",
        "age_days",
        "rows",
        F.sum("rows").over(batch).alias("batch_rows"),
        (F.sum("rows").over(upto) / F.sum("rows").over(batch)).alias("share_at_most"),
    )


def customer_lateness(feed: DataFrame) -> DataFrame:
    """Per customer: accepted feed rows, how many arrived after their purchase day, and the largest delay.

    Finds the clients (or the shops posting for them) that send purchases
    late, so a restatement window can be sized per source instead of for
    the whole feed. One aggregation on ``customer_id`` combines map-side,
    so a customer holding a large share of the feed reaches the shuffle
    once per task; ``late_share`` is late rows over rows and
    ``max_age_days`` the oldest purchase day relative to its UTC arrival
    day (0 when every row arrived on its purchase day).
    """
    age = age_days()
    return (
        accepted(feed)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(age > 0, 1)).alias("late_rows"),
            F.max(age).alias("max_age_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def dedup(feed: DataFrame) -> DataFrame:
    """One row per distinct purchase (six columns, NULL equal to NULL, NaN to NaN), first arrival kept.

    Grouping on the purchase columns combines map-side, so a purchase
    delivered many times reaches the shuffle once per task.
    """
    first = F.min(F.struct("arrived_at", "batch_id"))
    return feed.groupBy(*PURCHASE_COLUMNS).agg(first.alias("_first"), F.count(F.lit(1)).alias("deliveries")).select(
        *PURCHASE_COLUMNS,
        F.col("_first.arrived_at").alias("first_arrived_at"),
        F.col("_first.batch_id").alias("first_batch_id"),
        "deliveries",
    )


def unknown_customers(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Feed rows whose non-NULL customer_id has no account; all columns unchanged, repeats kept.

    An anti join: the account ids are shuffled once (or broadcast by the
    optimizer when small); NULL ids never match and are dropped first.
    """
    ids = accounts.select("customer_id")
    return feed.where(F.col("customer_id").isNotNull()).join(ids, "customer_id", "left_anti").select(*FEED_COLUMNS)
