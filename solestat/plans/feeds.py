"""Jobs over the arriving purchase feed in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solestat.operators import feed, feed_drift, partials
from solestat.operators.feed_repair import repaired
from solestat.operators.summary import design_rows
from solestat.plans.incremental import IncrementalSummary
from solestat.session import fresh_dir
from solestat.sources.schema import PURCHASE_COLUMNS
from solestat.sources.tables import read_accounts, read_feed, read_purchases


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed rows with their reason, written as a quarantine table and read back."""
    path = fresh_dir(spark, "feed_quarantine")
    feed.quarantine(read_feed(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def feed_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's arriving prices and ratings are from the purchase history."""
    return feed_drift.drift_report(read_feed(spark, folder), read_purchases(spark, folder))


def feed_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Mended feed rows, written as a table and read back; all rows that still have a fault go to a quarantine table beside it."""
    path = fresh_dir(spark, "feed_repair")
    rows = repaired(read_feed(spark, folder), read_accounts(spark, folder))
    feed.quarantine(rows).write.parquet(f"{path}/quarantine")
    feed.accepted(rows).where(F.size("repaired") > 0).write.parquet(f"{path}/purchases")
    return spark.read.parquet(f"{path}/purchases")


def feed_accepted(spark: SparkSession, folder: str) -> DataFrame:
    return feed.accepted(read_feed(spark, folder))


def late_feed_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after purchase the accepted feed rows arrive, per arrival batch, as a cumulative histogram."""
    return feed.age_profile(read_feed(spark, folder))


def customer_feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, how many accepted feed rows arrive after the purchase day and the largest delay."""
    return feed.customer_lateness(read_feed(spark, folder))


def feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated feed, written as a table and read back."""
    path = fresh_dir(spark, "feed_dedup")
    feed.dedup(read_feed(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def unknown_customer_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feed.unknown_customers(read_feed(spark, folder), read_accounts(spark, folder))


def _accepted_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return feed.accepted(read_feed(spark, folder))


def partial_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Partial rows per arrival batch, customer and spelling of the accepted feed."""
    rows, by = _accepted_purchases(spark, folder), ("batch_id",)
    return partials.public(partials.partial(rows, by), design_rows(rows, (*by, *partials.PARTIAL_KEYS)), by)


def merged_partials(spark: SparkSession, folder: str) -> DataFrame:
    """The per-batch partial rows merged into one per customer and spelling."""
    rows = _accepted_purchases(spark, folder)
    per_batch = partials.partial(rows, ("batch_id",))
    return partials.public(partials.merge(per_batch), design_rows(rows, partials.PARTIAL_KEYS))


def feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The customer summary of the accepted feed, finished from merged per-batch partial rows."""
    rows = _accepted_purchases(spark, folder)
    per_batch = partials.partial(rows, ("batch_id",))
    return partials.finish(partials.merge(per_batch), design_rows(rows, ("customer_id",)))


def incremental_summary(spark: SparkSession, folder: str) -> DataFrame:
    """History summarized once, then every feed batch applied in order, a day of batches per step."""
    job = IncrementalSummary(spark, fresh_dir(spark, "incremental_summary"))
    job.start(read_purchases(spark, folder))
    job.apply_feed(read_feed(spark, folder).select("batch_id", "arrived_at", *PURCHASE_COLUMNS), 24 * 30)
    return job.summary()
