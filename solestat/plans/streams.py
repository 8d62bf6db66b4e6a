"""The feed streaming jobs run over a folder's feed until everything that has arrived is processed.

Each call starts the job in a fresh folder below the shared folder, runs
it with an available-now trigger (process what is there, then stop) and
returns the job's result table. A long-running deployment starts the
same jobs with a processing-time trigger instead and keeps the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solestat.session import fresh_dir
from solestat.sources.tables import read_purchases, table_path
from solestat.streaming.feed_streams import FeedBatchReport, FeedDedup, FeedIngest, HourlyFeedCounts, StreamingFeedSummary
from solestat.streaming.rating_alerts import WorstShoeAlerts


def streaming_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    job = FeedIngest(spark, table_path(folder, "purchase_feed"), fresh_dir(spark, "feed_ingest"))
    job.run_available()
    return job.purchases()


def feed_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival batch of the feed: rows, rejected and late rows, counted as they arrive."""
    job = FeedBatchReport(spark, table_path(folder, "purchase_feed"), fresh_dir(spark, "feed_batch_report"))
    job.run_available()
    return job.report()


def streaming_hourly_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    job = HourlyFeedCounts(spark, table_path(folder, "purchase_feed"), fresh_dir(spark, "hourly_feed_counts"))
    job.run_available()
    return job.counts()


def streaming_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    job = FeedDedup(spark, table_path(folder, "purchase_feed"), fresh_dir(spark, "feed_dedup_stream"))
    job.run_available()
    return job.first_arrivals()


def streaming_feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    job = StreamingFeedSummary(spark, table_path(folder, "purchase_feed"), fresh_dir(spark, "feed_summary_stream"))
    job.run_available()
    return job.summary()


def streaming_worst_shoe_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving purchases that their customer rates lower than every earlier one."""
    source, history = table_path(folder, "purchase_feed"), read_purchases(spark, folder)
    job = WorstShoeAlerts(spark, source, fresh_dir(spark, "worst_shoe_alerts"), history)
    job.run_available()
    return job.alerts()
