"""Jobs over the till exports, and the summary over every purchase source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solestat.operators import designs, exports, feed, summary
from solestat.plans.receipts import ReceiptsTable
from solestat.session import fresh_dir
from solestat.sources.schema import PURCHASE_COLUMNS
from solestat.sources.tables import read_catalog, read_exports, read_feed, read_purchases, table_path


def purchase_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Till rows bound to the purchases layout; reads the stored layout as it is."""
    return exports.conform_exports(spark.read.parquet(table_path(folder, "store_exports")))


def store_export_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return exports.first_exports(read_exports(spark, folder))


def store_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return exports.daily_sales(read_exports(spark, folder))


def store_design_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per shop, the share of its receipts and revenue whose design has each catalog shape or color."""
    receipts = exports.first_export_of(read_exports(spark, folder), ("store_code", "shoe_description", "shoe_price"))
    return designs.store_mix(receipts, read_catalog(spark, folder))


def till_export_merge(spark: SparkSession, folder: str) -> DataFrame:
    """All nights merged into a new receipts table, half a year of nights per step."""
    table = ReceiptsTable(spark, fresh_dir(spark, "till_export_merge"))
    return table.merge_nightly(read_exports(spark, folder), nights_per_step=183)


def all_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """History, each till receipt once, and the accepted feed, in the purchases layout."""
    history = read_purchases(spark, folder)
    tills = exports.receipt_rows(read_exports(spark, folder))
    arriving = feed.accepted(read_feed(spark, folder)).select(*PURCHASE_COLUMNS)
    return history.unionByName(tills).unionByName(arriving)


def summary_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    return summary.customer_summary(all_purchases(spark, folder))
