"""The receipts table: nightly till exports merged by receipt_no, insert-only and restart-safe.

Loads are the UTC nights of ``exported_at``, taken in order. A receipt not
yet in the table is inserted with the content of its earliest export; any
later export of a present receipt changes nothing. Each step merges a
range of nights: its new receipts (those absent from every committed
step) are written to a fresh folder, and a commit record naming that
folder and the last night applied is written last. The table is the union
of the committed folders. A step that was cut short has no commit record
and is redone on restart; a step that was committed is never redone, so
re-running a load changes nothing.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solestat.operators.exports import first_exports
from solestat.operators.feed import utc_day
from solestat.session import path_exists
from solestat.sources.schema import EXPORT_SCHEMA, check_columns

RECEIPT_COLUMNS = (
    "receipt_no",
    "store_code",
    "first_exported_at",
    "customer_id",
    "customer_name",
    "purchase_date",
    "shoe_description",
    "shoe_price",
    "shoe_rating",
)


class ReceiptsTable:
    """Receipts merged from till exports, stored under ``table_dir``."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")

    def commits(self) -> list[dict]:
        """Commit records, oldest first (one small row per applied step)."""
        path = f"{self.table_dir}/commits"
        if not path_exists(self.spark, path):
            return []
        return [r.asDict() for r in self.spark.read.option("recursiveFileLookup", "true").parquet(path).orderBy("step").collect()]

    def table(self) -> DataFrame:
        """The receipts table as of the last committed step."""
        paths = [c["path"] for c in self.commits()]
        if not paths:
            empty = "receipt_no string, store_code string, first_exported_at timestamp, customer_id bigint, "
            empty += "customer_name string, purchase_date date, shoe_description string, shoe_price double, "
            empty += "shoe_rating double"
            return self.spark.createDataFrame([], empty)
        return self.spark.read.parquet(*paths)

    def merge_load(self, exports: DataFrame, step: int, last_night) -> bool:
        """Merge one load (rows of one or more nights) as step ``step``; False if already committed."""
        done = self.commits()
        if done and step <= done[-1]["step"]:
            return False
        check_columns(exports.schema, EXPORT_SCHEMA)
        firsts = first_exports(exports)
        fresh = firsts.join(self.table().select("receipt_no"), "receipt_no", "left_anti")
        path = f"{self.table_dir}/receipts/step-{step:09d}-{uuid.uuid4().hex[:8]}"
        fresh.select(
            *[
                F.col(c).cast("double").alias(c) if c in ("shoe_price", "shoe_rating") else F.col(c)
                for c in RECEIPT_COLUMNS
            ]
        ).write.parquet(path)
        record = self.spark.createDataFrame([(step, last_night, path)], "step bigint, last_night date, path string")
        record.coalesce(1).write.parquet(f"{self.table_dir}/commits/step-{step:09d}-{uuid.uuid4().hex[:8]}")
        return True

    def merge_nightly(self, exports: DataFrame, nights_per_step: int = 1) -> DataFrame:
        """Apply every night after the last committed one, in order, ``nights_per_step`` nights per step."""
        night = utc_day("exported_at")
        done = self.commits()
        pending = exports.withColumn("_night", night)
        if done:
            pending = pending.where(F.col("_night") > F.lit(done[-1]["last_night"]))
        bounds = pending.agg(F.min("_night").alias("lo"), F.max("_night").alias("hi")).collect()[0]
        step = done[-1]["step"] if done else 0
        if bounds["lo"] is not None:
            lo = bounds["lo"]
            while lo <= bounds["hi"]:
                hi = lo + datetime.timedelta(days=nights_per_step - 1)
                step += 1
                load = pending.where(F.col("_night").between(lo, hi)).drop("_night")
                self.merge_load(load, step, min(hi, bounds["hi"]))
                lo = hi + datetime.timedelta(days=1)
        return self.table()
