"""Alerts on arriving purchases that their customer rates lower than every earlier one.

The state is a customer's lowest rating so far: that of the purchase history, written when the job first starts, and
what each micro-batch adds where it is lower. Within a micro-batch, a row is compared with the customer's lowest
rating of the hours before, and with the earlier rows of its own hour. So a customer with very many
purchases is dealt to as many tasks as there are hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solestat.operators import feed as feed_ops
from solestat.session import path_exists
from solestat.streaming.feed_streams import BATCH_PARTITION, _ReducedFeedJob, _write_batch


def lowest_rating(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min("shoe_rating").alias("lowest"))


class WorstShoeAlerts(_ReducedFeedJob):
    """One alert for each distinct accepted feed row that is rated below all purchases of its customer before it.

    ``history`` has the purchases made before the feed. Rows arrive in the order of ``arrived_at``; those of one
    moment are not compared with each other.
    """

    name = "alerts"

    def __init__(self, spark: SparkSession, source: str, job_dir: str, history: DataFrame, files_per_trigger: int | None = None):
        super().__init__(spark, source, job_dir, files_per_trigger)
        self.history = history

    @property
    def alerts_path(self) -> str:
        return f"{self.job_dir}/alerts"

    def start(self, available_now: bool = True, interval: str | None = None) -> list:
        if not path_exists(self.spark, f"{self.job_dir}/history/_SUCCESS"):
            lowest = lowest_rating(self.history.where(~F.isnan("shoe_rating")), "customer_id")
            lowest.write.mode("overwrite").parquet(f"{self.job_dir}/history")
        return super().start(available_now, interval)

    def _lowest_before(self, batch_id: int) -> DataFrame:
        found = self.spark.read.parquet(f"{self.job_dir}/history")
        if path_exists(self.spark, f"{self.job_dir}/lowest"):
            later = self.spark.read.parquet(f"{self.job_dir}/lowest").where(F.col(BATCH_PARTITION) < batch_id)
            found = found.unionByName(later.drop(BATCH_PARTITION))
        return found.groupBy("customer_id").agg(F.min("lowest").alias("known"))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        rows = feed_ops.accepted(batch).select(*feed_ops.FEED_COLUMNS).distinct()
        rows = rows.withColumns({"hour": F.date_trunc("hour", "arrived_at"), "moment": F.unix_micros("arrived_at")})
        earlier_hours = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        hours = lowest_rating(rows, "customer_id", "hour").withColumn("before", F.min("lowest").over(earlier_hours))
        hours = hours.join(self._lowest_before(batch_id), "customer_id", "left").drop("lowest")
        same_hour = Window.partitionBy("customer_id", "hour").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
        rated = rows.withColumn("within", F.min("shoe_rating").over(same_hour)).join(hours, ["customer_id", "hour"])
        rated = rated.withColumn("previous_worst", F.least("within", "before", "known"))
        alerts = rated.where("shoe_rating < previous_worst").select(*feed_ops.FEED_COLUMNS, "previous_worst")
        _write_batch(alerts, self.alerts_path, batch_id)

        lowest = lowest_rating(rows, "customer_id").join(self._lowest_before(batch_id), "customer_id", "left")
        lowest = lowest.where("known is null or lowest < known").drop("known")
        _write_batch(lowest, f"{self.job_dir}/lowest", batch_id)

    def alerts(self) -> DataFrame:
        return self.spark.read.parquet(self.alerts_path).drop(BATCH_PARTITION)
