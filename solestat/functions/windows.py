"""Ordered statistics over a whole table without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one
task. These helpers get the same prefix sums and ranks by range-partitioning
the data, summing each partition, and adding the (tiny) table of partition
offsets back with a broadcast join: one row per partition is a size that
does not grow with the data. The partitioned rows are written once, since
Spark samples the bounds of the ranges anew each time that it computes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solestat.session import stored


def prefix_sum(df: DataFrame, order: Column, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows whose ``order`` is at most this row's.

    ``order`` must be unique per row (aggregate to one row per value first).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id()), "ranges")
    local = ranged.withColumn(
        "_local",
        F.sum(value).over(
            Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_part", "_local", "_offset")
    )


def rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = 1 + the number of rows with a strictly larger ``value`` (ties share a rank)."""
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = prefix_sum(hist, F.desc(value), "_n", "_upto")
    ranks = ranked.select(value, (F.col("_upto") - F.col("_n") + 1).cast("bigint").alias(out))
    return df.join(ranks, value)
