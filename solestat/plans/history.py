"""The purchase history rewritten into files by month and customer, for jobs that need a period or some customers only.

The table is partitioned by ``month``, so a period is read without the other
months. Within a month every file has a range of customers of its own, which the
Parquet statistics tell, so a search for customers skips most files as well.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solestat.functions.windows import prefix_sum
from solestat.session import fresh_dir, stored
from solestat.sources.schema import PURCHASE_COLUMNS
from solestat.sources.tables import read_purchases


CUSTOMER_MONTH = ("month", "customer_id")


def matched(rows: DataFrame, others: DataFrame, *key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``others`` on ``key``, where nulls are equal."""
    others = others.withColumnsRenamed({c: f"_{c}" for c in key})
    on = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    return rows.join(others, on, how).drop(*[f"_{c}" for c in key])


def in_blocks(purchases: DataFrame, rows_per_file: int) -> DataFrame:
    """``purchases`` with ``month`` and ``block``, the file within the month that a row belongs to.

    A customer with more than half a file of purchases in a month has files of
    its own there. The others share files: one ends with the customer in whose
    purchases its first half ends, which leaves room for all of them.
    """
    dated = purchases.withColumn("month", F.trunc("purchase_date", "month"))
    counts = stored(dated.groupBy(*CUSTOMER_MONTH).agg(F.count("*").alias("n")), "customer-months")
    # at most two customers of a month for each file's worth of purchases are large
    large = counts.where(F.col("n") * 2 > rows_per_file)
    small = prefix_sum(counts.where(F.col("n") * 2 <= rows_per_file), F.struct(*CUSTOMER_MONTH), "n", "upto")
    small = small.select(*CUSTOMER_MONTH, F.expr(f"concat('range-', (upto - n) * 2 div {rows_per_file})").alias("block"))
    shared = matched(matched(dated, large, *CUSTOMER_MONTH, how="left_anti"), small, *CUSTOMER_MONTH)

    # the purchases of a large customer are numbered in shares of about one file, not in one task
    share = F.floor(F.rand(1) * F.ceil(F.col("n") / rows_per_file))
    own = stored(matched(dated, large, *CUSTOMER_MONTH).withColumn("share", share).drop("n"), "large-customers")
    earlier = Window.partitionBy(*CUSTOMER_MONTH).orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = own.groupBy(*CUSTOMER_MONTH, "share").agg(F.count("*").alias("rows"))
    starts = starts.select(*CUSTOMER_MONTH, "share", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    turn = F.row_number().over(Window.partitionBy(*CUSTOMER_MONTH, "share").orderBy(*PURCHASE_COLUMNS))
    numbered = matched(own.withColumn("turn", turn), starts, *CUSTOMER_MONTH, "share")
    piece = F.expr(f"concat_ws('-', 'customer', customer_id, (start + turn - 1) div {rows_per_file})")
    return shared.union(numbered.select(*dated.columns, piece.alias("block")))


def fingerprint(purchases: DataFrame) -> tuple:
    """Number of rows and two sums of their hashes: equal for the same rows in any order, repeats included."""
    values = [*PURCHASE_COLUMNS, *[F.col(c).isNull() for c in PURCHASE_COLUMNS]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(purchases.agg(F.count("*"), *sums).first())


def write_history(purchases: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write ``purchases`` as a new table at ``path`` and return it, with the added columns ``month`` and ``block``.

    Every file holds purchases of one month and at most ``rows_per_file`` of
    them, sorted by customer; two files of a month have at most one customer in
    common. The written table is compared with the input, and a difference is an error.
    Purchases without a date are a month of their own.
    """
    blocks = in_blocks(purchases.select(*PURCHASE_COLUMNS), rows_per_file).repartition("month", "block")
    blocks.sortWithinPartitions("month", "block", "customer_id").write.partitionBy("month", "block").parquet(path)
    written = purchases.sparkSession.read.schema(blocks.schema).parquet(path)
    if fingerprint(written) != fingerprint(purchases):
        raise RuntimeError(f"the table at {path} doesn't hold the same purchases as its input; don't use it")
    return written


def history_files(history: DataFrame) -> DataFrame:
    """A row for each file of a table that ``write_history`` wrote: its month, purchases and range of customers."""
    file = F.substring_index("_metadata.file_path", "/", -3)
    return history.groupBy("month", file.alias("file")).agg(
        F.count("*").alias("rows"), F.min("customer_id").alias("min_customer_id"), F.max("customer_id").alias("max_customer_id")
    )


def purchase_history_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the folder's purchases by month and customer, and list the files."""
    return history_files(write_history(read_purchases(spark, folder), fresh_dir(spark, "history")))
