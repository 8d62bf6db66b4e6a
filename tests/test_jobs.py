"""Schema binding, the Parquet-to-Parquet job, and the laws the summary must keep."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from solestat.operators import partials, summary
from solestat.plans.jobs import run_summary_job
from solestat.sources.schema import PURCHASE_SCHEMA, SchemaMismatch, conform
from solestat.sources.tables import read_purchases, table_path
from tests.oracle import canon_rows


def _rows(df):
    return canon_rows(df.collect())


def test_binding_by_name_accepts_reorder_widening_and_extras(spark, tables):
    raw = spark.read.parquet(table_path(os.path.join(tables, "sf0.001"), "purchases"))
    reordered = raw.select(
        F.col("shoe_rating").cast("float").alias("shoe_rating"),
        F.lit("x").alias("extra"),
        *[c for c in raw.columns if c != "shoe_rating"],
    )
    bound = conform(reordered, PURCHASE_SCHEMA)
    assert bound.schema == PURCHASE_SCHEMA
    assert bound.count() == raw.count()


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("shoe_price"),
        lambda df: df.withColumn("customer_id", F.col("customer_id").cast("double")),
        lambda df: df.withColumn("shoe_rating", F.col("shoe_rating").cast("string")),
    ],
)
def test_binding_rejects_missing_and_narrowing_columns(spark, tables, change):
    raw = spark.read.parquet(table_path(os.path.join(tables, "sf0.001"), "purchases"))
    with pytest.raises(SchemaMismatch):
        conform(change(raw), PURCHASE_SCHEMA)


def test_job_round_trip_and_refuses_existing_output(spark, tables):
    folder = os.path.join(tables, "odd")
    target = os.path.join(tempfile.mkdtemp(prefix="solestat-job-"), "summary")
    run_summary_job(spark, ["v1", table_path(folder, "purchases"), target])
    written = spark.read.parquet(target)
    assert _rows(written) == _rows(summary.customer_summary(read_purchases(spark, folder), "v1"))
    with pytest.raises(Exception):
        run_summary_job(spark, ["v2", table_path(folder, "purchases"), target])
    for args in (["v3", "nowhere", target + "-other"], ["v2", "nowhere"], ["v2", "nowhere", target + "-other", "drop"]):
        with pytest.raises(ValueError):  # before anything is read
            run_summary_job(spark, args)


def test_summary_ignores_row_order_and_partitioning(spark, tables):
    purchases = read_purchases(spark, os.path.join(tables, "odd"))
    base = _rows(summary.customer_summary(purchases))
    for n in (1, 5, 13):
        shuffled = purchases.repartition(n, F.rand(n)).sortWithinPartitions(F.rand(n + 1))
        assert _rows(summary.customer_summary(shuffled)) == base


def test_any_split_into_batches_gives_the_summary(spark, tables):
    purchases = read_purchases(spark, os.path.join(tables, "odd"))
    base = _rows(summary.customer_summary(purchases))
    for batches, seed in ((2, 1), (5, 2), (17, 3)):
        split = purchases.withColumn("_batch", F.floor(F.rand(seed) * batches))
        parts = partials.partial(split, ("_batch",)).drop("_batch")
        designs = summary.design_rows(split, ("_batch", "customer_id"))
        assert _rows(partials.finish(partials.merge(parts), designs)) == base
        # merging in two rounds (some batches first, then the rest) gives the same answer
        first = partials.merge(partials.partial(split.where("_batch % 2 = 0")))
        rest = partials.partial(split.where("_batch % 2 = 1"))
        assert _rows(partials.finish(partials.merge(first.unionByName(rest)), designs)) == base
