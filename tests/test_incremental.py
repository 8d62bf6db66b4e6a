"""The incremental summary across many small steps, compactions and a restart."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import functions as F

from solestat.operators.feed import accepted
from solestat.operators.feed_sql import INCREMENTAL_SUMMARY
from solestat.plans.incremental import IncrementalSummary
from solestat.sources.schema import PURCHASE_COLUMNS
from solestat.sources.tables import read_feed, read_purchases
from tests.oracle import diff, duck_rows


def test_small_steps_with_compaction_and_restart(spark, tables):
    folder = os.path.join(tables, "odd")
    state = tempfile.mkdtemp(prefix="solestat-incremental-")
    feed = read_feed(spark, folder).select("batch_id", "arrived_at", *PURCHASE_COLUMNS)

    job = IncrementalSummary(spark, state, compact_every=3)
    job.start(read_purchases(spark, folder))
    job.apply_feed(feed.where("batch_id <= 1000"), batches_per_step=250)

    restarted = IncrementalSummary(spark, state, compact_every=3)
    assert restarted.start(read_purchases(spark, folder))["step"] == restarted.last_commit()["step"]
    last = restarted.apply_feed(feed, batches_per_step=250)
    assert last["step"] >= 8
    assert len(last["partials"]) <= 3
    assert not restarted.apply_rows(feed.limit(0), 1, 0)

    problem = diff(restarted.summary().collect(), duck_rows(folder, INCREMENTAL_SUMMARY))
    assert not problem, problem
    again = IncrementalSummary(spark, state).apply_feed(feed, batches_per_step=250)
    assert again["step"] == last["step"]


def test_the_first_batch_may_have_any_number(spark, tables):
    feed = read_feed(spark, os.path.join(tables, "sf0.001")).where("customer_id is not null")
    first = feed.agg({"batch_id": "min"}).first()[0]
    for number in (0, -3):
        job = IncrementalSummary(spark, tempfile.mkdtemp(prefix="solestat-incremental-"))
        job.start()
        job.apply_feed(feed.where(f"batch_id = {first}").withColumn("batch_id", F.lit(number).cast("bigint")))
        customers = accepted(feed.where(f"batch_id = {first}")).select("customer_id").distinct()
        assert job.summary().count() == customers.count() > 0


def test_partial_rows_are_merged_before_the_summary_is_computed(spark, tables, monkeypatch):
    feed = read_feed(spark, os.path.join(tables, "sf0.001"))
    write, plans = IncrementalSummary._write, []

    def watched(job, rows, kind, step):
        if kind == "summary":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(job, rows, kind, step)

    monkeypatch.setattr(IncrementalSummary, "_write", watched)
    job = IncrementalSummary(spark, tempfile.mkdtemp(prefix="solestat-incremental-"))
    job.start()
    job.apply_feed(feed, batches_per_step=10_000)
    assert len(plans) == 2
    assert not re.search(r"key=\[customer_id#\d+L?, customer_name#", plans[1]), plans[1]
