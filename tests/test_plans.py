"""Physical plan shapes that the library promises: shuffles and Python nodes where they are expected only."""

from __future__ import annotations

import os

from solestat.operators import generate, partials, summary
from solestat.plans.feeds import feed_summary
from solestat.sources.tables import read_accounts, read_purchases


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def _exchanges(plan: str) -> int:
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def _scans(plan: str) -> int:
    return plan.count("FileScan parquet")


def test_summary_reads_the_purchases_twice_and_collects_designs_of_customers_without_a_star(spark, tables):
    purchases = read_purchases(spark, os.path.join(tables, "sf0.001"))
    for rules in ("v1", "v2"):
        plan = _plan(summary.customer_summary(purchases, rules))
        lines = plan.splitlines()
        collected = [i for i, line in enumerate(lines) if "collect_list(_design" in line]
        joined = [i for i, line in enumerate(lines) if "LeftOuter" in line and "NOT" in line and "has_star" in line]
        # a plan is printed from its result down to its scans: the join leaves the others' designs out below every collection
        assert collected and len(joined) == 1 and max(collected) < joined[0], plan
        assert _scans(plan) == 2, plan
        assert "collect_set(shoe_description" not in plan and "collect_set(CASE" not in plan, plan
        assert _exchanges(plan) <= 4, plan
        assert "Python" not in plan and "Arrow" not in plan, plan


def test_partial_rows_are_one_shuffle_of_fixed_size_rows(spark, tables):
    purchases = read_purchases(spark, os.path.join(tables, "sf0.001"))
    plan = _plan(partials.partial(purchases, ()))
    assert _exchanges(plan) == 1 and "collect" not in plan, plan


def test_feed_summary_is_at_most_six_shuffles(spark, tables):
    plan = _plan(feed_summary(spark, os.path.join(tables, "sf0.001")))
    assert _exchanges(plan) <= 6 and _scans(plan) == 2, plan


def test_generator_shuffles_only_the_accounts(spark, tables):
    accounts = read_accounts(spark, os.path.join(tables, "sf0.001"))
    plan = _plan(generate.purchases(accounts, 30, 0.25, 4, 1))
    assert _exchanges(plan) == 1, plan
    assert "Python" not in plan, plan
