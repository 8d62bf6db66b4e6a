"""Profiles on inputs that the sample tables lack, and the estimates within their bounds."""

from __future__ import annotations

import datetime
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from solestat.operators import designs, partials, profile, summary
from solestat.sources.schema import PURCHASE_SCHEMA
from solestat.sources.tables import read_purchases

DAY = datetime.date(2021, 1, 1)


def _designs(spark, *descriptions):
    # made-up purchases for the test, one per description
    return spark.createDataFrame([(i, "Ann Lee", DAY, text, 20.0, 5.0) for i, text in enumerate(descriptions)], PURCHASE_SCHEMA)


def test_cumulative_share_over_very_many_ratings(spark):
    n = 400_000
    rows = spark.range(n).selectExpr(
        "id % 1000 as customer_id", "'Ann Lee' as customer_name", "date'2021-01-01' as purchase_date",
        "'red star' as shoe_description", "20.0D as shoe_price", f"pmod(id * 7919, {n}) / {n}.0D as shoe_rating",
    )
    shares = profile.rating_distribution(rows)
    rank = F.round(F.col("shoe_rating") * n) + 1
    wrong = F.count(F.when(F.abs(F.col("cumulative_share") - rank / n) > 1e-12, 1))
    assert shares.agg(F.count("*"), F.max("cumulative_share"), wrong).first() == (n, 1.0, 0)


def test_an_infinite_price_counts(spark):
    rows = [(1, "Ann Lee", DAY, "red star", price, 5.0) for price in (float("inf"), 2.0)]
    rows += [(2, "Bob Ray", DAY, "red star", price, 5.0) for price in (1.0, 2.0)]
    purchases = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    finished = partials.finish(partials.merge(partials.partial(purchases)), summary.design_rows(purchases, ("customer_id",)))
    for result in (summary.customer_summary(purchases), finished, summary.purchase_stats(purchases)):
        assert {row.customer_id: row.average_price for row in result.collect()} == {1: math.inf, 2: 1.5}


def test_any_white_space_but_single_spaces_breaks_a_design(spark):
    vocabulary = designs.Vocabulary(("star",), ("red",))
    rows = _designs(spark, "red", "red star", "red\u2028", "red\u0085", "red\n", "red\u00a0star", "red  star", "", "Red", "star red")
    found = [row[0] for row in rows.orderBy("customer_id").select(designs.grammar_reason(vocabulary)).collect()]
    assert found == [None, None, *["white_space"] * 5, "empty", "unknown_word", "bad_order"]


def test_words_are_counted_with_a_very_large_catalog(spark):
    catalog = spark.range(12_000).selectExpr("concat('w', id) as token", "'shape' as kind", "0.1D as base_rate", "0.1D as lover_rate")
    counts = designs.token_counts(_designs(spark, "W11999 w11999 red", "w5"), catalog)
    assert counts.count() == 12_000
    assert {tuple(row) for row in counts.where("occurrences > 0").collect()} == {("w11999", "shape", 2, 1), ("w5", "shape", 1, 1)}


@pytest.fixture(scope="module")
def purchases(spark, tables):
    return read_purchases(spark, os.path.join(tables, "sf0.01"))


def _rank_error(values: np.ndarray, found: float, target: float) -> float:
    """Ranks between ``target`` and the nearest rank at which ``found`` stands among the sorted values."""
    low, high = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
    assert high >= low  # it is one of the values
    return max(0, low - target, target - high)


def test_estimated_profile_is_within_its_bounds(purchases):
    row = profile.approx_purchase_profile(purchases).first()
    rows = purchases.toPandas()
    n = len(rows)
    assert row.rows == n
    assert row.approx_customers == pytest.approx(rows["customer_id"].nunique(), rel=0.05)
    assert row.approx_spellings == pytest.approx(len(rows[["customer_id", "customer_name"]].drop_duplicates()), rel=0.05)
    assert _rank_error(np.sort(rows["shoe_price"]), row.median_price, n / 2) <= 0.01 * n
    assert _rank_error(np.sort(rows["shoe_rating"]), row.p90_rating, 0.9 * n) <= 0.01 * n


def test_estimated_daily_customers_are_within_their_bounds(purchases):
    exact = purchases.groupBy("purchase_date").agg(F.count("*").alias("n"), F.countDistinct("customer_id").alias("customers"))
    rows = profile.approx_daily_customers(purchases).join(exact, "purchase_date").collect()
    assert len(rows) == exact.count()
    for row in rows:
        assert row.purchases == row.n and abs(row.approx_customers - row.customers) <= max(2, 0.05 * row.customers)


def test_estimated_quantiles_are_within_their_rank_error(purchases):
    ratings = {customer: np.sort(own) for customer, own in purchases.toPandas().groupby("customer_id")["shoe_rating"]}
    found = profile.approx_rating_quantiles(purchases).collect()
    assert len(found) == len(ratings)
    for row in found:
        own = ratings[row.customer_id]
        assert row.purchases == len(own)
        for q, value in ((0.5, row.median_rating), (0.9, row.p90_rating)):
            assert _rank_error(own, value, math.ceil(round(q * len(own), 9))) <= (0.01 * len(own) if len(own) >= 100 else 0)
