"""Designs and sales with values that the tables don't have: infinite prices, and white space beyond ASCII."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from solestat.functions.columns import words
from solestat.operators import designs, exports
from solestat.sources.schema import EXPORT_SCHEMA, PURCHASE_SCHEMA


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("red", "color", 0.5, None), ("star", "shape", 0.5, 0.1), ("moon", "shape", 0.5, 0.1)]
    return spark.createDataFrame(rows, "token string, kind string, base_rate double, lover_rate double")


def test_any_white_space_splits_words(spark, catalog):
    design = "Red\u2003star\u00a0moon\u3000 red"
    purchases = spark.createDataFrame([(1, "n", date(2022, 1, 1), design, 1.0, 1.0)], PURCHASE_SCHEMA)
    assert purchases.select(words()).first()[0] == ["red", "star", "moon", "red"]
    found = {row.token: (row.occurrences, row.rows_with) for row in designs.token_counts(purchases, catalog).collect()}
    assert found == {"red": (2, 1), "star": (1, 1), "moon": (1, 1)}


def test_infinite_prices_count_in_means_of_their_side_only(spark, catalog):
    rows = [(1, "n", date(2022, 1, 1), design, price, 1.0) for design, price in [("red star", math.inf), ("red star", 2.0), ("red", 4.0)]]
    found = {row["shape"]: row for row in designs.shape_effects(spark.createDataFrame(rows, PURCHASE_SCHEMA), catalog).collect()}
    assert (found["star"].avg_price_with, found["star"].avg_price_without) == (math.inf, 4.0)
    assert (found["moon"].with_rows, found["moon"].avg_price_with, found["moon"].avg_price_without) == (0, None, math.inf)


def test_infinite_prices_count_in_sales(spark, catalog):
    exported = datetime(2022, 1, 2)
    values = {"store_code": "SH001", "till_no": 1, "exported_at": exported, "customer_name": "n", "customer_id": 1, "purchase_date": date(2022, 1, 1), "shoe_rating": 1.0}
    sold = [values | {"receipt_no": str(n), "shoe_price": price, "shoe_description": design} for n, (price, design) in enumerate([(math.inf, "red"), (2.0, "star")])]
    receipts = spark.createDataFrame([tuple(row[field.name] for field in EXPORT_SCHEMA) for row in sold], EXPORT_SCHEMA)
    assert exports.daily_sales(receipts).select("receipts", "revenue").first() == (2, math.inf)
    mix = {row.token: row.revenue_with for row in designs.store_mix(receipts, catalog).collect()}
    assert mix == {"red": math.inf, "star": 2.0}
