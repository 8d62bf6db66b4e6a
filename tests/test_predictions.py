"""Recommendations, next-quarter chances and feed drift against later purchases and plain calculations."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import duckdb
import numpy as np
import pytest

from solestat.operators.demand import colored_shape_demand
from solestat.operators.feed_drift import drift_report
from solestat.operators.next_purchase import next_quarter_chances
from solestat.operators.recommendations import recommended_designs
from solestat.plans import feeds, models
from solestat.sources.schema import FEED_SCHEMA, PURCHASE_SCHEMA


def rows_of(folder, name, columns):
    return duckdb.connect().execute(f"SELECT {columns} FROM '{os.path.join(folder, name)}.parquet'").fetchall()


def items_of(folder, table):
    """The colored shapes that each customer's purchases hold."""
    catalog = rows_of(folder, "design_catalog", "lower(token), kind")
    colors, shapes = ({token for token, kind in catalog if kind == wanted} for wanted in ("color", "shape"))
    found = defaultdict(set)
    for customer, design in rows_of(folder, table, "customer_id, shoe_description"):
        words = (design or "").lower().split()
        found[customer] |= {(a, b) for a, b in zip(words, words[1:]) if a in colors and b in shapes}
    return found, len(colors) * len(shapes)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_recommended_items_are_new_and_bought_about_as_often_as_popular_ones(spark, tables, table_set):
    folder = os.path.join(tables, table_set)
    bought, items = items_of(folder, "purchases")
    later, _ = items_of(folder, "purchase_feed")
    found = defaultdict(dict)
    for row in models.design_recommendations(spark, folder).collect():
        assert row.item_rank not in found[row.customer_id]
        found[row.customer_id][row.item_rank] = (row.color.lower(), row.shape.lower())
    for customer, held in bought.items():
        mine = found.pop(customer, {})
        count = min(5, items - len(held))
        assert sorted(mine) == list(range(1, count + 1)) and len(set(mine.values()) - held) == count
        found[customer] = mine
    assert set(found) == set(bought)
    buyers = Counter(item for held in bought.values() for item in held)
    popular = [item for item, _ in buyers.most_common()]
    asked = {c: later[c] - held for c, held in bought.items() if later.get(c, set()) - held}
    hits = sum(bool(set(found[c].values()) & new) for c, new in asked.items()) / len(asked)
    usual = sum(bool(set([i for i in popular if i not in bought[c]][:5]) & new) for c, new in asked.items()) / len(asked)
    assert hits >= usual - 0.1, (hits, usual)


def test_similar_customers_decide_what_is_recommended(spark):
    day = date(2022, 1, 1)
    catalog = spark.createDataFrame([("red", "color", 0.5, None), ("Blue", "color", 0.5, None), ("star", "shape", 0.5, 0.1), ("moon", "shape", 0.5, 0.1)], "token string, kind string, base_rate double, lover_rate double")
    designs = {1: "red star", 2: "RED Star  blue moon", 3: "red star blue moon", 4: "blue star", 5: "blue star red moon", 6: "blue star red moon", 7: "plain", 8: "red star red moon blue star blue moon"}
    purchases = spark.createDataFrame([(c, "n", day, d, 1.0, 1.0) for c, d in designs.items()], PURCHASE_SCHEMA)
    found = {(row.customer_id, row.color, row.shape) for row in recommended_designs(purchases, catalog, count=1).collect()}
    assert {(1, "Blue", "moon"), (4, "red", "moon")} <= found and {c for c, *_ in found} == {1, 2, 3, 4, 5, 6, 7}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_chances_rank_the_buyers_of_the_next_quarter(spark, tables, table_set):
    folder = os.path.join(tables, table_set)
    found = {row.customer_id: row.p_buys for row in models.next_quarter_buyers(spark, folder).collect()}
    purchases = rows_of(folder, "purchases", "customer_id, purchase_date")
    assert set(found) == {customer for customer, _ in purchases} and all(0 <= p <= 1 for p in found.values())
    last = max(day for _, day in purchases)
    feed = rows_of(folder, "purchase_feed", "customer_id, purchase_date")
    buyers = {c for c, day in feed if day and last < day <= last + timedelta(90)} & set(found)
    yes, no = (sorted(p for c, p in found.items() if (c in buyers) == side) for side in (True, False))
    auc = np.mean([(bisect_left(no, p) + bisect_right(no, p)) / 2 / len(no) for p in yes])
    assert auc >= 0.65, auc


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_demand_is_near_that_of_the_next_quarter(spark, tables, table_set):
    folder = os.path.join(tables, table_set)
    rows = models.colored_shape_demand(spark, folder).collect()
    found = {(row.color.lower(), row.shape.lower()): row.expected_purchases for row in rows}
    last = max(day for (day,) in rows_of(folder, "purchases", "purchase_date"))
    real = Counter()
    for day, design in rows_of(folder, "purchase_feed", "purchase_date, shoe_description"):
        if day and last < day <= last + timedelta(90):
            words = (design or "").lower().split()
            real.update(set(zip(words, words[1:])) & set(found))
    assert len(found) == len(rows) == items_of(folder, "purchases")[1] and min(found.values()) >= 0
    expected, bought = sum(found.values()), sum(real.values())
    assert 0.5 * bought <= expected <= 1.5 * bought
    assert sum(abs(n / expected - real[item] / bought) for item, n in found.items()) / 2 <= 0.1


def test_demand_without_purchases_is_zero(spark, tables):
    catalog = spark.read.parquet(os.path.join(tables, "sf0.001", "design_catalog.parquet"))
    rows = colored_shape_demand(spark.createDataFrame([], PURCHASE_SCHEMA), catalog).collect()
    assert rows and all(row.expected_purchases == 0 for row in rows)


@pytest.mark.parametrize("days", [[], [0], [0, 200]])
def test_short_histories_have_chances_too(spark, days):
    rows = [(c, "n", date(2022, 1, 1) + timedelta(d), "red", 1.0, 1.0) for c in (1, 2) for d in days]
    found = next_quarter_chances(spark.createDataFrame(rows, PURCHASE_SCHEMA)).collect()
    assert sorted(row.customer_id for row in found) == ([1, 2] if days else [])
    assert all(0 <= row.p_buys <= 1 for row in found)


def expected_drift(feed, purchases):
    want = {}
    for at, measure in enumerate(("shoe_price", "shoe_rating")):
        history = sorted(row[at] for row in purchases if row[at] == row[at])
        days = defaultdict(list)
        for arrived, *values in feed:
            days[arrived].append(values[at])
        for day, values in days.items():
            usable = sorted(v for v in values if v is not None and v == v)
            outside = sum(v < history[0] or v > history[-1] for v in usable) if history else len(usable)
            share = lambda some, x: bisect_right(some, x) / len(some)
            points = sorted(set(history) | set(usable))
            apart = max(abs(share(usable, x) - share(history, x)) for x in points) if usable and history else None
            want[day, measure] = (len(values), len(usable), outside, apart)
    return want


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_drift_is_the_largest_difference_of_the_distributions(spark, tables, table_set):
    folder = os.path.join(tables, table_set)
    feed = rows_of(folder, "purchase_feed", "(arrived_at AT TIME ZONE 'UTC')::DATE, shoe_price, shoe_rating")
    want = expected_drift(feed, rows_of(folder, "purchases", "shoe_price, shoe_rating"))
    found = {(row.arrival_day, row.measure): tuple(row)[2:] for row in feeds.feed_drift_report(spark, folder).collect()}
    assert set(found) == set(want)
    for key, row in want.items():
        assert found[key][:3] == row[:3] and found[key][3] == pytest.approx(row[3], abs=1e-12), key


def test_drift_of_days_without_numbers_and_of_values_between_those_known(spark):
    at = datetime(2023, 1, 1, 12, tzinfo=timezone.utc)
    nan, inf = float("nan"), float("inf")
    prices = [(0, 5.0), (0, 5.0), (0, -1.0), (0, inf), (1, None), (1, nan), (2, 2.0)]
    feed = spark.createDataFrame([(1, at + timedelta(d), 1, "n", None, "d", p, None) for d, p in prices], FEED_SCHEMA)
    known = [1.0, 2.0, 4.0, 6.0, 6.0, nan]
    purchases = spark.createDataFrame([(1, "n", date(2022, 1, 1), "d", p, 1.0) for p in known], PURCHASE_SCHEMA)
    found = {(row.arrival_day.day, row.measure): tuple(row)[2:] for row in drift_report(feed, purchases).collect()}
    want = expected_drift([(1 + d, p, None) for d, p in prices], [(p, 1.0) for p in known])
    assert found == {key: pytest.approx(row) for key, row in want.items()}
