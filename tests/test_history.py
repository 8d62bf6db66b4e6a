"""The purchase history by month and customer: the same rows, in files of bounded size and separate customers."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from solestat.plans import history
from solestat.session import fresh_dir
from solestat.sources.schema import PURCHASE_COLUMNS, PURCHASE_SCHEMA
from solestat.sources.tables import read_purchases
from tests.oracle import canon_rows


def check_files(files, purchases, most):
    months = Counter(p.purchase_date and p.purchase_date.replace(day=1) for p in purchases)
    of_month = defaultdict(list)
    for file in files:
        assert 0 < file.rows <= most
        of_month[file.month].append(file)
    assert len({file.file for file in files}) == len(files)
    assert {month: sum(f.rows for f in own) for month, own in of_month.items()} == months
    for month, own in of_month.items():
        assert len(own) <= 1 + 2 * -(-months[month] // most)
        for i, a in enumerate(own):
            for b in own[:i]:
                assert min(a.max_customer_id, b.max_customer_id) <= max(a.min_customer_id, b.min_customer_id)


@pytest.mark.parametrize("most", [1, 7, 40, 10_000])
def test_files_hold_all_purchases_in_bounded_ranges(spark, most):
    # customer 5 has most purchases of January, all of them equal
    rows = [(5, "Ann", dt.date(2020, 1, 3), "red star", 2.5, 7.0)] * 90
    rows += [(i % 23, "Bo", dt.date(2020, 1 + i % 2, 1 + i % 28), f"blue circle {i}", i / 4, float(i % 11)) for i in range(120)]
    purchases = spark.createDataFrame(rows, PURCHASE_SCHEMA).repartition(3)
    written = history.write_history(purchases, fresh_dir(spark, "test-history"), most)
    assert canon_rows(written.select(*PURCHASE_COLUMNS).collect()) == canon_rows(purchases.collect())
    check_files(history.history_files(written).collect(), purchases.collect(), most)


def test_whole_tables(spark, tables):
    for name in ("sf0.001", "odd"):
        purchases = read_purchases(spark, f"{tables}/{name}")
        check_files(history.purchase_history_layout(spark, f"{tables}/{name}").collect(), purchases.collect(), 1_000_000)


def test_purchases_without_a_date_or_customer_stay(spark):
    rows = [(None, None, None, None, None, None)] * 5 + [(1, "Ann", None, "star", 1.0, 3.0)]
    written = history.write_history(spark.createDataFrame(rows, PURCHASE_SCHEMA), fresh_dir(spark, "test-history"), 4)
    assert sorted(f.rows for f in history.history_files(written).collect()) == [1, 1, 4]


def test_an_empty_history(spark):
    empty = spark.createDataFrame([], PURCHASE_SCHEMA)
    assert history.history_files(history.write_history(empty, fresh_dir(spark, "test-history"))).count() == 0


def test_a_lost_purchase_is_an_error(spark, monkeypatch):
    rows = [(i, "Ann", dt.date(2020, 1, 3), "red star", 2.5, 7.0) for i in range(3)]
    whole = history.in_blocks
    monkeypatch.setattr(history, "in_blocks", lambda purchases, most: whole(purchases.where("customer_id > 0"), most))
    with pytest.raises(RuntimeError, match="doesn't hold the same purchases"):
        history.write_history(spark.createDataFrame(rows, PURCHASE_SCHEMA), fresh_dir(spark, "test-history"))
