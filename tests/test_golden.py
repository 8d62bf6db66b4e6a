"""A small hand-made purchase table with known summaries under both rule sets, and edge inputs of the job."""

from __future__ import annotations

import datetime
import os
import tempfile
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from solestat.operators import summary
from solestat.plans.jobs import run_summary_job
from solestat.sources.schema import PURCHASE_SCHEMA

D = datetime.date

# made-up purchases for the test; each customer exercises one rule (see the comments on EXPECTED)
ROWS = {
    "r1": (1, "Ann Lee", D(2020, 3, 1), "red star", 30.0, 0.9),
    "r2": (1, "Ann Lee", D(2020, 1, 15), "blue star green circle", 50.0, 0.4),
    "r3": (1, "Axn Lee", D(2021, 6, 1), "green circle", 40.0, 0.95),
    "r4": (1, "Ann Lee", D(2022, 2, 2), "yellow", 20.0, 0.1),
    "r5": (2, "Bob Ray", D(2021, 1, 1), "red circle", 20.0, 0.5),
    "r6": (2, "Bob Ray", D(2020, 12, 31), "red circle", 30.0, 0.7),
    "r7": (2, "Bob Ray", D(2022, 5, 5), "blue circle red square", 40.0, 0.2),
    "r8": (2, "Bob Ray", D(2022, 6, 6), "purple hexagon", 58.0, 0.6),
    "r9": (3, "Cyd Fox", D(2022, 12, 31), "orange", 59.5, 0.0),
    "r10": (4, "Dxe Kim", D(2020, 7, 1), "red square", 25.0, 0.5),
    "r11": (4, "Dee Kim", D(2020, 8, 1), "blue square", 35.0, 0.5),
    "r12": (5, "Eli Poe", D(2021, 3, 3), "mustard triangle", 22.0, 0.3),
    "r13": (5, "Eli Poe", D(2021, 4, 4), "red circle", 24.0, 0.8),
    "r14": (6, "Fay Orr", D(2021, 9, 9), "red Star semicircle", 45.0, 0.6),
    "r15": (6, "Fay Orr", D(2021, 9, 9), "red Star semicircle", 45.0, 0.6),
}

# (name, variants, first date, total, average, best, worst, best star, circle designs) per rule set
EXPECTED = {
    "v2": {
        1: ("Ann Lee", ["Axn Lee"], D(2020, 1, 15), 4, 35.0, "r3", "r4", "r1", None),  # a star cancels the circles
        2: ("Bob Ray", [], D(2020, 12, 31), 4, 37.0, "r6", "r7", None, ["blue circle red square", "red circle"]),
        3: ("Cyd Fox", [], D(2022, 12, 31), 1, 59.5, "r9", "r9", None, None),  # neither shape
        4: ("Dee Kim", ["Dxe Kim"], D(2020, 7, 1), 2, 30.0, "r11", "r10", None, None),  # tied names and ratings
        5: ("Eli Poe", [], D(2021, 3, 3), 2, 23.0, "r13", "r12", "r12", None),  # 'mustard' contains 'star'
        6: ("Fay Orr", [], D(2021, 9, 9), 2, 45.0, "r14", "r14", None, ["red Star semicircle"]),  # case matters
    },
    "v1": {
        1: ("Ann Lee", ["Axn Lee"], D(2020, 1, 15), 4, 35.0, "r4", "r3", "r2", None),
        2: ("Bob Ray", [], D(2020, 12, 31), 4, 37.0, "r7", "r6", None, ["blue circle red square", "red circle"]),
        3: ("Cyd Fox", [], D(2022, 12, 31), 1, 59.5, "r9", "r9", None, []),
        4: ("Dee Kim", ["Dxe Kim"], D(2020, 7, 1), 2, 30.0, "r10", "r11", None, []),
        5: ("Eli Poe", [], D(2021, 3, 3), 2, 23.0, "r12", "r13", "r12", None),
        6: ("Fay Orr", [], D(2021, 9, 9), 2, 45.0, "r14", "r14", None, ["red Star semicircle"]),
    },
}


def _purchase(label):
    return None if label is None else ROWS[label]


@pytest.mark.parametrize("rules", ["v2", "v1"])
def test_golden_summaries(spark, rules):
    df = spark.createDataFrame(list(ROWS.values()), PURCHASE_SCHEMA)
    got = {r.customer_id: r for r in summary.customer_summary(df, rules).collect()}
    assert sorted(got) == sorted(EXPECTED[rules])
    for cid, (name, variants, first, total, avg, best, worst, star, circles) in EXPECTED[rules].items():
        r = got[cid]
        assert (r.customer_name, r.name_variants, r.first_purchase_date, r.total_purchases) == (
            name, variants, first, total
        )
        assert r.average_price == pytest.approx(avg, abs=1e-12)
        assert tuple(r.best_shoe) == _purchase(best)
        assert tuple(r.worst_shoe) == _purchase(worst)
        assert (tuple(r.best_star_shoe) if r.best_star_shoe else None) == _purchase(star)
        assert r.circle_lover_designs == circles


def test_batches_merged_in_any_order_give_the_golden_rows(spark):
    from solestat.operators import partials

    df = spark.createDataFrame(list(ROWS.values()), PURCHASE_SCHEMA)
    want = sorted(summary.customer_summary(df).collect())
    rows = list(ROWS.values())
    for split in ([rows[:5], rows[5:11], rows[11:]], [rows[::2], rows[1::2]], [[r] for r in rows]):
        batches = [spark.createDataFrame(piece, PURCHASE_SCHEMA) for piece in reversed(split)]
        parts = reduce(DataFrame.unionByName, [partials.partial(batch) for batch in batches])
        designs = reduce(DataFrame.unionByName, [summary.design_rows(batch, ("customer_id",)) for batch in batches])
        assert sorted(partials.finish(partials.merge(parts), designs).collect()) == want


def test_empty_table_gives_an_empty_summary_with_the_full_schema(spark):
    out = summary.customer_summary(spark.createDataFrame([], PURCHASE_SCHEMA))
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == list(summary.SUMMARY_COLUMNS)


def test_invalid_rows_fail_the_job_unless_dropped(spark):
    rows = list(ROWS.values()) + [(7, None, D(2021, 1, 1), "red", 1.0, 0.5), (8, "Gus Lin", D(2021, 1, 1), "red", float("nan"), 0.5)]
    folder = tempfile.mkdtemp(prefix="solestat-invalid-")
    source = os.path.join(folder, "purchases")
    spark.createDataFrame(rows, PURCHASE_SCHEMA).write.parquet(source)
    with pytest.raises(Exception):
        run_summary_job(spark, ["v2", source, os.path.join(folder, "out-error")])
    run_summary_job(spark, ["v2", source, os.path.join(folder, "out-drop")], on_invalid="drop")
    kept = spark.read.parquet(os.path.join(folder, "out-drop"))
    assert sorted(r.customer_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6]


def test_summary_by_month_equals_the_summary_of_each_month(spark, tables):
    from pyspark.sql import functions as F

    from solestat.plans.summaries import summary_by_month
    from solestat.sources.tables import read_purchases
    from tests.oracle import canon_rows

    folder = os.path.join(tables, "odd")
    by_month = summary_by_month(spark, folder)
    purchases = read_purchases(spark, folder)
    months = sorted(r[0] for r in by_month.select("month").distinct().collect())
    assert by_month.count() == purchases.select("customer_id", F.trunc("purchase_date", "month")).distinct().count()
    for month in (months[0], months[len(months) // 2], months[-1]):
        one = purchases.where(F.trunc("purchase_date", "month") == F.lit(month))
        want = canon_rows(summary.customer_summary(one).collect())
        got = canon_rows(by_month.where(F.col("month") == F.lit(month)).drop("month").collect())
        assert got == want
