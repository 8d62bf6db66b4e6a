"""Hard negatives against all scores, and exact matrix products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from solestat.llm import hard_negatives
from solestat.llm.hard_negatives import product
from tests.llm.test_vectors import SCHEMA, good, vectors


@pytest.mark.parametrize("shape", [(1, 1, 1), (0, 5, 7), (33, 64, 70), (40, 37, 101), (100, 129, 65)])
def test_strassen_products_are_exact(shape):
    draw = np.random.default_rng(sum(shape))
    rows, inner, columns = shape
    a, b = draw.integers(-(2**24), 2**24, (rows, inner)), draw.integers(-(2**24), 2**24, (inner, columns))
    assert (product(a, b) == a @ b).all()


def labelled(seed, count):
    """Vectors with few labels, one of them on half of the rows and some without one; a label far from 0 is rare."""
    draw = np.random.default_rng(seed)
    labels = draw.choice([0, 0, 0, 1, 2, 3, None], count + 10).tolist()
    return [(i, x, label, 2, 3, 4) for (i, x, *_), label in zip(vectors(seed, count), labels)]


def expected(rows, divisor, positives=5, negatives=5):
    known = sorted(row for row in rows if None not in row[1:3] and good(row, len(row[1])))
    wide = max(len(row[1]) for row in known)
    values = [np.floor(256 * np.array(row[1] + [0] * (wide - len(row[1])), np.float32).astype(float)).astype(int) for row in known]
    want = set()
    for row, value in zip(known, values):
        if row[0] % divisor:
            continue
        scored = sorted((-int(value @ other), r[0], r[2]) for r, other in zip(known, values) if r[0] != row[0])
        for positive, i, _ in [x for x in scored if x[2] == row[2]][:positives]:
            window = [x for x in scored if x[2] != row[2] and -80 * positive <= -100 * x[0] <= -100 * positive]
            want |= {(row[0], i, n, x[1], -positive, -x[0]) for n, x in enumerate(window[:negatives], 1)}
    return want


@pytest.mark.parametrize("candidates,anchors,strip", [(8192, 4096, 256), (40, 9, 4)])
def test_negatives_are_those_of_all_scores(spark, monkeypatch, candidates, anchors, strip):
    for name, size in {"CANDIDATES": candidates, "ANCHORS": anchors, "STRIP": strip}.items():
        monkeypatch.setattr(hard_negatives, name, size)
    rows = labelled(candidates, 300)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 5 == 0)
    found = [tuple(row) for row in found.collect()]
    assert len(found) > 100 and len(found) == len(set(found))
    assert set(found) == expected(rows, 5)


def test_ties_and_repeated_rows(spark):
    copies = [(i, [1.0, 0.0], i % 2, 0, 0, 0) for i in range(40)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(copies * 2, SCHEMA), F.col("vec_id") == 10)
    assert {tuple(row)[:4] for row in found.collect()} == {
        (10, positive, rank, 2 * rank - 1) for positive in (0, 2, 4, 6, 8) for rank in range(1, 6)
    }


@pytest.mark.parametrize("rows", [[], [(0, None, 1, 0, 0, 0)], [(0, [1.0], 1, 0, 0, 0)], [(None, [1.0], 1, 0, 0, 0), (0, [1.0], None, 0, 0, 0)]])
def test_tables_without_pairs_have_no_negatives(spark, rows):
    assert hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect() == []
