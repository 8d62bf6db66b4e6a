"""Whitening against plain covariances of the distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest

from solestat.llm.whitening import cross_products, whitened_embeddings, whitened_vectors
from tests.llm.test_vectors import SCHEMA, good, vectors


@pytest.mark.parametrize("count,size,top", [(1, 1, 1), (63, 5, 3), (200, 12, 2**20), (70, 3, 2**50)])
def test_bit_planes_give_exact_products(count, size, top):
    x = np.random.default_rng(count).integers(-top, top, (count, size))
    assert (cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def check(rows, found, size):
    """``found`` has the whitened rows of the vectors of length ``size``, as a plain calculation gives them."""
    known = {row[0]: np.floor(256 * np.array(row[1], np.float32).astype(float)).astype(int) for row in rows if good(row, size)}
    fit = np.unique(list(known.values()), axis=0)
    n, sums = len(fit), fit.sum(0)
    covariance = np.cov(fit.T.astype(float), bias=True)
    values, directions = np.linalg.eigh(covariance)
    assert {(row.vec_id, row.component) for row in found} == {(i, k) for i in known for k in (1, 2, 3, 4)}
    assert len(found) == 4 * len(known)
    sides = {}
    for row in found:
        x, k = known[row.vec_id], -row.component
        want = (x - sums / n) @ directions[:, k] / np.sqrt(values[k])
        sides.setdefault(k, want * row.whitened > 0) if abs(want) > 0.1 else None
        assert row.n == n and row.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x, sums))
        assert abs(abs(row.whitened) - abs(want)) < 1e-8 and (abs(want) < 1e-6 or (want * row.whitened > 0) == sides.get(k, want * row.whitened > 0))
        assert row.explained == pytest.approx(values[k] / np.trace(covariance), rel=1e-9)
        assert row.identity_error < 1e-8


def test_components_are_those_of_the_distinct_vectors(spark):
    rows = vectors(5, 300)
    rows += [(10_000 + i, row[1], 1, 2, 3, 4) for i, row in enumerate(rows[:50])]
    found = whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    check(rows, found, 8)


def test_embeddings_are_whitened(spark, tables):
    rows = [tuple(row) for row in spark.read.parquet(f"{tables}/odd/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = whitened_embeddings(spark, f"{tables}/odd")
    assert dict(found.dtypes)["deviation"] == "bigint"
    unique = {row[0]: row for row in rows}
    check(list(unique.values()), found.dropDuplicates(["vec_id", "component"]).collect(), 64)


def test_large_means_and_values_stay_exact(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [2.0**30 + x, 3.0 * x, 0.0], 0, 0, 0, 0) for i, x in enumerate(draw.normal(size=50).round(1).tolist())]
    found = whitened_vectors(spark.createDataFrame(rows, SCHEMA.replace("float", "double"))).collect()
    assert {row.component for row in found} <= {1, 2} and max(row.identity_error for row in found) < 1e-4
    x = {i: [int(np.floor(256 * c)) for c in row[:3]] for i, row, *_ in rows}
    distinct = {tuple(v) for v in x.values()}
    sums = [sum(c) for c in zip(*distinct)]
    for row in found:
        assert int(row.deviation) == sum((len(distinct) * a - b) ** 2 for a, b in zip(x[row.vec_id], sums))


@pytest.mark.parametrize("rows", [[], [(0, None, 1, 0, 0, 0)], [(0, [], 1, 0, 0, 0)], [(0, [1.0, 2.0], 1, 0, 0, 0)] * 3])
def test_tables_without_variance_have_no_components(spark, rows):
    assert whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect() == []
