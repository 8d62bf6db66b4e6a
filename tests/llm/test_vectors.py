"""Vector search and near copies against all pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from solestat.llm import bit_sliced, vector_dedup

SCHEMA = "vec_id bigint, embedding array<float>, label int, node int, block int, copies int"


def vectors(seed, count, size=8):
    """Clusters with near and exact copies, vectors of other lengths, and some that are no vectors."""
    draw = np.random.default_rng(seed)
    found = draw.normal(size=(count, size)) * draw.uniform(0.1, 3, (count, 1))
    for i in range(count // 2, count):
        found[i] = found[draw.integers(count // 2)] * draw.choice([1, 1, 2]) + draw.normal(size=size) * draw.choice([0, 0.01, 0.3])
    rows = [x.astype(np.float32).tolist() for x in found]
    odd = [None, [], [0.0] * size, [None] * size, [float("nan")] * size, [float("inf")] + [1.0] * (size - 1), [1.0] * (size + 1)]
    ids = draw.permutation(np.arange(-20, 10 * count))[: count + len(odd)].tolist()
    return [(i, x, 1, 2, 3, 4) for i, x in zip(ids, rows + odd)]


def good(row, size=8):
    return row[1] is not None and len(row[1]) == size and all(x is not None and np.isfinite(x) for x in row[1])


@pytest.mark.parametrize("cells,block", [(0, 8192), (0.5, 8192), (0.6, 17)])
def test_links_and_groups_are_those_of_all_pairs(spark, monkeypatch, cells, block):
    monkeypatch.setattr(vector_dedup, "CELLS", cells)
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    rows = vectors(block + int(10 * cells), 300)
    known = [row for row in rows if good(row) and any(row[1])]
    unit = np.array([row[1] for row in known], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = {row[0]: row[0] for row in rows}
    for a, b in zip(*np.nonzero(linked)):
        old, new = sorted((label[known[a][0]], label[known[b][0]]), reverse=True)
        if old != new:
            label = {i: new if x == old else x for i, x in label.items()}
    links = {row[0]: int(n) - 1 for row, n in zip(known, linked.sum(1))}
    want = {(i, links.get(i, 0), label[i], label[i] == i) for i in label}
    found = vector_dedup.linked_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 0.95)
    assert {tuple(row) for row in found.collect()} == want


@pytest.mark.parametrize("block,queries", [(16384, 512), (70, 9)])
def test_the_best_are_those_of_all_scores(spark, monkeypatch, block, queries):
    monkeypatch.setattr(bit_sliced, "BLOCK", block)
    monkeypatch.setattr(bit_sliced, "QUERIES", queries)
    rows = vectors(block, 300)
    known = sorted(row for row in rows if good(row))
    values = np.floor(256 * np.array([row[1] for row in known], np.float32).astype(float)).astype(int)
    want = []
    for row, value in zip(known, values):
        if row[0] % 5 == 0:
            scores = sorted((-int(value @ other), r[0]) for r, other in zip(known, values) if r[0] != row[0])
            want += [(row[0], rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert Counter(map(tuple, bit_sliced.top_scores(table, table.vec_id % 5 == 0).collect())) == Counter(want)


@pytest.mark.parametrize("deviations,cells_each", [(4, 12), (float("inf"), 40)])
def test_links_just_at_the_threshold_are_found_in_few_cells(spark, monkeypatch, deviations, cells_each):
    monkeypatch.setattr(vector_dedup, "CELLS", 0.5)
    draw = np.random.default_rng(5)
    units = draw.normal(size=(1500, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    away = draw.normal(size=units.shape)
    away -= (away * units).sum(1, keepdims=True) * units
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    rows = np.concatenate([units, 0.951 * units + (1 - 0.951**2) ** 0.5 * away]).tolist()
    table = spark.createDataFrame([(i, x, *[None] * 4) for i, x in enumerate(rows)], SCHEMA)
    visited, assign = [], vector_dedup.cells_of

    def watched(*given):
        cells = assign(*given)
        visited.append(cells.selectExpr("avg(size(cells))").first()[0])
        return cells

    monkeypatch.setattr(vector_dedup, "cells_of", watched)
    links = sum(row.n_links for row in vector_dedup.linked_vectors(table, deviations=deviations).collect())
    assert links == 3000 if deviations > 4 else 2990 <= links <= 3000
    assert visited[0] < cells_each


@pytest.mark.parametrize("cells", [0, 2])
def test_vectors_are_compared_with_all_of_their_length(spark, monkeypatch, cells):
    monkeypatch.setattr(vector_dedup, "CELLS", cells)
    few = [[1.0, 2.0], [1.0, 2.0], [1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [3.0, -1.0, 0.0], [1.0, 2.0], [0.0, 1.0, 0.0, 0.0]]
    table = spark.createDataFrame([(i, x, *[None] * 4) for i, x in enumerate(few)], SCHEMA)
    found = {(r.vec_id, r.n_links, r.component_id) for r in vector_dedup.linked_vectors(table).collect()}
    assert found == {(0, 2, 0), (1, 2, 0), (5, 2, 0), (2, 1, 2), (3, 1, 2), (4, 0, 4), (6, 0, 6)}
    best = {(r.query_id, r.rank, r.vec_id, r.score // 65536) for r in bit_sliced.top_scores(table, table.vec_id % 2 == 0).collect()}
    assert best == {(0, 1, 1, 5), (0, 2, 5, 5), (2, 1, 3, 28), (2, 2, 4, 1), (4, 1, 3, 2), (4, 2, 2, 1)}


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], *[None] * 4), (1, [1.0, 2.0], *[None] * 4), (1, [1.0, 2.0], *[None] * 4)], SCHEMA)
    found = bit_sliced.top_scores(few, few.vec_id == 0).collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 256 * 256 * 5), (2, 1, 256 * 256 * 5)]
    assert [(r.n_links, r.component_id) for r in vector_dedup.linked_vectors(few).collect()] == [(2, 0)] * 3
    none = spark.createDataFrame([], SCHEMA)
    assert bit_sliced.top_scores(none, none.vec_id == 0).collect() == []
    assert vector_dedup.linked_vectors(none).collect() == []


def test_queries_meet_all_vectors_without_a_broadcast(spark):
    table = spark.createDataFrame(vectors(3, 40), SCHEMA)
    plan = bit_sliced.top_scores(table, table.vec_id % 5 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan, plan
