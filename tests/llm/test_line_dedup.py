"""Line dedup against a plain count of lines, also after documents joined and left, and the filter behind it."""

from __future__ import annotations

import random

import numpy as np
import pytest

from solestat.llm import line_dedup
from solestat.llm.cuckoo import CuckooFilter
from solestat.llm.line_dedup import LineIndex, dedup_lines
from tests.llm.texts import SCHEMA

LOWER = {i: i + 32 for i in range(65, 91)}


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)


def plain(rows, min_chars, min_documents):
    holders = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents or doc == max(holders[key(x)])
        ]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def documents(seed, count=60):
    draw = random.Random(seed)
    lines = ["", " ", "short", "Éa long line with accents", "éa long line with accents", "a LONG line in any case ", "\ta long line in any case"]
    lines += [f"line number {i} is long enough" for i in range(12)]
    texts = [None, "", "\n\n", *("\n".join(draw.choices(lines, k=draw.choice([1, 3, 9]))) for _ in range(count))]
    return [(i, t, "en", "s", 1, "m", "b", 1) for i, t in zip(draw.sample(range(-99, 999), len(texts)), texts)]


def result(frame):
    return {row.doc_id: (row.n_lines, row.n_dropped, row.text) for row in frame.collect()}


@pytest.mark.parametrize("asked", [line_dedup.ASKED, 10])
def test_lines_go_as_in_a_plain_count(spark, monkeypatch, asked):
    monkeypatch.setattr(line_dedup, "ASKED", asked)
    rows = documents(1)
    found = dedup_lines(spark.createDataFrame(rows, SCHEMA).repartition(4), 10, 5)
    assert found.columns == [*[x.split()[0] for x in SCHEMA.split(", ")], "n_lines", "n_dropped"]
    assert result(found) == plain(rows, 10, 5)


def test_documents_can_join_and_leave(spark):
    first, second = documents(2), [(i + 2000, *rest) for i, *rest in documents(3, 20)]
    a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (first, second))
    index = LineIndex.empty(spark, 10, 6, shard_lines=5).add(a)
    both = index.add(b)
    assert 1 < index.shards <= both.shards and both.common.count() <= 5 * both.shards
    assert both.filters.count() > 1
    assert result(both.clean(a.union(b))) == plain(first + second, 10, 6)
    assert result(both.remove(b).clean(a)) == plain(first, 10, 6)


def test_odd_rows(spark):
    line = "the same long line in every row"
    rows = [(None, line, *[None] * 6), *[(i, line, *[None] * 6) for i in (1, 1, 2, 3)]]
    found = sorted(dedup_lines(spark.createDataFrame(rows, SCHEMA), 10, 3).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.doc_id, r.n_dropped) for r in found] == [(None, 0), (1, 1), (1, 1), (2, 1), (3, 0)]
    assert dedup_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_the_filter_never_loses_a_key():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000)
    made = CuckooFilter(5000)
    assert made.add(keys[:3000]) and made.add(keys[3000:])
    made.remove(keys[:1000])
    assert made.holds(keys[1000:]).all()
    assert made.holds(keys[:1000]).mean() < 0.01
    assert not CuckooFilter(10).add(keys)
