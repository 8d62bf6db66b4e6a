"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from solestat.llm import jaccard_join
from tests.llm.texts import SCHEMA, corpus

LOWER = {i: i + 32 for i in range(65, 91)}


def shingle_set(text, words):
    found = [w.translate(LOWER) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    run = min(words, len(found))
    return {tuple(found[i : i + run]) for i in range(len(found) - run + 1)} if found else set()


def by_all_pairs(rows, words, percent):
    sets = {row[0]: shingle_set(row[1], words) for row in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {(i, len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize("words,percent,part", [(3, 90, 2_000_000), (5, 80, 2_000_000), (5, 80, 500), (2, 50, 3000)])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, words, percent, part):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part)
    rows = corpus(words * percent)
    found = jaccard_join.jaccard_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), words, percent)
    assert {tuple(r) for r in found.collect()} == by_all_pairs(rows, words, percent)


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    rows = [(1, "a b c d", *[None] * 6), (1, "a b c d", *[None] * 6), (None, "a b c d", *[None] * 6), (5, "A b c d", *[None] * 6)]
    found = jaccard_join.jaccard_groups(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert sorted(tuple(r) for r in found if r.doc_id) == [(1, 2, 1), (1, 2, 1), (5, 2, 1)]
    assert len(found) == 4
    assert jaccard_join.jaccard_groups(spark.createDataFrame([], SCHEMA), 3, 90).collect() == []


def test_linked_sets_share_a_signature_and_small_sets_of_a_class_have_fewer():
    draw, classes = np.random.default_rng(3), jaccard_join.size_classes(80, 1 << 20)
    counts = {}
    for size in range(20, 400, 7):
        grams = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
        found = jaccard_join.signatures(grams, 80, classes)
        counts[size] = len(found)
        for smaller in range(-(-80 * size // 100), size + 1):
            other = np.sort(draw.choice(grams, smaller, replace=False))
            assert len(np.intersect1d(found, jaccard_join.signatures(other, 80, classes)))
        kept = size - size // 9  # as many replaced as a link allows
        other = np.unique(np.concatenate([draw.choice(grams, kept, replace=False), draw.integers(0, 1 << 63, size - kept, dtype=np.uint64)]))
        if 100 * kept >= 80 * (2 * size - kept):
            assert len(np.intersect1d(found, jaccard_join.signatures(other, 80, classes)))
    assert all(count <= 0.53 * size + 2 for size, count in counts.items()), counts
