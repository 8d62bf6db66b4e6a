"""Mixtures: targets as shared by hand, and takings near them."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from solestat.llm.mixing import Mixture, shuffled, source_targets
from tests.llm.texts import SCHEMA, corpus


def shared(sizes, weights, most):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_ for s in order}
        above = {s for s in order if target[s] > most * sizes[s] * (1 + 1e-12)}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize(
    "sizes", [{"a": 100, "b": 100, "c": 100}, {"b": 5, "a": 1, None: 3000, "é": 40, "z": 0}, {"x": 7}, {"x": 0, "y": 0}]
)
def test_targets_are_shared_by_weight_up_to_the_limit(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {row.source: row.target for row in source_targets(table, (5, 2, 1), 3).collect()}
    assert found == pytest.approx(shared(sizes, (5, 2, 1), 3))


def test_takings_come_near_the_targets_and_repeat(spark):
    rows = corpus(9, 150) + [(7000, "one two three", *[None] * 6), (7000, "one two three", *[None] * 6)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = Mixture(documents, (5, 2, 1), block_words=16).taken().collect()
    assert Counter((row.doc_id, row.size) for row in found) == Counter(
        (row[0], len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))) for row in rows
    )
    taken, target = Counter(), {}
    for row in found:
        assert 0 <= row.taken <= 3 * row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
    assert dict(taken) == pytest.approx(target, rel=0.02)
    again = Mixture(documents.repartition(5), (5, 2, 1), block_words=16).taken().collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_the_texts_are_what_was_taken(spark):
    rows = corpus(4, 60)
    mixture = Mixture(spark.createDataFrame(rows, SCHEMA), (5, 2, 1), block_words=16)
    size = {row[0]: row[1] for row in rows}
    words: Counter = Counter()
    for row in mixture.texts().collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", row.text)
        assert Counter(found) <= Counter(re.findall(r"[^\x20\x09-\x0D]+", size[row.doc_id]))
        words[row.doc_id] += len(found)
    assert words == Counter({row.doc_id: row.taken for row in mixture.taken().collect() if row.taken})


def test_each_text_is_a_contiguous_part_of_its_document(spark):
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(400)), None, source, *[None] * 4) for i, source in enumerate("aabb")]
    mixture = Mixture(spark.createDataFrame(rows, SCHEMA), (5, 2), block_words=16)
    text, found, taken = {row[0]: row[1].split() for row in rows}, mixture.texts().collect(), Counter()
    for row in found:
        words = row.text.split()
        first = text[row.doc_id].index(words[0])
        assert words == text[row.doc_id][first : first + len(words)]
        taken[row.doc_id] += len(words)
    assert taken == Counter({row.doc_id: row.taken for row in mixture.taken().collect()})
    assert len(found) > 2 * len(rows)


def test_an_empty_table_mixes_to_nothing(spark):
    assert Mixture(spark.createDataFrame([], SCHEMA), (1,)).taken().collect() == []


def test_shuffled_places_are_a_permutation_without_order(spark):
    for count in (1, 2, 511, 1022):
        places = spark.range(count).select(shuffled(F.col("id"), F.lit(count), F.lit(7)).alias("at"), "id").orderBy("id").collect()
        at = [row["at"] for row in places]
        assert sorted(at) == list(range(count))
        if count > 100:
            assert sum(abs(b - a) == 1 for a, b in zip(at, at[1:])) < count / 20
            assert abs(sum((i - count / 2) * (x - count / 2) for i, x in enumerate(at))) < 0.2 * count**3 / 12
