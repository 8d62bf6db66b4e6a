"""The corpus pipeline on a small corpus with odd rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.texts import SCHEMA, corpus


def test_each_stage_hands_on_documents(spark):
    line = "this line of more than forty letters is in many documents"
    rows = corpus(6, 60)
    rows += [(8000 + i, f"{line}\nown words {i} {'abc' * i}", "en", "a", 1, "m", "b", 1) for i in range(8)]
    rows += [(9000, "twice the same words", "en", "a", 1, "m", "b", 1)] * 2
    docs, kept = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), name)
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == list(corpus_pipeline.COLUMNS)
    worded = {row[0] for row in rows if any(map(str.isalpha, row[1] or ""))}
    assert {row.doc_id for row in kept["language"]} == {row.doc_id for row in kept["lines"]} == worded
    assert all(row.lang for row in kept["language"])
    assert [row.doc_id for row in kept["lines"] if line in row.text] == [8007]
    unique = Counter(row.doc_id for row in kept["near_copies"])
    assert max(unique.values()) == 1 and 9000 in unique and len(unique) < len(worded)
    assert {row.doc_id for row in kept["mixture"]} <= set(unique)
    assert {row.doc_id for row in kept["packing"]} == {row.doc_id for row in kept["mixture"]}


def test_only_copies_are_dropped_as_near_copies(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(50)) for name in "abc")
    texts = [(1, one), (2, one + " more"), (2, two), (2, three), (2, three), (3, two), (None, one), (None, two)]
    docs = spark.createDataFrame([(i, text, "en", "a", len(text), "m", "b", 1) for i, text in texts], SCHEMA)
    kept = Counter((row.doc_id, row.text) for row in corpus_pipeline.drop_near_copies(spark, docs, "").collect())
    assert kept[1, one] == kept[2, three] == kept[None, one] == kept[None, two] == 1
    assert kept[2, two] + kept[3, two] == 1
    assert sum(kept.values()) == 5


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, ""), name)
        assert docs.count() == 0


def test_near_copies_are_dropped_without_a_shuffle_of_all_texts(spark):
    rows = [(i, f"{i} a text of its own {i * i}", "en", "web", 20) for i in range(20)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1, plan  # that of rows that share an id
    assert sorted(map(tuple, kept.collect())) == sorted(rows)
