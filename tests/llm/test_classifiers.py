"""Language and quality models: accuracy on texts they haven't seen, and odd rows."""

from __future__ import annotations

import random

import pyarrow as pa
import pyspark.sql.functions as F
import pytest

from solestat.llm.language_id import held_out, identify, language_model
from solestat.llm.quality import ngrams, quality_model, score_quality

SCHEMA = "doc_id bigint, text string, lang string, source string, score string, lang_pred int"
SYLLABLES = {"aa": "the ing and tion er", "bb": "die ung sch ein keit", "cc": "él ción que os ñar", "dd": "но ста про ние ова"}


def texts(count, seed):
    """Made-up prose of four made-up languages; every third text is spoiled with marks."""
    draw = random.Random(seed)
    for i in range(count):
        lang = draw.choice(sorted(SYLLABLES))
        words = ["".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 3))) for _ in range(draw.randint(5, 80))]
        good = i % 3 > 0
        yield i, " ".join(words if good else [w + "##" for w in words]), lang, good


def test_languages_of_unseen_texts(spark):
    rows = [(i, text, lang, "s", "x", 1) for i, text, lang, _ in texts(400, 1)]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 !?\n", "aa"), (1003, "the and", None), (1004, "語", None)]
    documents = spark.createDataFrame(rows + [(*row, "s", "x", 1) for row in odd], SCHEMA)
    found = identify(documents.drop("lang"), language_model(documents, ~held_out(4, 2), 50)).collect()
    by_id = {row.doc_id: row for row in found}
    assert len(found) == len(by_id) == 405
    assert [by_id[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert by_id[1003].lang_pred == "aa" and by_id[1004].lang_pred in SYLLABLES
    assert all(0 <= row.score <= 1 for row in found)
    unseen = [row for row in documents.where(held_out(4, 2)).collect() if row.doc_id < 1000]
    assert sum(by_id[row.doc_id].lang_pred == row.lang for row in unseen) >= 0.98 * len(unseen) > 50


def test_quality_of_unseen_texts(spark):
    made = list(texts(500, 2))
    documents = spark.createDataFrame([(i, t, lang, "s", "x", 1) for i, t, lang, _ in made] + [(999, None, *[None] * 4)], SCHEMA)
    labels = [(i, int(good)) for i, _, _, good in made] + [(0, None), (1, 7), (5000, 1)]
    model = quality_model(documents, spark.createDataFrame(labels, "doc_id bigint, quality int"), ~held_out(3, 1))
    found = {row.doc_id: row.score for row in score_quality(documents, model).collect()}
    assert len(found) == 501 and all(0 <= score <= 1 for score in found.values())
    good = {i: good for i, _, _, good in made}
    unseen = [row.doc_id for row in documents.where(held_out(3, 1)).collect() if row.doc_id < 999]
    assert sum((found[i] >= 0.5) == good[i] for i in unseen) >= 0.97 * len(unseen) > 100


@pytest.mark.parametrize("rows", [[], [(1, "some words", None, None, None, None)]])
def test_nothing_to_learn_from(spark, rows):
    documents = spark.createDataFrame(rows, SCHEMA)
    assert [r.lang_pred for r in identify(documents, language_model(documents, F.lit(True))).collect()] == ["und"] * len(rows)
    model = quality_model(documents, spark.createDataFrame([], "doc_id bigint, quality int"), F.lit(True))
    assert [r.score for r in score_quality(documents, model).collect()] == [0.5] * len(rows)


def test_the_ngrams_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["ab", "I am here", "cd", "I am here", "", "x", "I am here"]
    ((buckets, at),) = ngrams(pa.array(texts))
    found = [buckets[a:b].tolist() for a, b in zip(at[:-1], at[1:])]
    ((alone, _),) = ngrams(pa.array(["I am here"]))
    assert found[1] == found[3] == found[6] == alone.tolist()
