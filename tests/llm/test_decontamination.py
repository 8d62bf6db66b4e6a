"""Benchmark passages in documents, against a plain search for every window at every word."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from solestat.llm import decontamination, text_hash
from solestat.llm.decontamination import benchmark_hits, contaminated_documents

DOCS = "doc_id bigint, text string, items int, hits string"
ITEMS = "item_id bigint, text string, n_words int"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, length=10):
    windows = {}
    for item, text, *_ in items:
        words = words_of(text)
        run = min(length, len(words))
        for k in range(len(words) - run + 1 if run else 0):
            windows.setdefault(tuple(words[k : k + run]), set()).add(None if item is None else str(item))
    sizes, want = {len(w) for w in windows}, []
    for doc, text, *_ in docs:
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if (items_ := windows.get(tuple(words[k : k + size]))) is not None:
                    hit |= set(range(k, k + size))
                    found |= items_
        want.append((doc, len(words), sorted(hit), sorted(found, key=lambda i: (i is not None, i))))
    return want


def result(found):
    return [
        (row.doc_id, row.n_words, [k for run in row.hits for k in range(run.first, run.last + 1)], row["items"])
        for row in found.collect()
    ]


def made_up(seed, short):
    """Items and documents of few different words, so that passages meet by chance, with copied passages among them."""
    draw = random.Random(seed)
    letters = ["a", "b", "B", "ä", "C3", "语", "é", "the", "The", "of"]
    marks = [" ", "  ", "\n", ", ", "-", "\x7f", "\x00"]
    text = lambda n: "".join(draw.choice(letters) + draw.choice(marks) for _ in range(n))
    sizes = [0, 1, 2, 4, 9, 10, 11, 30] if short else [10, 11, 12, 40]
    items = [(draw.choice([None, *range(90)]), text(draw.choice(sizes)), 1) for _ in range(25)]
    items += [(200, None, 1), (201, "", 1), (202, " ?! ", 1), items[3], (203, items[5][1], 1)]
    docs = [(0, None, 1, "m"), (1, "", 1, "m"), (2, "...", 1, "m"), (3, "a", 1, "m")]
    for i in range(4, 120):
        parts = [text(draw.choice([0, 1, 8, 60]))]
        for _ in range(draw.choice([0, 0, 1, 3])):
            parts += [draw.choice(items)[1] or "", text(draw.choice([0, 1, 30]))]
        docs.append((i, draw.choice(["", " "]).join(parts), 1, "m"))
    return docs + docs[5:9], items


@pytest.mark.parametrize("seed,short,part,piece", [(1, False, 1 << 23, 1 << 20), (2, True, 1 << 23, 300), (3, True, 150, 1 << 20)])
def test_hits_are_those_of_a_plain_search(spark, monkeypatch, seed, short, part, piece):
    monkeypatch.setattr(decontamination, "PART_BYTES", part)
    monkeypatch.setattr(decontamination, "STRIDE", 7 * seed)
    docs, items = made_up(seed, short)
    if piece < 1 << 20:  # many short runs of texts in place of one
        monkeypatch.setattr(decontamination, "pieces", lambda texts: whole_pieces(texts, piece))
    found = result(benchmark_hits(spark.createDataFrame(docs, DOCS).coalesce(2), spark.createDataFrame(items, ITEMS)))
    want = expected(docs, items)
    assert sum(bool(hits) for _, _, hits, _ in want) > 20
    order = lambda row: (row[0], str(row))
    assert sorted(found, key=order) == sorted(want, key=order)


def whole_pieces(texts, size):
    for at in range(0, len(texts), 3):
        for start, data, bounds in text_hash.pieces(texts.slice(at, 3)):
            yield at + start, data, bounds


def test_a_long_text_is_searched_to_its_end(spark):
    item = " ".join(f"word{i}" for i in range(12))
    text = "filler words, " * 400_000 + item + " end " * 100_000
    (row,) = result(benchmark_hits(spark.createDataFrame([(1, text, 0, "")], DOCS), spark.createDataFrame([(7, item, 0)], ITEMS)))
    assert row == (1, 900_012, list(range(800_000, 800_012)), ["7"])


def test_word_hashes_do_not_depend_on_where_a_long_text_is_cut(monkeypatch):
    data = np.frombuffer(" ".join(["one", "two two", "x" * 5000, "é"] * 300).encode(), np.uint8)
    bounds = np.array([0, 7, 7, len(data)])
    whole = text_hash.word_hashes(data, bounds)
    monkeypatch.setattr(text_hash, "PIECE_BYTES", 1000)
    for a, b in zip(whole, text_hash.word_hashes(data, bounds)):
        assert (a == b).all()


@pytest.mark.parametrize("docs,items", [([], []), ([], [(1, "a", 0)]), ([(1, "a b", 0, "")], [])])
def test_empty_tables(spark, docs, items):
    found = result(benchmark_hits(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)))
    assert found == [(doc, 2, [], []) for doc, *_ in docs]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_documents_of_the_tables(spark, tables, folder):
    docs, items = (
        [tuple(row) for row in spark.read.parquet(f"{tables}/{folder}/{name}.parquet").select(key, "text").collect()]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    want = [
        (doc, n, len(hit), len(found), hashlib.sha256(",".join(i for i in found if i is not None).encode()).hexdigest(), bool(hit))
        for doc, n, hit, found in expected(docs, items)
    ]
    found = [tuple(row) for row in contaminated_documents(spark, f"{tables}/{folder}").collect()]
    assert sorted(found) == sorted(want) and any(row[-1] for row in want)
