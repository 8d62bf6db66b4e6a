"""The corpus queries over a small table set: one row for everything that they judge, and digests as plain Python gives them."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from solestat.llm import bit_sliced, jaccard_join, language_id, line_dedup, mixing, packing, quality, token_files, url_filter, vector_dedup
from solestat.llm.tokens import default_tokenizer

BLANKS = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def folder(tables):
    return f"{tables}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {row.doc_id: row.text or "" for row in sorted(rows)}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return {doc: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4") for doc, text in texts.items()}


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def test_near_copies(spark, folder, texts):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", lower(text))
        sets[doc] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    label = {doc: doc for doc in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {doc: new if x == old else x for doc, x in label.items()}
    found = jaccard_join.near_copies(spark, folder).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == [(doc, len(sets[doc]), label[doc]) for doc in texts]


def test_token_files(spark, folder, ids):
    found = token_files.token_file_digest(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    starts = np.cumsum([0, *map(len, ids.values())])
    assert sorted(map(tuple, found)) == [(doc, start, len(x), crc32(x.tobytes())) for (doc, x), start in zip(ids.items(), starts.tolist())]


def test_packed_documents(spark, folder, ids):
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for row in packing.packed_documents(spark, folder).collect():
        pieces[row.doc_id][row.piece] = row
        sequences[row.sequence_id].append((row.offset, row.length))
    assert set(pieces) == set(ids)
    for doc, x in ids.items():
        rows = [pieces[doc][k] for k in range(len(pieces[doc]))]
        assert [row.start for row in rows] == np.cumsum([0, *[row.length for row in rows]])[:-1].tolist()
        assert sum(row.length for row in rows) == len(x) and (len(x) > 1024 or len(rows) == 1)
        assert all(row.length == 1024 for row in rows[1:])
        assert all(row.ids_crc32 == crc32(x[row.start : row.start + row.length].tobytes()) for row in rows)
    for places in sequences.values():
        ends = np.cumsum([0, *[length for _, length in sorted(places)]])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 1024


def test_deduplicated_lines(spark, folder, texts):
    key = lambda line: lower(line.strip(BLANKS))
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    common = {k: max(docs) for k, docs in holders.items() if len(k) >= 40 and len(docs) >= 5}
    want = []
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if common.get(key(line), doc) == doc]
        want.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = line_dedup.deduplicated_lines(spark, folder).select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == want


def test_mixed_sources(spark, folder, texts):
    rows = mixing.mixed_sources(spark, folder).collect()
    assert {row.doc_id: row["size"] for row in rows} == {doc: len(re.findall(r"[^ \t-\r]+", text)) for doc, text in texts.items()}
    taken = Counter()
    for row in rows:
        assert 0 <= row.taken <= 3 * row["size"]
        taken[row.source_size, row.target] += row.taken
    assert all(abs(words - target) <= 0.02 * size + 1 for (size, target), words in taken.items())


def test_classified_documents(spark, folder, texts):
    for rows, remainder in (
        (language_id.document_languages(spark, folder).collect(), (4, 2)),
        (quality.document_quality(spark, folder).collect(), (3, 1)),
    ):
        assert {row.doc_id: row.held_out for row in rows} == {doc: crc32(str(doc).encode()) % remainder[0] == remainder[1] for doc in texts}
        assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
        if remainder == (3, 1):
            assert all(row.predicted == (row.score >= 0.5) for row in rows)


def test_judged_pages(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").count()
    rows = url_filter.judged_pages(spark, folder).collect()
    rules = {own + path: verdict for verdict, own, path in url_filter.RULES}
    assert len({row.page_id for row in rows}) == len(rows) == pages
    assert all(row.verdict == rules.get(row.rule, row.verdict) and row.verdict in ("allow", "block") for row in rows)


def test_vectors(spark, folder):
    rows = sorted(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect())
    ids, x = np.array([row[0] for row in rows]), np.array([row[1] for row in rows], np.float32).astype(float)
    scores = np.floor(256 * x).astype(int) @ np.floor(256 * x).astype(int).T
    want = set()
    for q in np.flatnonzero(ids % 50 == 0):
        order = [i for i in np.lexsort((ids, -scores[q])) if i != q][:5]
        want |= {(int(ids[q]), rank, int(ids[i]), int(scores[q, i])) for rank, i in enumerate(order, 1)}
    assert {tuple(row) for row in bit_sliced.best_matches(spark, folder).select("query_id", "rank", "vec_id", "score").collect()} == want
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = dict(zip(ids.tolist(), ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()))
    found = vector_dedup.near_vectors(spark, folder).collect()
    assert {row.vec_id: row.n_links for row in found} == links
    assert all(row.kept == (row.vec_id == row.component_id) for row in found)
