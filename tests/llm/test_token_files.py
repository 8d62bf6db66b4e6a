"""Token files: the encoder against the tokenizer itself, boundaries, and a round trip of whole tables."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from solestat.llm import token_files, tokens
from solestat.llm.token_files import Monotone, read_tokens, write_tokens
from solestat.llm.tokens import Encoder, default_tokenizer
from solestat.session import fresh_dir
from tests.llm.texts import SCHEMA, corpus

ENCODER = Encoder(default_tokenizer(), kept_words=50)
PARTS = [" ", "  ", "\n", "\t", "\x1c", "\x85", "　", "the", "Été", "don't", "it's,", "x1", "語", "!", "<|endoftext|>", "²", "Ġa"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS)).map("".join) | st.text(), max_size=5))
def test_ids_by_word_are_those_of_the_whole_text(texts):
    assert ENCODER.encode(texts) == ENCODER.whole(texts)


def test_kept_words_stay_bounded_however_many_texts_come():
    encoder = Encoder(default_tokenizer(), kept_words=50)
    for i in range(30):
        texts = [" ".join(["the", *(f"w{i}x{j}" for j in range(20))]), "the " + "?!" * i]
        assert encoder.encode(texts) == encoder.whole(texts)
        assert len(encoder.words) <= 50 and len(encoder.marks) <= 50


def test_a_column_is_encoded_in_runs_of_few_texts(monkeypatch):
    asked, encode = [], ENCODER.encode
    monkeypatch.setattr(ENCODER, "encode", lambda texts: asked.append(len(texts)) or encode(texts))
    monkeypatch.setattr(tokens, "RUN_BYTES", 100)
    texts = ["not in the slice", None, *(f"text {i} of some twenty bytes" for i in range(40)), "", "long " * 99]
    found = list(ENCODER.encode_column(pa.array(texts).slice(1)))
    assert found == ENCODER.whole([text or "" for text in texts[1:]])
    assert len(asked) > 10 and max(asked) <= 5


@pytest.mark.parametrize("top", [0, 1, 1000, 10**12, 2**63])
@pytest.mark.parametrize("count", [0, 1, 700, 5000])
def test_monotone_sequences_round_trip_in_little_space(top, count):
    values = np.sort(np.random.default_rng(count).integers(0, top, count, np.uint64, endpoint=True))
    packed = Monotone.of(values).to_bytes()
    found = Monotone.from_bytes(packed)
    assert found.values(0, count).tolist() == values.tolist()
    assert found.values(count // 3, count // 2).tolist() == values[count // 3 : count // 2].tolist()
    assert [found[i] for i in range(0, count, 97)] == values[::97].tolist()
    assert len(packed) * 8 <= count * (3.2 + np.log2(1 + top / max(1, count))) + 1500


@pytest.mark.parametrize("run_bytes", [token_files.RUN_BYTES, 400])
def test_files_hold_every_document_in_order(spark, monkeypatch, run_bytes):
    monkeypatch.setattr(token_files, "RUN_BYTES", run_bytes)
    rows = corpus() + [(7000, "twice", *[None] * 6), (7000, "twice", *[None] * 6), (None, "no id", *[None] * 6)]
    path = fresh_dir(spark, "test-tokens")
    write_tokens(spark.createDataFrame(rows, SCHEMA).repartition(4), path, default_tokenizer(), end_id=2)
    found = sorted(read_tokens(spark, path).collect(), key=lambda row: row.start)
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    start = 0
    assert len(found) == len(rows)
    for got, row in zip(found, rows):
        ids = ENCODER.tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2]
        assert (got.doc_id, got.start, got.n_tokens) == (row[0], start, len(ids))
        assert zlib.crc32(got.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_an_empty_table_has_no_files(spark):
    path = fresh_dir(spark, "test-tokens")
    assert write_tokens(spark.createDataFrame([], SCHEMA), path, default_tokenizer(), end_id=2).count() == 0
    assert read_tokens(spark, path).count() == 0
