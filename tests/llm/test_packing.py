"""Packing: every token once, no gaps, and no more sequences than piece-by-piece best fit."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from solestat.llm.packing import best_fit, pack_documents
from solestat.llm.tokens import default_tokenizer
from tests.llm.texts import SCHEMA, corpus


def one_by_one(lengths, capacity):
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, gap in enumerate(gaps) if gap >= length]
        if fits:
            gaps[min(fits, key=gaps.__getitem__)] -= length
        else:
            gaps.append(capacity - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(6))
def test_bulk_matching_needs_no_more_sequences(seed):
    draw = random.Random(seed)
    lengths = [draw.choice([1, 7, 30, draw.randint(1, 100)]) for _ in range(draw.choice([1, 50, 700]))]
    ranges = best_fit(Counter(lengths), 100)
    used: Counter = Counter()
    for rank, length in enumerate(sorted(lengths, reverse=True)):
        first_rank, first, offset = ranges[np.searchsorted(ranges[:, 0], rank, "right") - 1]
        sequence = first + rank - first_rank
        assert used[sequence] == offset
        used[sequence] += length
    assert max(used.values()) <= 100
    assert len(used) <= one_by_one(lengths, 100)


def test_sequences_hold_all_tokens_without_gaps(spark):
    rows = corpus() + [(7000, "twice", *[None] * 6), (7000, "twice", *[None] * 6), (None, "no id", *[None] * 6)]
    found = pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), default_tokenizer(), 2, 64).collect()
    tokenizer, want = Tokenizer.from_file(default_tokenizer()), []
    for doc, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        ends = list(range(len(ids), 0, -64))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            want.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
    assert Counter(tuple(row[:5]) for row in found) == Counter(want)
    at: Counter = Counter()
    for row in sorted(found, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == at[row.sequence_id]
        at[row.sequence_id] += row.length
    assert max(at.values()) <= 64
    assert len(at) <= one_by_one([row[3] for row in want], 64)


def test_an_empty_table_packs_to_nothing(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), default_tokenizer()).collect() == []
