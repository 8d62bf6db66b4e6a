"""Hashes of the words of many texts at once, with numpy over the texts' bytes.

A word is a run of bytes other than space and tab to carriage return, and
``A``-``Z`` count as ``a``-``z`` unless asked otherwise. Works on the Arrow
string columns that ``mapInArrow`` hands out, without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in pieces of about so many bytes, so that the arrays stay small; one text is never cut.
PIECE_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` modulo 2**64 for i below ``n``."""

    def series(base: int) -> np.ndarray:
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)

    return series(BASE), series(pow(BASE, -1, 1 << 64))


def pieces(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, bounds of the texts in them) for runs of whole texts of about ``size`` bytes; null texts are empty."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, data[bounds[at] : bounds[end]], bounds[at : end + 1] - bounds[at]
        at = end


def word_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and its last byte."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]  # a word also ends where its text does
    first[starts] = inside[starts]
    last[starts[1:] - 1] = inside[starts[1:] - 1]
    return np.flatnonzero(first), np.flatnonzero(last)


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, bounds of the texts in them)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    first, last = word_places(data, bounds)
    found, values, at = np.empty(len(first), np.uint64), byte_values(fold_case), 0
    while at < len(first):  # words of about PIECE_BYTES at a time, also within one long text
        end = max(at + 1, int(np.searchsorted(last, first[at] + PIECE_BYTES)))
        low, high = int(first[at]), int(last[end - 1]) + 1
        up, down = powers(max(PIECE_BYTES * 2, 1 << (high - low).bit_length()))
        sums = np.cumsum(values[data[low:high]] * up[: high - low])
        starts = first[at:end] - low
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        found[at:end] = mixed((sums[last[at:end] - low] - before) * down[starts])
        at = end
    return found, np.searchsorted(first, bounds)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of one text; of the whole text if it has fewer."""
    if not len(words):
        return words
    run = min(size, len(words))
    total = np.full(len(words) - run + 1, run, np.uint64)
    for k in range(run):
        total += words[k : len(words) - run + 1 + k] * np.uint64((BASE * (2 * k + 3)) & (2**64 - 1))
    return np.unique(mixed(total))
