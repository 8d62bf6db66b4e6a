"""A cuckoo filter over 64-bit keys, filled and asked for whole arrays at a time."""

from __future__ import annotations

import numpy as np

from solestat.llm.text_hash import mixed

SLOTS = 4


class CuckooFilter:
    """Says of a key that it isn't in the set, or that it probably is; keys can be taken out again.

    A key is kept as a 16-bit fingerprint in one of two buckets of four slots.
    Each bucket follows from the other one and the fingerprint, so a fingerprint
    can be moved to make room without knowing its key.
    """

    def __init__(self, keys: int):
        self.table = np.zeros((1 << max(0, int(keys * 1.25 / SLOTS).bit_length()), SLOTS), "<u2")

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        made = cls(0)
        made.table = np.frombuffer(data, "<u2").reshape(-1, SLOTS).copy()
        return made

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mixed(keys.astype(np.int64).view(np.uint64))
        marks = (hashes >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
        return marks.astype(np.uint16), (hashes & np.uint64(len(self.table) - 1)).astype(np.int64)

    def other(self, marks: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (mixed(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys that aren't in the set. False if there is no room for all: then build a larger filter anew."""
        marks, buckets = self.places(keys)
        for turn in range(500):
            for _ in range(2):
                for slot in range(SLOTS):
                    free = np.flatnonzero(self.table[buckets, slot] == 0)
                    free = free[np.unique(buckets[free], return_index=True)[1]]
                    self.table[buckets[free], slot] = marks[free]
                    marks, buckets = np.delete(marks, free), np.delete(buckets, free)
                buckets = self.other(marks, buckets)
            if not len(marks):
                return True
            # both buckets are full: take the place of one fingerprint in each, which then looks for another
            moved, slot = np.unique(buckets, return_index=True)[1], turn % SLOTS
            marks[moved], self.table[buckets[moved], slot] = self.table[buckets[moved], slot], marks[moved]
            buckets[moved] = self.other(marks[moved], buckets[moved])
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that are in the set."""
        for mark, bucket in zip(*self.places(keys)):
            for at in (bucket, int(self.other(np.array([mark]), np.array([bucket]))[0])):
                held = np.flatnonzero(self.table[at] == mark)
                if len(held):
                    self.table[at, held[0]] = 0
                    break

    def __contains__(self, key: int) -> bool:
        return bool(self.holds(np.array([key]))[0])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        marks, buckets = self.places(keys)
        found = (self.table[buckets] == marks[:, None]).any(1)
        return found | (self.table[self.other(marks, buckets)] == marks[:, None]).any(1)
