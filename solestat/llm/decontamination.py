"""Find the passages of a benchmark that documents repeat, by Wu-Manber search over words.

A window is a run of words of a benchmark item, and all windows of one length are searched together.
Blocks of two words decide how far the search moves on: a table holds for each block how many words
must follow before a window can end, so most places are skipped without being looked at. Where a window
may end, the hash of its last and first blocks selects the windows to test, and
their words are compared with the document's, byte for byte.

Each run of texts is searched from many places at once, all of which move on in the same numpy steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solestat.llm.text_hash import mixed, pieces, word_hashes, word_places
from solestat.session import stored

#: Documents are searched for about so many bytes of benchmark texts at a time.
PART_BYTES = 8 << 20

#: Words between two places where the search starts.
STRIDE = 256

#: Lower-case letters, digits and all bytes beyond ASCII stay; everything else separates words.
FOLDED = np.full(256, 0x20, np.uint8)
for low, high in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    FOLDED[low : high + 1] = np.arange(low, high + 1)
FOLDED[0x41:0x5B] = FOLDED[0x61:0x7B]

HITS = "array<struct<first: bigint, last: bigint>>"


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + length - 1`` of every pair, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Words:
    """The words of some texts: their hashes, their places in the texts' bytes, and where each text begins."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data = FOLDED[data]
        self.hashes, self.bounds = word_hashes(self.data, bounds, fold_case=False)
        self.first, self.last = word_places(self.data, bounds)

    def equal(self, mine: np.ndarray, other: Words, theirs: np.ndarray) -> np.ndarray:
        """Whether the words ``mine`` are the words ``theirs`` of ``other``."""
        lengths = self.last[mine] - self.first[mine] + 1
        same = lengths == other.last[theirs] - other.first[theirs] + 1
        at, lengths = np.flatnonzero(same), lengths[same]
        differs = self.data[spread(self.first[mine[at]], lengths)] != other.data[spread(other.first[theirs[at]], lengths)]
        same[np.repeat(at, lengths)[differs]] = False
        return same


def block(hashes: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` (one or two) words that end at ``ends``."""
    return mixed(hashes[ends] if size == 1 else hashes[ends] + mixed(hashes[ends - 1]))


class Windows:
    """All different windows of ``length`` words, ready to be searched for."""

    def __init__(self, words: Words, starts: np.ndarray, items: np.ndarray, length: int):
        self.words, self.length, self.size = words, length, min(2, length)
        runs = words.hashes[starts[:, None] + np.arange(length)]
        _, first, which = np.unique(runs, axis=0, return_index=True, return_inverse=True)
        order = np.argsort(which.ravel(), kind="stable")
        self.items, self.ends = items[order], np.cumsum(np.bincount(which.ravel()))
        self.starts = starts[first]

        self.bits = max(10, int(8 * len(self.starts)).bit_length())
        self.shifts = np.full(1 << self.bits, length - self.size + 1, np.uint16)
        for back in range(length - self.size, -1, -1):  # smaller shifts replace larger ones
            self.shifts[self.slot(block(words.hashes, self.starts + length - 1 - back, self.size))] = back
        keys = self.keys(words.hashes, self.starts + length - 1)
        self.bucket = np.argsort(keys, kind="stable")
        self.sorted = keys[self.bucket]

    def slot(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks >> np.uint64(64 - self.bits)).astype(np.int64)

    def keys(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the last and the first block of the windows that end at ``ends``."""
        return mixed(block(hashes, ends, self.size)) + block(hashes, ends - self.length + self.size, self.size)

    def possible_ends(self, hashes: np.ndarray) -> np.ndarray:
        found, at = [], np.arange(self.length - 1, len(hashes), STRIDE)
        until = np.minimum(at + STRIDE, len(hashes))
        while len(at):
            shift = self.shifts[self.slot(block(hashes, at, self.size))]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            inside = at < until
            at, until = at[inside], until[inside]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def search(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every occurrence within one of the texts."""
        ends = self.possible_ends(text.hashes)
        owner = np.searchsorted(text.bounds, [ends - self.length + 1, ends], "right")
        ends = ends[owner[0] == owner[1]]
        keys = self.keys(text.hashes, ends)
        low, high = (np.searchsorted(self.sorted, keys, side) for side in ("left", "right"))
        first = np.repeat(ends - self.length + 1, high - low)
        window = self.bucket[spread(low, high - low)]
        for k in range(self.length):
            same = text.hashes[first + k] == self.words.hashes[self.starts[window] + k]
            first, window = first[same], window[same]
        # windows overlap, so their words are compared once for each place in the item
        pairs = np.stack([first, self.starts[window]], 1)[:, None] + np.arange(self.length)[:, None]
        pairs, which = np.unique(pairs.reshape(-1, 2), axis=0, return_inverse=True)
        same = text.equal(pairs[:, 0], self.words, pairs[:, 1])[which.ravel()].reshape(-1, self.length).all(1)
        return first[same], window[same]


class Benchmark:
    """The windows of some benchmark items; an item with fewer words than ``length`` is one window."""

    def __init__(self, ids: list, texts: list[str | None], length: int):
        self.ids, self.windows = np.array([None if i is None else str(i) for i in ids], object), []
        data = [(text or "").encode() for text in texts]
        words = Words(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        counts = np.diff(words.bounds)
        lengths = np.minimum(counts, length)
        for run in np.unique(lengths[lengths > 0]).tolist():
            items = np.flatnonzero(lengths == run)
            windows = counts[items] - run + 1
            self.windows.append(Windows(words, spread(words.bounds[items], windows), np.repeat(items, windows), run))

    def search(self, text: Words, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of a text and an item that occurs in it; occurrences begin and end in ``change``."""
        found = [np.zeros((0, 2), np.int64)]
        for windows in self.windows:
            first, window = windows.search(text)
            np.add.at(change, first, 1)
            np.add.at(change, first + windows.length, -1)
            pairs = np.unique(np.stack([np.searchsorted(text.bounds, first, "right") - 1, window], 1), axis=0)
            ends = windows.ends[pairs[:, 1]]
            counts = ends - np.where(pairs[:, 1] > 0, windows.ends[pairs[:, 1] - 1], 0)
            found.append(np.stack([np.repeat(pairs[:, 0], counts), windows.items[spread(ends - counts, counts)]], 1))
        texts, items = np.unique(np.concatenate(found), axis=0).T
        return texts, items


def benchmark_parts(benchmark: DataFrame, length: int) -> Iterator[Benchmark]:
    ids, texts, held = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id), texts.append(row.text)
        held += len(row.text or "")
        if held >= PART_BYTES:
            yield Benchmark(ids, texts, length)
            ids, texts, held = [], [], 0
    yield Benchmark(ids, texts, length)


def runs(hit: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, last word) of each run of hit words, counted within the text."""
    edge = hit.copy()
    edge[1:] &= ~hit[:-1]
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    edge[starts] = hit[starts]
    first = np.flatnonzero(edge)
    edge = hit.copy()
    edge[:-1] &= ~hit[1:]
    edge[starts[1:] - 1] = hit[starts[1:] - 1]
    last = np.flatnonzero(edge)
    text = np.searchsorted(bounds, first, "right") - 1
    return text, first - bounds[text], last - bounds[text]


def search(held):
    """Add to each row what its text has in common with the benchmark that all tasks hold."""

    def lists(owner: np.ndarray, count: int, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32()), values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = held.value
        for batch in batches:
            for at, data, bounds in pieces(batch.column("text")):
                text, rows = Words(data, bounds), batch.slice(at, len(bounds) - 1)
                change = np.zeros(len(text.hashes) + 1, np.int64)
                earlier, owner = pc.list_flatten(rows.column("hits")), pc.list_parent_indices(rows.column("hits")).to_numpy()
                for end, step in (("first", 1), ("last", -1)):
                    np.add.at(change, text.bounds[owner] + earlier.field(end).to_numpy() + (end == "last"), step)
                texts, items = benchmark.search(text, change)
                owner, first, last = runs(np.cumsum(change[:-1]) > 0, text.bounds)
                hits = pa.StructArray.from_arrays([pa.array(first), pa.array(last)], ["first", "last"])
                found = {
                    "n_words": pa.array(np.diff(text.bounds)),
                    "hits": lists(owner, len(rows), hits),
                    "found": lists(texts, len(rows), pa.array(benchmark.ids[items], pa.string())),
                }
                kept = {name: rows.column(name) for name in ("doc_id", "text", "items")}
                yield pa.record_batch(kept | found)

    return run


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """(doc_id, text, n_words, hits, items) for every row of ``documents``: what its text has in common with ``benchmark``.

    ``documents`` has ``doc_id`` (BIGINT) and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are ignored. A word
    is a run of digits, letters ``a``-``z`` and characters beyond ASCII; ``A``-``Z`` count as ``a``-``z``. A window is ``length`` words of
    an item in a row; an item with fewer words is one window, and one without words has none.

    ``hits`` has the first and last word (from 0) of each run of words within occurrences of windows, ascending;
    ``items`` the item_ids of these windows as strings, sorted, each once, with null for items without an id. Null texts have no words.
    Each repeated row has its own result. An empty ``documents`` gives an empty result, and an empty ``benchmark`` no hits.

    A benchmark of more than ``PART_BYTES`` is searched for in parts of that size, one after the other.
    """
    spark = documents.sparkSession
    none = {"hits": F.array().cast(HITS), "items": F.array().cast("array<string>")}
    found = documents.select("doc_id", "text").withColumns(none)
    schema = f"doc_id bigint, text string, items array<string>, n_words bigint, hits {HITS}, found array<string>"
    for number, part in enumerate(benchmark_parts(benchmark, length)):
        if number:
            found = stored(found, "benchmark-hits")
        found = found.mapInArrow(search(spark.sparkContext.broadcast(part)), schema)
        found = found.withColumn("items", F.array_union("items", "found")).drop("found")
    return found.select("doc_id", "text", "n_words", "hits", F.sort_array("items").alias("items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of ``documents`` lies in ten-word passages of ``benchmark``, and a digest of the items they are from."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, run: n + run["last"] - run["first"] + 1)
    found = benchmark_hits(documents, benchmark).withColumn("n_hit", hit)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
