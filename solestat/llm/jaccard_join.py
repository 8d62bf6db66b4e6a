"""Join documents whose sets of word n-grams overlap, by T-occurrence search over inverted lists.

Two texts are linked when ``100 * |A & B| >= percent * |A | B|`` for their
sets of ``words``-word shingles. The join runs in three steps:

1. *Copies.* Documents with equal sets are one class from here on.
2. *Blocks.* Texts that can link must meet. Shingle hashes are cut into more
   ranges than a linked pair of that size can have differing shingles, so the
   pair has at least one range in common in full, and documents that share
   the contents of a range get into one block. A passage that many documents
   quote does not bring them together, since it falls into all ranges.
3. *Search.* Inside a block each document looks for the others that share at
   least T shingles, the number that the threshold asks for. Its longest
   inverted lists are set aside (DivideSkip); the short ones are merged and
   counted, and only documents that can still reach T are looked up in the
   long ones by binary search. A block that has become one component needs no
   further searches, so a group of n near copies costs about n steps, not n*n.

A block too large for a task is dealt to tasks by pairs of its parts; nothing
is sampled or capped.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solestat.functions.graph import connected_components
from solestat.llm.text_hash import mixed, pieces, shingles, word_hashes
from solestat.session import stored

#: A block with more shingles is split into parts of this size, and searched by pairs of them.
PART_SHINGLES = 1_000_000

#: Small blocks are searched together until they have so many shingles.
HELD_SHINGLES = 100_000


def size_classes(percent: int, largest: int) -> list[tuple[int, int]]:
    """(smallest size, differences) of the classes of set sizes.

    A linked pair is in one class or in two adjacent ones, and differs in at
    most so many shingles as the class of its larger set says.
    """
    found, low = [], 1
    while low <= largest:
        high = low * 100 // percent
        found.append((low, 2 * high * (100 - percent) // (100 + percent)))
        low = high + 1
    return found


def signatures(grams: np.ndarray, percent: int, classes: list[tuple[int, int]]) -> np.ndarray:
    """Hashes of the contents of ranges of one sorted set, for its own size class and the next one.

    There are a quarter more ranges than differences in a class. A set and the largest one of the
    class that it can link with have at most ``own`` differences, so at most ``own`` ranges of it differ. If it leaves
    out its smallest ranges but for ``own + 1``, the largest one in common with a partner is still there, in both sets.
    Larger ranges are rarely equal by chance, or because of a phrase that many documents use.
    """
    n, out = len(grams), []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams ^ np.uint64(0x5BD1E995)))])
    at_home = bisect_right(classes, (n, 1 << 60)) - 1
    for k in (at_home, at_home + 1):
        low, differences = classes[k]
        if not n or low > n * 100 // percent or not differences:  # without differences, only equal sets link
            continue
        largest = min(n * 100 // percent, classes[k + 1][0] - 1)
        own = min(differences, (n + largest) * (100 - percent) // (100 + percent))
        ranges = differences * 5 // 4 + 3
        edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)
        at = np.concatenate([[0], np.searchsorted(grams, edges), [n]])
        marks = mixed(sums[at[1:]] - sums[at[:-1]] + np.arange(ranges, dtype=np.uint64) + np.uint64(k << 32))
        order = np.minimum(np.diff(at), 65535).astype(np.uint64) << np.uint64(48) | marks >> np.uint64(16)
        out.append(marks[np.argpartition(order, ranges - own - 1)[ranges - own - 1 :]])
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, key): ``key`` is equal for equal sets, and null for a text without words."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for _, data, bounds in pieces(batch.column(1)):
                hashes, at = word_hashes(data, bounds)
                for a, b in zip(at[:-1], at[1:]):
                    grams = shingles(hashes[a:b], words)
                    sizes.append(len(grams))
                    keys.append(grams.sum().tobytes() + np.bitwise_xor.reduce(mixed(grams)).tobytes() if b > a else None)
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary())],
                ["doc_id", "n_shingles", "key"],
            )

    return documents.select("doc_id", "text").mapInArrow(sets, "doc_id bigint, n_shingles bigint, key binary")


def candidate_links(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links that connect, directly or not, all documents with the contents of a range in common.

    Equal signatures within one batch of rows are linked at once and sent on as
    one row, so a large group of copies reaches the shuffle as a row per batch.
    """

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = size_classes(percent, 1 << 40)
        for batch in batches:
            ids, found, counts = batch.column(0).to_numpy(zero_copy_only=False), [], []
            for _, data, bounds in pieces(batch.column(1)):
                hashes, at = word_hashes(data, bounds)
                for a, b in zip(at[:-1], at[1:]):
                    found.append(signatures(shingles(hashes[a:b], words), percent, classes))
                    counts.append(len(found[-1]))
            if not found:
                continue
            owner = np.repeat(ids, counts)
            marks, first, which = np.unique(np.concatenate(found), return_index=True, return_inverse=True)
            heads = owner[first]
            links = np.unique(np.stack([owner, heads[which]], 1)[owner != heads[which]], axis=0)
            order = np.argsort(heads, kind="stable")  # rows like the one before them take less room in the shuffle
            alone = np.arange(len(heads) + len(links)) < len(heads)
            yield pa.record_batch(
                [
                    pa.array(np.concatenate([marks[order], mixed(links[:, 0].astype(np.uint64))]).view(np.int64)),
                    pa.array(np.concatenate([heads[order], links[:, 0]]).astype(np.int64)),
                    pa.array(np.concatenate([heads[order], links[:, 1]]).astype(np.int64), mask=alone),
                ],
                ["mark", "a", "b"],
            )

    known = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    rows = known.mapInArrow(marks, "mark bigint, a bigint, b bigint")
    return rows.selectExpr("a", "coalesce(b, min(if(b is null, a, null)) over (partition by mark)) as b").where("a != b").distinct()


class Block:
    """Inverted lists of the shingles of some documents, and the search in them."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        _, self.list_of, self.lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # one ascending array of list * documents + document is all the lists, each sorted, one after the other
        self.entries = np.sort(self.list_of * len(sets) + np.repeat(np.arange(len(sets)), self.sizes))
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)])

    def partners(self, q: int) -> np.ndarray:
        """The documents linked with document ``q``, itself included."""
        n, docs, percent = int(self.sizes[q]), len(self.sizes), self.percent
        lists = self.list_of[self.bounds[q] : self.bounds[q + 1]]
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        least = -(-percent * n // 100)  # shared with the smallest set that can link
        aside = min(least - 1, n - max(1, n - least + 1 + n // 50))
        short, long = lists[: n - aside], lists[n - aside :]
        lengths = self.lengths[short]
        at = np.repeat(self.starts[short] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        found, shared = np.unique(self.entries[at] % docs, return_counts=True)
        needed = -(-percent * (n + self.sizes[found]) // (100 + percent))
        open_ = shared + len(long) >= needed
        found, shared, needed = found[open_], shared[open_], needed[open_]
        for some in np.array_split(long, max(1, len(long) * len(found) // 1_000_000)):
            wanted = (some[:, None] * docs + found[None, :]).ravel()
            hit = self.entries[np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)] == wanted
            shared = shared + hit.reshape(len(some), len(found)).sum(0)
        return found[shared >= needed]

    def components(self, members: np.ndarray) -> np.ndarray:
        """A label for each of the documents ``members``, equal for those connected by links among them.

        Ends when the documents that haven't searched are in one component: a
        link to any other has been found from its other end.
        """
        labels = np.arange(len(members))
        waiting = np.ones(len(members), bool)
        place = np.full(len(self.sizes), -1)
        place[members] = labels
        while True:
            left = np.flatnonzero(waiting)
            if not len(left):
                return labels
            groups, counts = np.unique(labels[left], return_counts=True)
            if len(groups) == 1:
                return labels
            q = left[labels[left] != groups[np.argmax(counts)]][0]
            waiting[q] = False
            linked = place[self.partners(members[q])]
            joined = np.unique(labels[linked[linked >= 0]])
            if len(joined) > 1:
                labels[np.isin(labels, joined)] = joined[0]


def search(members: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links that connect what the search finds within each ``block`` of (block, doc_id, text)."""

    def found(ids: list[int], sets: list[np.ndarray], blocks: list[str]) -> pa.RecordBatch:
        a, b = [], []
        if ids:
            index, ids, names = Block(sets, percent), np.array(ids), np.array(blocks)
            edges = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1], [True]]))
            for start, end in zip(edges[:-1], edges[1:]):
                labels = index.components(np.arange(start, end))
                a.append(ids[start:end])
                b.append(ids[start:end][labels])
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b))
        return pa.record_batch([pa.array(a[a != b], pa.int64()), pa.array(b[a != b], pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, blocks, held = [], [], [], 0
        for batch in batches:
            names, docs, row = batch.column(0).to_pylist(), batch.column(1).to_pylist(), 0
            for _, data, bounds in pieces(batch.column(2)):
                hashes, at = word_hashes(data, bounds)
                for a, b in zip(at[:-1], at[1:]):
                    if held >= HELD_SHINGLES and names[row] != blocks[-1]:
                        yield found(ids, sets, blocks)
                        ids, sets, blocks, held = [], [], [], 0
                    grams = shingles(hashes[a:b], words)
                    ids.append(docs[row]), sets.append(grams), blocks.append(names[row])
                    held, row = held + len(grams), row + 1
        yield found(ids, sets, blocks)

    dealt = members.select("block", "doc_id", "text").repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(run, "a bigint, b bigint")


def jaccard_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document with the size of its shingle set and its group of near copies.

    ``documents`` needs ``doc_id`` (BIGINT) and ``text``; other columns are
    ignored. Returns (doc_id, n_shingles, component_id), one row per input
    row: ``component_id`` is the smallest doc_id that can be reached by links.
    Words are lower-cased in ``A``-``Z``; a text with fewer than ``words``
    words has itself as its only shingle. Null texts and texts without words
    have no shingle and link with nothing, and a null doc_id stays null. Rows
    that share a doc_id are one document to the links. An empty table gives
    an empty result.
    """
    sets = stored(shingle_sets(documents, words), "shingle-sets")
    keyed = sets.where("key is not null and doc_id is not null")
    first = stored(keyed.groupBy("key").agg(F.min("doc_id").alias("first")), "equal-sets")
    same = stored(sets.join(first, "key", "left"), "documents-by-set")

    links = candidate_links(documents, words, percent)
    to_first = same.where("first is not null").select("doc_id", "first").distinct()
    for end in ("a", "b"):
        links = links.join(to_first.withColumnsRenamed({"doc_id": end, "first": f"first_{end}"}), end)
    near = connected_components(links.where("first_a != first_b"), "first_a", "first_b")

    sized = near.withColumnRenamed("node", "doc_id").join(sets.select("doc_id", "n_shingles"), "doc_id")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"))
    parts = stored(parts.where("parts > 1"), "large-blocks")  # few, and Spark knows it: no shuffle by component
    # a block of several parts is searched once for each two of them
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    members = (
        near.withColumnRenamed("node", "doc_id")
        .join(parts, "component", "left")
        .fillna(1, "parts")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
        .selectExpr("doc_id", "concat_ws('-', component, least(part, other), greatest(part, other)) as block")
    )
    texts = documents.select("doc_id", "text").join(members.hint("shuffle_hash"), "doc_id")
    groups = connected_components(search(texts, words, percent), "a", "b").withColumnRenamed("node", "first")
    return same.join(groups, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")
    )


def near_copies(spark, folder: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their three-word shingles."""
    return jaccard_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
