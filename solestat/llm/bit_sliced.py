"""Exact top-k search by inner product of quantized vectors, on a bit-sliced index.

The index keeps, for a block of vectors, one bitmap for each bit of each
component. A query's scores of all vectors in a block are the sum of the bitmaps,
shifted by the bits of the query's components: bitmaps of equal weight are added three at a time into a
sum and a carry bitmap (full adders over 64 vectors at once), until one is left for each bit of
the scores. The best vectors are then read off from the most significant bitmap
down: those with the bit set come before all others. Where the last places are tied,
the smallest ids take them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solestat.llm.vector_dedup import matrix
from solestat.session import stored

#: Vectors and queries that meet in one task.
BLOCK, QUERIES = 16384, 512

#: So many lots of queries are held together while they meet a block.
LOTS = 16


def packed(values: np.ndarray) -> pa.Array:
    return pa.array([np.ascontiguousarray(values).tobytes()], pa.binary())


class Block:
    """Bitmaps of non-negative integers, and where the vectors' own values begin."""

    def __init__(self, ids: np.ndarray, base: int, slices: np.ndarray):
        self.ids, self.base, self.slices = ids, base, slices  # slices: component, bit, 64 vectors each
        places = np.zeros(slices.shape[2] * 64, np.uint8)
        places[: len(ids)] = 1
        self.all = np.packbits(places, bitorder="little").view(np.uint64)

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> Block:
        order = np.argsort(ids, kind="stable")
        ids, base = ids[order], int(values.min())
        above = (values[order] - base).T
        bits = max(1, int(above.max()).bit_length())
        rows = np.zeros((len(above), bits, -(-len(ids) // 64) * 64), np.uint8)
        for bit in range(bits):
            rows[:, bit, : len(ids)] = above >> bit & 1
        return cls(ids, base, np.packbits(rows, axis=2, bitorder="little").view(np.uint64))

    def sums(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bitmaps of the scores, least significant first, and what to add to the scores they spell."""
        bits = self.slices.shape[1]
        waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        size = np.abs(query)
        # a negative component counts how far the value is below the highest one: the inverted bitmaps
        flip = np.where(query < 0, np.uint64(2**64 - 1), np.uint64(0))
        for bit in range(int(size.max()).bit_length()):
            with_bit = np.flatnonzero(size >> bit & 1)
            turned = self.slices[with_bit] ^ flip[with_bit, None, None]
            for own in range(bits if len(with_bit) else 0):
                waiting[bit + own].append(turned[:, own])
        found, at = [], 0
        while waiting:
            rows = np.concatenate(waiting.pop(at, [np.zeros((1, len(self.all)), np.uint64)]))
            while len(rows) > 1:
                third = len(rows) // 3
                if third:
                    a, b, c = rows[:third], rows[third : 2 * third], rows[2 * third : 3 * third]
                    odd = a ^ b
                    waiting[at + 1].append(a & b | odd & c)
                    rows = np.concatenate([odd ^ c, rows[3 * third :]])
                else:
                    waiting[at + 1].append((rows[0] & rows[1])[None])
                    rows = (rows[0] ^ rows[1])[None]
            found.append(rows[0])
            at += 1
        return found, self.base * int(query.sum()) - int(size[query < 0].sum()) * (2**bits - 1)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, list[int]]:
        """Ids and scores of the ``k`` best vectors of the block, other than the query's own."""
        slices, shift = self.sums(query)
        tied, sure = self.all.copy(), np.zeros_like(self.all)
        for own in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            tied[own // 64] &= ~np.uint64(1 << own % 64)
        for rows in reversed(slices):
            above = sure | tied & rows
            count = int(np.bitwise_count(above).sum())
            if count <= k:
                sure, tied = above, tied & ~rows
            else:
                tied = tied & rows
            if count == k:
                break
        places = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
        if len(places) < k:
            rest = np.flatnonzero(np.unpackbits(tied.view(np.uint8), bitorder="little"))
            places = np.concatenate([places, rest[: k - len(places)]])
        scores = [shift + sum(int(rows[i // 64] >> np.uint64(i % 64) & np.uint64(1)) << at for at, rows in enumerate(slices)) for i in places]
        return self.ids[places], scores


def quantized(column: pa.ChunkedArray) -> np.ndarray:
    return np.floor(256 * matrix(column)).astype(np.int64)


def build(rows: pa.Table) -> pa.Table:
    block = Block.of(rows["vec_id"].to_numpy(), quantized(rows["vector"]))
    shape = pa.array([list(block.slices.shape)], pa.list_(pa.int64()))
    return pa.table(
        [rows["block"][:1], packed(block.ids), pa.array([block.base]), shape, packed(block.slices)],
        ["block", "ids", "base", "shape", "slices"],
    )


def gather(rows: pa.Table) -> pa.Table:
    return pa.table(
        [rows["lot"][:1], packed(rows["vec_id"].to_numpy()), packed(quantized(rows["vector"]))], ["lot", "queries", "values"]
    )


def part(vectors: DataFrame, most: int, mark: Column) -> Column:
    """The number of a part of about ``most`` vectors, dealt by ``mark``; its upper 32 bits are the length of them all."""
    length = F.size("vector")
    counts = {row.length: row["count"] for row in vectors.groupBy(length.alias("length")).count().collect()} or {0: 1}
    parts = F.create_map(*[F.lit(x) for n, count in counts.items() for x in (n, -(-count // most))])
    return F.shiftleft(length.cast("bigint"), 32) + F.pmod(mark, parts[length])


def index(vectors: DataFrame) -> DataFrame:
    """The bit-sliced index of (vec_id, vector): a row per block of vectors of one length."""
    dealt = vectors.withColumn("block", part(vectors, BLOCK, F.xxhash64("vec_id", "vector")))
    schema = "block bigint, ids binary, base bigint, shape array<bigint>, slices binary"
    return stored(dealt.groupBy("block").applyInArrow(build, schema), "bit-slices")


def top_scores(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` where ``queries`` holds, the ``k`` best of all others.

    ``vectors`` has ``vec_id`` (BIGINT) and ``embedding``; each component ``x``
    counts as ``floor(256 * x)``, and the score is the exact integer inner product,
    which must fit 64 bits. Ties go to the smaller vec_id. Vectors that are null or empty or hold null or non-finite
    components take no part, and a query is compared with vectors of its own length. Rows that share a vec_id are
    one query and never found for it, but are found for others each. An empty table gives an empty result.
    """
    vector = F.col("embedding")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    known = vectors.where(F.col("vec_id").isNotNull() & ~bad & (F.size(vector) > 0)).select("vec_id", vector.alias("vector"), queries.alias("asks"))
    asked = known.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = index(known.drop("asks"))
    asked = asked.withColumn("lot", part(asked, QUERIES, F.xxhash64("vec_id"))).groupBy("lot")
    asked = stored(asked.applyInArrow(gather, "lot bigint, queries binary, values binary"), "queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(len(batch))):
            found = [[], [], []]
            slices = np.frombuffer(row["slices"], np.uint64).reshape(row["shape"])
            block = Block(np.frombuffer(row["ids"], np.int64), row["base"], slices)
            ids = np.frombuffer(row["queries"], np.int64)
            for query, values in zip(ids.tolist(), np.frombuffer(row["values"], np.int64).reshape(len(ids), -1)):
                vectors, scores = block.best(query, values, k)
                found[0] += [query] * len(scores)
                found[1] += vectors.tolist()
                found[2] += scores
            yield pa.record_batch([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    # Every lot of queries meets every block of vectors of its length. A task takes about one block and some
    # lots, so pairs are neither shuffled nor collected for a broadcast.
    blocks = blocks.repartitionByRange(max(1, blocks.count()), "block")
    asked = asked.repartitionByRange(-(-asked.count() // LOTS) or 1, "lot")
    fitting = F.shiftright("block", 32) == F.shiftright("lot", 32)
    pairs = asked.hint("shuffle_replicate_nl").join(blocks, fitting)
    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every fiftieth vector id."""
    return top_scores(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
