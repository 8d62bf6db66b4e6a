"""Pack tokenized documents into sequences of a fixed length, best fit first.

Rounds of a bulk best fit: the pieces are ranked from long to short, and each
round takes all pieces of one length. They go to the smallest gap that holds
them (the successor of their length among the gaps), the lowest ranks first
where pieces compete for gaps; the gaps shrink, and the next round follows.
Pieces of one length, and sequences with one gap, are interchangeable. The
matching therefore needs no more than the number of pieces of each length,
and yields ranges: pieces of ranks r to r+k go to sequences s to s+k. Ranking
the pieces and placing them by these ranges is spread over the cluster.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solestat.llm.tokens import KEPT_WORDS, default_tokenizer, worker_encoder
from solestat.session import stored


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, kept_words: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and ``end_id``, cut so that all but the first piece are full."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer, kept_words), np.uint32(end_id).tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                ids += end
                total, at = len(ids) // 4, 0
                for piece in range(-(-total // capacity)):
                    to = at + (total - at - 1) % capacity + 1
                    rows.append((doc, piece, at, to - at, zlib.crc32(ids[4 * at : 4 * to])))
                    at = to
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch(
                [pa.array(list(x), kind) for x, kind in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go by rank, longest first: rows of (first rank, first sequence, offset), in order of rank.

    ``counts`` has the number of pieces of each length from 1 to ``capacity``.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: (first sequence, sequences)
    ranges, rank, sequences = [], 0, 0
    for length in sorted(counts, reverse=True):
        left, gap = counts[length], length
        while left:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:  # no gap holds them: open as many sequences as they need
                gap, opened = capacity, -(-left // (capacity // length))
                gaps[capacity].append((sequences, opened))
                sequences += opened
            first, free = gaps[gap].pop()
            taken = min(left, free)
            ranges.append((rank, first, capacity - gap))
            if free > taken:
                gaps[gap].append((first + taken, free - taken))
            if gap > length:
                gaps[gap - length].append((first, taken))
            rank, left, gap = rank + taken, left - taken, length
    return np.array(ranges, np.int64).reshape(-1, 3)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the result of ``token_pieces``, which is read several times."""
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    dealt = pieces.withColumn("share", share)  # pieces of one length are ranked in shares, as they may be very many
    counts = dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    totals = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    ranges = best_fit(totals, capacity)
    longer = np.zeros(capacity + 2, np.int64)
    for length in range(capacity, 0, -1):
        longer[length - 1] = longer[length] + totals.get(length, 0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = longer[batch.column("length").to_numpy()] + batch.column("rank").to_numpy()
            at = np.searchsorted(ranges[:, 0], rank, "right") - 1
            yield pa.record_batch(
                [*batch.columns[:5], pa.array(ranges[at, 1] + rank - ranges[at, 0]), pa.array(ranges[at, 2])],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = dealt.withColumn("within", within).join(before, ["length", "share"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + F.col("within") - 1).alias("rank"))
    return ranked.mapInArrow(
        place,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    )


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, kept_words: int = KEPT_WORDS
) -> DataFrame:
    """Place every document, tokenized and ended with ``end_id``, in sequences of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` (BIGINT) and ``text``; other columns are
    ignored. Only documents longer than a sequence are cut, and only their
    first piece may be shorter than one. Returns a row per piece: (doc_id,
    piece, start, length, ids_crc32, sequence_id, offset), with ``start`` in the
    document and ``offset`` in the sequence. A null text is an empty one and
    takes one token; a null doc_id stays null; each repeated row is packed;
    an empty table gives an empty result.
    """
    return pack(stored(token_pieces(documents, tokenizer, end_id, capacity, kept_words), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """``documents`` packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer or default_tokenizer())
