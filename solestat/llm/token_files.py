"""Token ids of a corpus in binary shard files, with Elias-Fano encoded document boundaries.

A shard file holds, in this order: the ids of its documents one after the
other (unsigned 16-bit if the vocabulary allows it, else 32-bit,
little-endian), the document boundaries, the document ids, and a trailer of
fixed length (``TRAILER``). Boundaries and document ids never decrease, so both are
kept as ``Monotone`` sequences of about ``2 + log2(range / count)`` bits a value,
from which single offsets can be read without unpacking the rest.

Shards follow each other in ascending doc_id order. The table ``shards`` beside the
files lists them.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solestat.llm.tokens import default_tokenizer, worker_encoder
from solestat.session import fresh_dir

#: documents, of them without a doc_id, ids, bytes per id, smallest doc_id, bytes of the boundaries, bytes of the doc_ids
TRAILER = "<qqqqqqq8s"
MAGIC = b"TOKENS01"

#: Ids are read and handed on in runs of whole documents of about so many bytes.
RUN_BYTES = 16 << 20


class Monotone:
    """A non-decreasing sequence of integers from 0 in Elias-Fano form.

    The low bits of each value are packed one after the other. The high parts
    are one bit string: value ``i`` with high part ``h`` sets bit ``h + i``. Its position is
    found through the number of set bits before each block of 512, kept in 32 bits a block.
    """

    HEAD, BLOCK = struct.Struct("<qqq"), 512

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, before: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.before = count, low_bits, low, high, before

    @classmethod
    def of(cls, values: np.ndarray) -> Monotone:
        values = np.asarray(values, np.uint64)
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(-(-(int(at[-1]) + 1 if count else 0) // cls.BLOCK) * cls.BLOCK, np.uint8)
        high[at] = 1
        ones = high.reshape(-1, cls.BLOCK).sum(1, dtype=np.int64)
        return cls(
            count,
            low_bits,
            np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
            np.packbits(high, bitorder="little"),
            (np.cumsum(ones) - ones).astype("<u4"),
        )

    def to_bytes(self) -> bytes:
        head = self.HEAD.pack(self.count, self.low_bits, len(self.before))
        return head + self.before.tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Monotone:
        count, low_bits, blocks = cls.HEAD.unpack_from(data)
        at = cls.HEAD.size
        before = np.frombuffer(data, "<u4", blocks, at)
        high = np.frombuffer(data, np.uint8, blocks * cls.BLOCK // 8, at + 4 * blocks)
        low = np.frombuffer(data, np.uint8, -1, at + 4 * blocks + len(high))
        return cls(count, low_bits, low, high, before)

    def __getitem__(self, i: int) -> int:
        return int(self.values(i, i + 1)[0])

    def values(self, first: int, end: int) -> np.ndarray:
        """The values from ``first`` to before ``end``, from their blocks of the high parts and their own low bits."""
        numbers, width = np.arange(first, end), self.BLOCK // 8
        if not len(numbers):
            return np.zeros(0, np.uint64)
        block, last = np.searchsorted(self.before, [first, end - 1], "right") - 1
        ones = np.flatnonzero(np.unpackbits(self.high[block * width : (last + 1) * width], bitorder="little"))
        skipped = first - int(self.before[block])
        high = block * self.BLOCK + ones[skipped : skipped + len(numbers)] - numbers
        byte, bit = divmod(first * self.low_bits, 8)
        bits = np.unpackbits(self.low[byte : -(-end * self.low_bits // 8)], bitorder="little")[bit:]
        bits = bits[: len(numbers) * self.low_bits].reshape(len(numbers), self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)
        return high.astype(np.uint64) << np.uint64(self.low_bits) | low


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and write shard files below ``path``; returns the table of shards.

    ``documents`` needs ``doc_id`` (BIGINT) and ``text``; other columns are
    ignored. A null text is an empty one, a null doc_id sorts first and stays null, rows that share
    a doc_id follow each other in any order, and an empty table has no shards.
    ``path`` is a folder that all executors reach (a local or shared folder, or
    a store that ``pyarrow.fs`` knows). A repeated task writes its file anew under another
    name and moves it into place whole, so a lost executor leaves no damage.
    """
    spark = documents.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(tokenizer), np.uint32(end_id).tobytes()
        kind = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        store, folder = fs.FileSystem.from_uri(path)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}.tokens"
        own = f"{folder}/.{name}-{uuid.uuid4().hex}"
        lengths, ids, out = [], [], None
        for batch in batches:
            if out is None:
                store.create_dir(folder)
                out = store.open_output_stream(own)
            ids.append(batch.column(0))
            for text in encoder.encode_column(batch.column(1)):
                tokens = np.frombuffer(text + end, "<u4")
                lengths.append(len(tokens))
                out.write(tokens.astype(kind).tobytes())
        if out is None:
            return
        known = pa.chunked_array(ids).drop_null().to_numpy().astype(np.int64)
        low = int(known[0]) if len(known) else 0
        ends = Monotone.of(np.cumsum(lengths)).to_bytes()
        docs = Monotone.of(known.astype(np.uint64) - np.uint64(low & (1 << 64) - 1)).to_bytes()
        out.write(ends + docs)
        total, width = sum(lengths), np.dtype(kind).itemsize
        out.write(struct.pack(TRAILER, len(lengths), len(lengths) - len(known), total, width, low, len(ends), len(docs), MAGIC))
        out.close()
        store.move(own, f"{folder}/{name}")
        yield pa.record_batch([[shard], [name], [len(lengths)], [total]], ["shard", "file", "n_docs", "n_tokens"])

    dealt = documents.select("doc_id", "text").repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id"
    )
    shards = dealt.sortWithinPartitions("doc_id").mapInArrow(write, "shard bigint, file string, n_docs bigint, n_tokens bigint")
    shards.write.parquet(f"{path}/shards")
    return spark.read.schema(shards.schema).parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files below ``path``.

    ``start`` counts the ids of all documents before it, over all shards; ``ids``
    are little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{folder}/{shard['file']}") as file:
                size = file.size()
                trailer = struct.unpack(TRAILER, file.read_at(struct.calcsize(TRAILER), size - struct.calcsize(TRAILER)))
                count, unnamed, total, width, low, ends_size, docs_size, magic = trailer
                if magic != MAGIC:
                    raise ValueError(f"{shard['file']} is not a finished shard file")
                ends = Monotone.from_bytes(file.read_at(ends_size, total * width))
                docs = Monotone.from_bytes(file.read_at(docs_size, total * width + ends_size))
                at = start = 0
                while at < count:
                    end = max(at + 1, bisect_right(range(count), start + RUN_BYTES // 4, at, key=ends.__getitem__))
                    bounds = np.concatenate([[start], ends.values(at, end).astype(np.int64)])
                    named = docs.values(max(0, at - unnamed), max(0, end - unnamed)) + np.uint64(low & (1 << 64) - 1)
                    ids = [None] * (end - at - len(named)) + named.view(np.int64).tolist()
                    data = file.read_at(int(bounds[-1] - start) * width, start * width)
                    data = np.frombuffer(data, f"<u{width}").astype("<u4")
                    own = (bounds - start).astype(np.int32)
                    yield pa.record_batch(
                        [
                            pa.array(ids, pa.int64()),
                            pa.array(bounds[:-1] + shard["before"]),
                            pa.array(np.diff(bounds)),
                            pa.Array.from_buffers(pa.binary(), end - at, [None, pa.py_buffer(own * 4), pa.py_buffer(data)]),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    at, start = end, int(bounds[-1])

    shards = spark.read.parquet(f"{path}/shards")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    placed = shards.select("shard", "file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    dealt = placed.repartitionByRange(max(1, shards.count()), "shard")
    return dealt.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_digest(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` as token files, read them back, and give each document's place, length and checksum."""
    path = fresh_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer or default_tokenizer(), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
