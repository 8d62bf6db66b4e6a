"""Whitening of vectors from exact covariances, computed on bitmaps.

For each dimension, the rows' integers above the smallest one are cut into bit planes,
and each plane is packed across rows into 64-bit words. The sum of the products of two dimensions is
then the number of ones that two planes share, times the weight of their bits, summed over all pairs
of planes. Such sums of any number of batches add up exactly, and are centred while they are
integers: large means cost no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solestat.llm.quantized import quantized, rows_of
from solestat.session import stored

COLUMNS = (
    "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
)


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each length of ``x``."""
    lengths = pc.list_value_length(batch.column("x")).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        yield length, batch.filter(pa.array(lengths == length))


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as exact integers of any size, from the bit planes of the columns of ``x``."""
    count, size = x.shape
    base = np.minimum(x.min(0), 0)
    above = (x - base).T
    widths = [int(top).bit_length() for top in above.max(1)]
    column, bit = np.repeat(np.arange(size), widths), np.concatenate([np.arange(n) for n in widths])
    planes = np.zeros((len(column), -(-count // 64) * 64), np.uint8)
    for plane, (k, b) in enumerate(zip(column, bit)):
        planes[plane, :count] = above[k] >> b & 1
    planes = np.packbits(planes, axis=1, bitorder="little").view(np.uint64)

    kind = np.int64 if 2 * max(widths, default=0) + count.bit_length() < 60 else object
    later, same = np.zeros((size, size), kind), np.zeros(size, kind)
    for plane, (k, b) in enumerate(zip(column, bit)):
        ones = np.bitwise_count(planes[plane] & planes[plane:]).sum(1, dtype=np.int64).astype(kind)
        ones = ones * 2 ** (b + bit[plane:]).astype(kind)
        same[k] += ones[0]
        np.add.at(later[k], column[plane + 1 :], ones[1:])
    found = (later + later.T + np.diag(same)).astype(object)
    sums, base = above.astype(object).sum(1), base.astype(object)
    return found + np.outer(base, sums) + np.outer(sums, base) + count * np.outer(base, base)


def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(length, a, b, total) of the batches' rows; dimension 0 is 1 in every row, so that its products are counts and sums."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for length, rows in by_length(batch):
            x = rows_of(rows.column("x"))
            totals[length] = totals.get(length, 0) + cross_products(np.hstack([np.ones((len(x), 1), np.int64), x]))
    for length, total in totals.items():
        a, b = np.triu_indices(length + 1)
        sums = pa.array([Decimal(n) for n in total[a, b]], pa.decimal128(38, 0))
        yield pa.record_batch([pa.array(np.full(len(a), length)), pa.array(a), pa.array(b), sums], ["length", "a", "b", "total"])


class Whitening:
    """The first principal components of ``count`` integer vectors with the given sums and sums of products."""

    def __init__(self, count: int, sums: np.ndarray, products: np.ndarray, components: int):
        self.count, self.sums, self.error = count, sums, 0.0
        spread = count * products - np.outer(sums, sums)  # count**2 times the covariance
        covariance = (spread / count**2).astype(float)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        real = values > len(sums) * np.finfo(float).eps * np.trace(covariance)  # others vary by rounding only
        self.scale = vectors[:, real] / np.sqrt(values[real])
        self.explained = values[real] / np.trace(covariance) if real.any() else values[real]

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, as exact integers."""
        largest = self.count * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if len(self.sums) * largest**2 < 2**63 else object
        return self.count * x.astype(kind) - self.sums.astype(kind)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.count).astype(float) @ self.scale


def fitted(distinct: DataFrame, components: int) -> dict[int, Whitening]:
    """A whitening for each length of ``x``."""
    sums = distinct.mapInArrow(scatter, "length bigint, a bigint, b bigint, total decimal(38,0)")
    found: dict[int, np.ndarray] = {}
    for row in sums.groupBy("length", "a", "b").agg(F.sum("total").alias("total")).collect():
        total = found.setdefault(row.length, np.zeros((row.length + 1, row.length + 1), object))
        total[row.a, row.b] = total[row.b, row.a] = int(row.total)
    models = {length: Whitening(total[0, 0], total[0, 1:], total[1:, 1:], components) for length, total in found.items()}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, rows in by_length(batch):
                found = models[length].whitened(models[length].centred(rows_of(rows.column("x"))))
                totals[length] = totals.get(length, 0) + found.T @ found
        for length, total in totals.items():
            a, b = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch([pa.array(np.full(len(a), length)), pa.array(a), pa.array(b), pa.array(total.ravel())], ["length", "a", "b", "total"])

    sums = distinct.mapInArrow(spread, "length bigint, a bigint, b bigint, total double")
    for row in sums.groupBy("length", "a", "b").agg(F.sum("total").alias("total")).collect():
        model = models[row.length]
        model.error = max(model.error, abs(row.total / model.count - (row.a == row.b)))
    return models


def whitened_vectors(vectors: DataFrame, components: int = 4) -> DataFrame:
    """The rows of ``vectors`` (vec_id, embedding) on their first principal components, each with variance 1.

    Each component ``x`` of a vector counts as ``floor(256 * x)``. Mean and covariance are those of
    the distinct vectors, ``n`` in number, so that copies carry no weight. One row per vector and component, numbered from 1
    by falling variance: ``whitened`` is the place on it, ``explained`` its share of the whole variance,
    ``deviation`` the vector's squared distance from the mean times ``n`` squared, exactly, and ``identity_error`` the largest
    difference between the covariance of ``whitened`` and the identity.

    Vectors that are null or hold null or non-finite components have no rows. Vectors of each length are
    whitened by themselves. A component without variance has no rows, so a table of equal vectors gives an empty
    result, as does an empty table. Rows that share a vec_id, or have none, are whitened each; other columns are ignored.
    """
    given = vectors.select("vec_id", quantized(F.col("embedding")).alias("x")).where("x is not null")
    models = fitted(stored(given.select("x").distinct(), "distinct-vectors"), components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in by_length(batch):
                model = models[length]
                centred, parts = model.centred(rows_of(rows.column("x"))), len(model.explained)
                deviation = pa.array([Decimal(int(n)) for n in (centred * centred).sum(1)], pa.decimal128(38, 0))
                at, part = np.repeat(np.arange(len(rows)), parts), np.tile(np.arange(parts), len(rows))
                yield pa.record_batch(
                    [
                        rows.column("vec_id").take(pa.array(at)),
                        pa.array(part + 1, pa.int32()),
                        pa.array(np.full(len(at), model.count)),
                        deviation.take(pa.array(at)),
                        pa.array(model.whitened(centred).ravel()),
                        pa.array(model.explained[part]),
                        pa.array(np.full(len(at), model.error)),
                    ],
                    [column.split()[0] for column in COLUMNS.split(", ")],
                )

    return given.mapInArrow(whiten, COLUMNS)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of ``embeddings``; a deviation too large for a long is null."""
    found = whitened_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))
