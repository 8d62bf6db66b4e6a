"""Find near copies among embeddings: spherical k-means cells, and blocked cosine products within them.

Every vector has its home in the cell of the nearest centre. Two vectors at
the threshold are a known angle apart, so a vector can only be linked to vectors of another cell if
it lies close to the plane between the two centres. It is then a guest there. How close depends on the direction in
which its partner lies: towards the plane, the whole angle counts, but in many dimensions nearly all directions run
along the plane. See ``deviations`` of ``linked_vectors``.
Members of a cell, guests included, are compared with those at home there, which finds
each link from both of its ends. Cells are dealt to tasks in blocks of bounded size.
The centres decide how much is compared. Their number grows with the square root of the number of vectors, which
balances the search for near centres and the comparisons in cells.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solestat.functions.graph import connected_components
from solestat.session import stored

#: Cells for each unit of the square root of the number of vectors.
CELLS = 0.1

#: At most so many vectors on each side of one comparison, on average.
BLOCK = 8192

#: The centres are fitted on about so many vectors, or on 20 for each centre if that is more.
FITTED = 100_000


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    found = matrix(column)
    found /= np.abs(found).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return found / np.sqrt((found * found).sum(1, keepdims=True))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def centres(vectors: DataFrame, count: int) -> np.ndarray:
    """Unit vectors of the centres for ``count`` vectors."""
    cells = int(CELLS * count**0.5)
    if cells < 2:
        return np.zeros((1, 1))
    features = array_to_vector(F.col("vector").cast("array<double>")).alias("features")
    sample = vectors.sample(min(1.0, max(FITTED, 20 * cells) / count), 1).select(features)
    fitted = KMeans(k=cells, distanceMeasure="cosine", maxIter=10, seed=1).fit(sample)
    found = np.array(fitted.clusterCenters())
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def cells_of(vectors: DataFrame, middles: dict[int, np.ndarray], threshold: float, deviations: float) -> DataFrame:
    """Add ``home``, and ``cells``: the home and the cells where the vector is a guest.

    ``middles`` has the centres for each length of vector; no cell has vectors of two lengths.
    """
    first = dict(zip(middles, np.cumsum([0, *map(len, middles.values())]).tolist()))
    furthest = np.sqrt(1 - threshold**2)

    def assign(batches):
        for mixed in (batch.slice(at, 1000) for batch in batches for at in range(0, len(batch), 1000)):
            lengths = pc.list_value_length(mixed.column("vector")).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                batch, middle = mixed.filter(pa.array(lengths == length)), middles[length]
                if len(middle) == 1:
                    home, near = np.zeros(len(batch), np.int64), np.ones((len(batch), 1), bool)
                else:
                    towards = units(batch.column("vector")) @ middle.T
                    home = towards.argmax(1)
                    apart = np.sqrt(np.maximum(2 - 2 * middle[home] @ middle.T, 1e-12))
                    reach = furthest * min(1, deviations / length**0.5) + 1e-9
                    near = towards.max(1)[:, None] - towards <= reach * apart
                row, cell = np.nonzero(near)
                ends = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(cell + first[length]))
                yield pa.record_batch(
                    [*batch.columns, pa.array(home + first[length]), lists], [*batch.schema.names, "home", "cells"]
                )

    empty = vectors.withColumns({"home": F.lit(0).cast("bigint"), "cells": F.array(F.lit(0).cast("bigint"))})
    return vectors.mapInArrow(assign, empty.schema)


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]``; ``parent`` leads each node to the smallest of its group."""
    while True:
        a, b = parent[a], parent[b]
        open_ = a != b
        if not open_.any():
            return
        a, b = a[open_], b[open_]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def compare(threshold: float):
    """What members of a cell and those at home there have in common, in blocks of cosine products."""

    def run(members: pa.Table, homes: pa.Table) -> pa.Table:
        nodes, copies = members["node"].to_numpy(), homes["copies"].to_numpy()
        if not len(nodes) or not len(copies):
            return pa.table({"node": nodes[:0], "links": nodes[:0], "into": nodes[:0]})
        left, right = units(members["vector"]), units(homes["vector"])
        every, place = np.unique(np.concatenate([nodes, homes["node"].to_numpy()]), return_inverse=True)
        own, other = place[: len(nodes)], place[len(nodes) :]
        parent, links, right_single = np.arange(len(every)), np.zeros(len(nodes), np.int64), right.astype(np.float32).T
        for at in range(0, len(nodes), 512):
            # single precision finds what may be linked, double precision decides
            row, column = np.nonzero(left[at : at + 512].astype(np.float32) @ right_single >= threshold - 1e-5)
            for some in range(0, len(row), 100_000):
                a, b = row[some : some + 100_000] + at, column[some : some + 100_000]
                linked = (np.einsum("ij,ij->i", left[a], right[b]) >= threshold) & (own[a] != other[b])
                np.add.at(links, a[linked], copies[b[linked]])
                unite(parent, own[a[linked]], other[b[linked]])
        rows = np.concatenate([own, other])  # those at home may be joined through a member that is a guest
        links = np.concatenate([links, np.zeros(len(other), np.int64)])
        told = (links > 0) | (parent[rows] != rows)
        return pa.table({"node": every[rows[told]], "links": links[told], "into": every[parent[rows[told]]]})

    return run


def linked_vectors(vectors: DataFrame, threshold: float = 0.95, deviations: float = 4) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows whose cosine with this one, in double
    precision, is at least ``threshold`` (above 0); ``component_id`` is the smallest vec_id that
    can be reached by links, and ``kept`` marks the row that stands for its group.
    Vectors that are null or zero or hold null or non-finite components link with nothing, and
    vectors of different lengths not with each other. Other columns are ignored; an empty table gives an empty result.

    Partners of a vector that lie in random directions are spread around it with a
    standard deviation of 1 / sqrt(length) of their distance, seen along any line. Cells are searched as far as
    ``deviations`` of these reach; with 4, about one such link in 30,000 that crosses cells can be missed. Vectors of
    up to ``deviations`` squared components are always searched in full, and all are with ``float("inf")``, at the
    price of many more comparisons.
    """
    vector = F.col("embedding")
    given = vectors.select("vec_id", F.when(usable(vector), vector).alias("vector"))
    given = given.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    # equal vectors are compared once; their number counts at the other end of a link
    distinct = given.where("node is not null").groupBy("node")
    distinct = stored(
        distinct.agg(F.any_value("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first")), "vectors"
    )
    length = F.size("vector")
    counts = {row.length: row["count"] for row in distinct.groupBy(length.alias("length")).count().collect()}
    middles = {n: centres(distinct.where(length == n), count) for n, count in sorted(counts.items())}
    rows = stored(cells_of(distinct.drop("first"), middles, threshold, deviations), "vector-cells")

    # a block of those at home in a cell meets every part of the cell's members
    homes = {row.home: row["count"] for row in rows.groupBy("home").count().collect()}
    members = {row.cell: row["count"] for row in rows.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect()}
    cells = max([-1, *homes, *members]) + 1

    def parts(counts: dict[int, int], cell: str) -> Column:
        numbers = ",".join(str(max(1, -(-counts.get(i, 0) // BLOCK))) for i in range(max(1, cells)))
        return F.get(F.split(F.lit(numbers), ",").cast("array<int>"), F.col(cell))

    def dealt(side: DataFrame, own: str, own_counts: dict, other: str, other_counts: dict) -> DataFrame:
        return side.withColumn(own, F.pmod(F.col("node"), parts(own_counts, "cell"))).withColumn(
            other, F.explode(F.sequence(F.lit(0), parts(other_counts, "cell") - 1))
        )

    key = ["cell", "block", "part"]
    sides = rows.select("node", "vector", F.explode("cells").alias("cell")), rows.withColumn("cell", F.col("home"))
    left = dealt(sides[0], "part", members, "block", homes).select(*[F.col(k).cast("bigint") for k in key], "node", "vector")
    right = dealt(sides[1], "block", homes, "part", members).select(
        *[F.col(k).cast("bigint") for k in key], "node", "vector", "copies"
    )
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare(threshold), "node bigint, links bigint, into bigint")
    found = stored(found, "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "into").join(distinct.select("node", "first"), "node")
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    groups = groups.join(smallest, "component").select("node", "smallest")
    told = distinct.select("node", "copies", "first").join(links, "node", "left").join(groups, "node", "left")
    component = F.coalesce("smallest", "first", "vec_id")
    return given.select("vec_id", "node").join(told, "node", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among ``embeddings``."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
