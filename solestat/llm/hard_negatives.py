"""Hard negatives of anchor vectors: vectors of another label that score nearly as high as a positive.

Anchors and candidates are dealt into tiles of bounded size. The scores of a tile
are one product of integer matrices by Strassen's recursion: seven products
of half the size in place of eight, joined by exact additions. Two rounds of tiles follow each other:

1. Anchors meet the candidates of their own label. Each tile keeps the first positives of
   every anchor, and the first of those of all tiles are the anchor's positives.
2. Anchors meet all candidates. Each tile keeps, for every positive, the first
   candidates of other labels within the window that its score sets.

What a tile keeps is a short list in order, so lists of any number of tiles merge into one of the same kind.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solestat.llm.quantized import quantized, rows_of
from solestat.session import stored

#: Candidates and anchors that meet in one tile, and the anchors multiplied at a time.
CANDIDATES, ANCHORS, STRIP = 8192, 4096, 256

#: Matrices that are this short on one side are multiplied directly.
DIRECT = 16

FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of 64-bit integers, by Strassen's recursion."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (h, k), w = (n // 2 for n in a.shape), b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :k], a[:h, k:], a[h:, :k], a[h:, k:]
    b11, b12, b21, b22 = b[:k, :w], b[:k, w:], b[k:, :w], b[k:, w:]
    out = np.zeros((2 * h, 2 * w), np.int64)
    c11, c12, c21, c22 = out[:h, :w], out[:h, w:], out[h:, :w], out[h:, w:]
    # each product goes to the quarters that it is part of before the next one is made
    for left, right, added, taken in (
        (a11 + a22, b11 + b22, (c11, c22), ()),
        (a21 + a22, b11, (c21,), (c22,)),
        (a11, b12 - b22, (c12, c22), ()),
        (a22, b21 - b11, (c11, c21), ()),
        (a11 + a12, b22, (c12,), (c11,)),
        (a21 - a11, b11 + b12, (c22,), ()),
        (a12 - a22, b21 + b22, (c11,), ()),
    ):
        part = product(left, right)
        for quarter in added:
            quarter += part
        for quarter in taken:
            quarter -= part
    return out[:rows, :columns]


def first(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` allowed places by falling score, then by place."""
    places = np.flatnonzero(allowed)
    if len(places) > count:
        among = scores[places]
        places = places[among >= np.partition(among, -count)[-count]]
    return places[np.argsort(-scores[places], kind="stable")][:count]


def search(count: int, lowest: int | None = None):
    """The work on one tile: positives, or with ``lowest`` the negatives of at least that percentage of a positive's score."""

    def run(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] for _ in range(5)]
        if len(anchors) and len(candidates):
            candidates = candidates.sort_by("vec_id")
            ids, labels = (candidates.column(name).to_numpy() for name in ("vec_id", "label"))
            asked, own = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
            a, b = rows_of(anchors.column("x")), rows_of(candidates.column("x"))
            wide = max(a.shape[1], b.shape[1])
            a, b = (np.pad(side, ((0, 0), (0, wide - side.shape[1]))) for side in (a, b))
            b = np.ascontiguousarray(b.T)
            windows = anchors.column("positives").to_pylist() if lowest is not None else None
            for start in range(0, len(a), STRIP):
                for row, scores in enumerate(product(a[start : start + STRIP], b), start):
                    if windows is None:
                        sought = [(None, None, (labels == own[row]) & (ids != asked[row]))]
                    else:
                        others = labels != own[row]
                        sought = [
                            (p["vec_id"], p["score"], others & (scores <= p["score"]) & (100 * scores >= lowest * p["score"]))
                            for p in windows[row]
                        ]
                    for positive, score, allowed in sought:
                        places = first(scores, allowed, count)
                        for column, values in zip(found, (asked[row], positive or 0, score or 0, ids[places], scores[places])):
                            column.append(np.broadcast_to(values, len(places)))
        return pa.table([np.concatenate(x).astype(np.int64) for x in found], [field.split()[0] for field in FOUND.split(", ")])

    return run


def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
    """Give each row a part of its own side, and a copy of it to every part of the other side."""
    part = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s"))
    return side.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}s") - 1)))


def tiles(anchors: DataFrame, candidates: DataFrame, key: list[str], work) -> DataFrame:
    anchors = anchors.select(*[F.col(name).alias(name) for name in anchors.columns])  # both sides may be of one table
    left = dealt(anchors, "lot", "block").groupBy(*key, "lot", "block")
    right = dealt(candidates, "block", "lot").groupBy(*key, "lot", "block")
    return left.cogroup(right).applyInArrow(work, FOUND)


def ranked(found: DataFrame, key: list[str], count: int) -> DataFrame:
    """Merge the lists of all tiles."""
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, lowest: int = 80
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchors`` holds.

    ``vectors`` has ``vec_id`` (BIGINT), ``label`` (an integer) and ``embedding``. Each component ``x``
    counts as ``floor(256 * x)``, and a score is the exact inner product with the anchor, which
    must fit 64 bits. The anchor's positives are the ``positives`` other rows of its label with the highest
    scores; a positive's negatives are the ``negatives`` highest rows of other labels whose score
    is at least ``lowest`` percent of the positive's and not above it. Ties go to the smaller vec_id.

    Rows without vec_id, label or vector, or with null or non-finite components, take no part. A shorter
    vector counts as filled up with zeros. Of rows that share a vec_id, the one with the smallest label and vector
    counts. A positive without negatives has no row, other columns are ignored, and an empty table gives an empty result.
    """
    given = vectors.select(
        "vec_id", F.col("label").cast("bigint").alias("label"), quantized(F.col("embedding")).alias("x"), anchors.alias("asks")
    ).where("vec_id is not null and label is not null and x is not null")
    one = given.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row"), F.max("asks").alias("asks"))
    rows = stored(one.select("vec_id", "row.*", "asks"), "vectors")

    # the stored table tells Spark how small it is, so that a frequent label needs no shuffle here
    parts = [F.ceil(F.count("*") / CANDIDATES).alias("blocks"), F.ceil(F.count_if("asks") / ANCHORS).alias("lots")]
    labels = stored(rows.groupBy("label").agg(*parts).where("lots > 0"), "labels")
    same = rows.join(labels, "label")
    found = ranked(tiles(same.where("asks"), same, ["label"], search(positives)), ["anchor_id"], positives)
    found = found.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asked = stored(rows.where("asks").join(found.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "anchors")

    blocks, lots = (F.lit(max(1, -(-side.count() // size))).cast("bigint") for side, size in ((rows, CANDIDATES), (asked, ANCHORS)))
    everywhere = {"blocks": blocks, "lots": lots}
    found = tiles(asked.withColumns(everywhere), rows.withColumns(everywhere), [], search(negatives, lowest))
    return ranked(found, ["anchor_id", "positive_id"], negatives).selectExpr(
        "anchor_id", "positive_id", "rank", "vec_id as negative_id", "positive_score", "score as negative_score"
    )
