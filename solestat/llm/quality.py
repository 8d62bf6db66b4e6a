"""Score texts for quality with a logistic regression over hashed word n-grams.

The model is trained by follow-the-regularised-leader updates, which give each
weight its own learning rate and keep weights of rare, uninformative n-grams at
zero. A text is scored as a sparse dot product: the mean weight of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solestat.llm.language_id import held_out
from solestat.llm.text_hash import mixed, pieces, word_hashes, word_places

BUCKETS = 1 << 18

#: The shares of a text's n-grams are small numbers; this brings them to the size that the learning rate expects.
SCALE = 30.0


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets of the n-grams of some texts, text after text; bounds of the texts in them).

    Each word gives three: itself, the pair with the word before, and its last two bytes,
    which tell of marks at words that no labelled text had. All pairs of equal words are one n-gram.
    """
    for _, data, bounds in pieces(texts):
        words, at = word_hashes(data, bounds, fold_case=False)
        found = np.zeros((len(words), 3), np.uint64)
        if len(words):
            first, last = word_places(data, bounds)
            found[:, 0] = words
            found[1:, 1] = np.where(words[1:] == words[:-1], 1, words[:-1] * np.uint64(3) + words[1:])
            found[at[:-1][at[:-1] < at[1:]], 1] = 2  # the first word of a text
            before = np.where(last > first, data[np.maximum(last, 1) - 1], 0)  # nothing before a word of one byte
            found[:, 2] = data[last].astype(np.uint64) << np.uint64(8) | before.astype(np.uint64)
        yield (mixed(found) >> np.uint64(64 - 18)).astype(np.int32).ravel(), 3 * at


class QualityModel:
    """Weights by bucket; ``weights[BUCKETS]`` is the constant term."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    @classmethod
    def fit(
        cls, rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 4, rate: float = 0.3, l1: float = 0.02, l2: float = 0.1
    ) -> QualityModel:
        """Learn from (buckets, their shares of the text, label 0 or 1), one text after the other."""
        z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

        def current(at: np.ndarray) -> np.ndarray:
            weight = np.sign(z[at]) * l1 - z[at]
            return np.where(np.abs(z[at]) <= l1, 0, weight / ((1 + np.sqrt(n[at])) / rate + l2))

        draw = np.random.default_rng(1)
        for _ in range(passes):
            for i in draw.permutation(len(rows)):
                buckets, shares, label = rows[i]
                at, x = np.append(buckets, BUCKETS), np.append(shares * SCALE, 1)
                weight = current(at)
                gradient = (1 / (1 + np.exp(-np.clip(weight @ x, -30, 30))) - label) * x
                z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / rate * weight
                n[at] += gradient**2
        return cls(current(np.arange(BUCKETS + 1)).astype(np.float32))

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance of label 1 for each text."""
        found = [np.zeros(0)]
        for buckets, at in ngrams(texts):
            sums = np.concatenate([[0], np.cumsum(self.weights[buckets], dtype=float)])
            found.append((sums[at[1:]] - sums[at[:-1]]) * SCALE / np.maximum(np.diff(at), 1))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(found) + self.weights[BUCKETS], -30, 30)))


def quality_model(documents: DataFrame, labels: DataFrame, learn_from: Column, texts: int = 6000) -> QualityModel:
    """A model of ``labels`` (doc_id, quality) from about ``texts`` whole texts of ``documents`` where ``learn_from`` holds.

    The texts are a fixed random sample, or all if there are fewer. Null texts are
    empty ones; rows with a null or other label than 0 and 1 teach nothing.
    """
    known = labels.where(learn_from).where("quality in (0, 1)").select("doc_id", "quality").distinct()
    share = texts / max(1, known.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, counts = [], []
            for found, at in ngrams(batch.column(2)):
                for a, b in zip(at[:-1], at[1:]):
                    own, times = np.unique(found[a:b], return_counts=True)
                    buckets.append(own)
                    counts.append((times / max(1, b - a)).astype(np.float32))
            columns = [*batch.columns[:2], pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32()))]
            yield pa.record_batch(columns, ["doc_id", "quality", "buckets", "shares"])

    # at most about ``texts`` ids are broadcast
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "quality", "text")
    rows = rows.withColumn("quality", F.col("quality").cast("int"))
    found = rows.mapInArrow(shares, "doc_id bigint, quality int, buckets array<int>, shares array<float>").toArrow()
    order = np.argsort(found["doc_id"].to_numpy(), kind="stable").tolist()
    return QualityModel.fit(
        [(found["buckets"][i].values.to_numpy(), found["shares"][i].values.to_numpy(), found["quality"][i].as_py()) for i in order]
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for each row; a null or empty text gets the score of no words, the usual one."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(sent.value.score(batch.column(1)))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each of ``documents``, a third of whose labels the model hasn't seen."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = quality_model(documents, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out(3, 1))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(documents, model).select("doc_id", held_out(3, 1).alias("held_out"), "score", predicted)
