"""Tell the language of texts with a string kernel.

Two texts are as similar as the share of short strings that both contain, whatever
their number (a blended spectrum kernel of presences, for strings of one to three
bytes). Bytes count in 64 classes: letters without case, bytes of other scripts, and all else
as one. A sample of labelled texts serves as landmarks (Nyström); a
ridge regression for each language against the rest is fitted on the similarities to them.

The kernel is a product of presence vectors, so landmarks and regression
reduce to one weight for each string and language. A batch of texts is scored
by one product of its presence matrix with these weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solestat.llm.text_hash import pieces

UNKNOWN = "und"


def byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.int64)
    classes[ord("a") : ord("z") + 1] = classes[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    classes[128:] = 27 + np.arange(128) % 37
    return classes


#: Where the codes of strings of one, two and three classes start.
STARTS = (0, 64, 64 + 64**2)
CODES = 64 + 64**2 + 64**3


def presences(data: np.ndarray, bounds: np.ndarray, column: np.ndarray, width: int) -> np.ndarray:
    """A row per text with a 1 for each string it contains; ``column`` has a string's column by its code."""
    found = np.zeros((len(bounds) - 1, width), np.float32)
    if len(data):
        row = np.repeat(np.arange(len(bounds) - 1) * width, np.diff(bounds))
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
        code = last = byte_classes()[data]
        flat = found.reshape(-1)
        for n, start in enumerate(STARTS, 1):
            if n > 1:
                code = code[:-1] * 64 + last[n - 1 :]
            inside = left[: len(code)] >= n  # not across the end of a text
            flat[(row[: len(code)] + column[code + start])[inside]] = 1
    found[:, 0] = 0  # the column of strings that no landmark has
    return found


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    column: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], languages: list[str], landmarks: int = 300, ridge: float = 1e-3) -> LanguageModel:
        """Learn from whole labelled texts; every n-th of them is a landmark."""
        names = sorted(set(languages))
        if not names:
            return cls([], np.zeros(CODES, np.int64), np.zeros((1, 0), np.float32))
        every = max(1, len(texts) // landmarks)

        def rows(some: list[str], column: np.ndarray, width: int) -> np.ndarray:
            return np.concatenate([presences(data, at, column, width) for _, data, at in pieces(pa.array(some, pa.string()))])

        seen = np.zeros(CODES, bool)
        for text in texts[::every]:
            seen[np.flatnonzero(rows([text], np.arange(CODES), CODES)[0])] = True
        column = np.where(seen, np.cumsum(seen), 0)
        width = int(seen.sum()) + 1

        def scaled(found: np.ndarray) -> np.ndarray:
            return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))

        all_ = scaled(rows(texts, column, width))
        marks = all_[::every]
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
        strong = values > 1e-6 * max(values[-1], 1e-12)
        root = vectors[:, strong] / np.sqrt(values[strong])
        features = (all_ @ marks.T) @ root
        wanted = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, 0.0)
        fitted = np.linalg.solve(
            features.T @ features + ridge * len(texts) * np.eye(features.shape[1]), features.T @ wanted
        )
        return cls(names, column, (marks.T @ (root @ fitted)).astype(np.float32))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and the model's certainty from 0 to 1; ``und`` for texts without letters."""
        named, scores = [], []
        for at, data, bounds in pieces(texts):
            found = presences(data, bounds, self.column, len(self.weights))
            value = found @ self.weights / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))
            latin = np.concatenate([[0], np.cumsum((byte_classes()[data] > 0) & (data < 128))])
            for i, has_latin in enumerate(latin[bounds[1:]] > latin[bounds[:-1]]):
                known = self.languages and (has_latin or any(map(str.isalpha, texts[at + i].as_py() or "")))
                best = int(value[i].argmax()) if known else 0
                named.append(self.languages[best] if known else UNKNOWN)
                scores.append(min(1.0, max(0.0, float(value[i, best]))) if known else 0.0)
        return named, np.array(scores, float)


def labelled_texts(documents: DataFrame, label: str, per_label: int) -> tuple[list[str], list[str]]:
    """Whole texts and labels of about ``per_label`` documents of each label, or all if there are fewer."""
    known = documents.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    counts = {row[label]: row["count"] for row in known.groupBy(label).count().collect()}
    if not counts:
        return [], []
    pairs = [F.lit(x) for name, n in counts.items() for x in (name, per_label / n)]
    share = F.element_at(F.create_map(*pairs), F.col(label))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = sorted(drawn.select("doc_id", "text", label).collect(), key=lambda row: (row.doc_id, row.text))
    return [row.text for row in rows], [row[label] for row in rows]


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` added, or replaced where the input has them."""
    given = documents.drop("lang_pred", "score")
    at, sent = given.columns.index("text"), documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, scores = sent.value.predict(batch.column(at))
            columns = [*batch.columns, pa.array(named, pa.string()), pa.array(scores, pa.float64())]
            yield pa.record_batch(columns, [*batch.schema.names, "lang_pred", "score"])

    schema = given.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return given.mapInArrow(run, schema)


def language_model(documents: DataFrame, learn_from: Column, per_language: int = 500) -> LanguageModel:
    """A model of the languages in ``lang``, from about ``per_language`` whole texts of each where ``learn_from`` holds.

    Rows with a null text or ``lang`` teach nothing; without any others, all texts are ``und``.
    """
    return LanguageModel.fit(*labelled_texts(documents.where(learn_from), "lang", per_language))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fixed ``part`` of ``parts`` that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each of ``documents``, a quarter of which the model hasn't seen."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = language_model(documents, ~held_out(4, 2))
    found = identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
