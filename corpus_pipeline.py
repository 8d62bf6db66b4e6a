"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, as a table with the
columns doc_id, text, lang, source and n_chars, and returns such a table; the last one
returns where each piece of a document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solestat.llm.jaccard_join import jaccard_groups
from solestat.llm.language_id import UNKNOWN, identify, language_model
from solestat.llm.line_dedup import dedup_lines
from solestat.llm.mixing import Mixture
from solestat.llm.packing import pack_documents
from solestat.llm.tokens import default_tokenizer
from solestat.session import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language, and fill in a missing ``lang``.

    The model learns from the documents that state their language. If none
    does, all documents stay as they are.
    """
    model = language_model(docs, F.lit(True))
    if not model.languages:
        return docs.select(*COLUMNS)
    found = identify(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one of them. Every document stays, if need be empty."""
    return dedup_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def numbered_texts(docs: DataFrame) -> DataFrame:
    """Add ``text_id``, which differs for different texts that share a doc_id.

    It is the doc_id itself for one text of each doc_id, and a high number for the others.
    A missing doc_id has none.
    """
    mark = F.xxhash64("text")
    texts = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(mark).alias("usual"), F.max(mark).alias("last"))
    shared = stored(texts.where("usual != last").select("doc_id", "usual"), "shared-ids")
    if shared.isEmpty():
        return docs.withColumn("text_id", F.col("doc_id"))
    high = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    text_id = F.when(F.col("usual") != mark, high).otherwise(F.col("doc_id"))
    return docs.join(shared, "doc_id", "left").withColumn("text_id", text_id).drop("usual")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one of rows that share doc_id and text.

    Different texts that share a doc_id are documents of their own; all but one of them come after all other documents.
    """
    texts = numbered_texts(docs)
    groups = jaccard_groups(texts.select(F.col("text_id").alias("doc_id"), "text"), words=5, percent=80)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("text_id")).distinct()
    repeated = texts.where("text_id is not null").groupBy("text_id").count().where("count > 1").select("text_id")
    # as stored tables, Spark knows how small they are, and needn't shuffle all texts to find the few rows
    copies, repeated = stored(copies, "copies"), stored(repeated, "repeated-texts")
    kept = texts.join(copies, "text_id", "left_anti")
    turn = F.row_number().over(Window.partitionBy("text_id").orderBy("source", "lang"))
    firsts = kept.join(repeated, "text_id", "left_semi").withColumn("turn", turn).where("turn = 1")
    return kept.join(repeated, "text_id", "left_anti").select(*COLUMNS).union(firsts.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take from the sources by weight; a document comes as often as it is taken, with the text that is taken."""
    mixture = Mixture(docs, weights=(5, 2, 1)).texts()
    return mixture.withColumn("n_chars", F.length("text").cast("bigint")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in sequences of 1024 tokens."""
    return pack_documents(docs, default_tokenizer(), kept_words=200_000)  # the other stages need memory, too


STAGES = [
    ("language", keep_languages),
    ("lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
