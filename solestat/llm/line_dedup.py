"""Drop lines that many documents repeat, with an index that documents can join and leave.

The index has three tables:

* ``refs``: which document holds which long line, exact, a row per joining or leaving (``change`` 1 or -1);
* ``common``: the lines found in enough documents, with the last document that holds each;
* ``filters``: a cuckoo filter per shard of the lines, holding the common ones.

When documents join or leave, only the lines they hold are counted again, and
lines that became or ceased to be common go into or out of the filters. When
documents are cleaned, each reference goes to the filter of its shard. These pass on the few references to lines
that may be common, and ``common`` decides on them exactly. The number of shards grows with the common lines, so no
task holds more than one filter of bounded size and a bounded number of references.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solestat.llm.cuckoo import CuckooFilter
from solestat.session import stored

BLANK = " \t\n\x0b\x0c\r"
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
LINE = ["k1", "k2"]  # the two halves of a line's 128-bit hash

#: References that are put to a filter at once, on average.
ASKED = 500_000


def line_key(line: str, min_chars: int) -> bytes | None:
    """Hash of the line without outer blanks and with ``A``-``Z`` lower-cased; None if that is shorter than ``min_chars``."""
    line = line.strip(BLANK)
    if len(line) < min_chars:
        return None
    line = line.lower() if line.isascii() else line.translate(LOWER)
    return blake2b(line.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def references(documents: DataFrame, min_chars: int) -> DataFrame:
    """(k1, k2, doc_id) for each long line of each document that has a doc_id, once per row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [], []
            for text in batch.column(1):
                own = {line_key(line, min_chars) for line in text.as_py().split("\n")} - {None}
                keys += own
                counts.append(len(own))
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            docs = np.repeat(batch.column(0).to_numpy(), counts)
            yield pa.record_batch([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(docs)], [*LINE, "doc_id"])

    known = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    return known.mapInArrow(find, "k1 bigint, k2 bigint, doc_id bigint")


@dataclass(frozen=True)
class LineIndex:
    """Lines of at least ``min_chars`` code points, common from ``min_documents`` documents on.

    A filter holds up to ``shard_lines`` of them on average.
    """

    refs: DataFrame
    common: DataFrame
    filters: DataFrame
    min_chars: int
    min_documents: int
    shard_lines: int
    shards: int = 1

    @classmethod
    def empty(cls, spark: SparkSession, min_chars: int = 40, min_documents: int = 5, shard_lines: int = 200_000) -> LineIndex:
        return cls(
            spark.createDataFrame([], "k1 bigint, k2 bigint, doc_id bigint, change int"),
            spark.createDataFrame([], "k1 bigint, k2 bigint, last bigint"),
            spark.createDataFrame([], "shard int, filter binary"),
            min_chars,
            min_documents,
            shard_lines,
        )

    def add(self, documents: DataFrame) -> LineIndex:
        """The index with ``documents`` (doc_id, text) in it; those it has already must leave first."""
        return self._changed(documents, 1)

    def remove(self, documents: DataFrame) -> LineIndex:
        """The index as if ``documents``, with the texts they joined with, had never joined."""
        return self._changed(documents, -1)

    def _changed(self, documents: DataFrame, change: int) -> LineIndex:
        new = stored(references(documents, self.min_chars).withColumn("change", F.lit(change)), "line-references")
        refs = self.refs.union(new)
        touched = new.select(*LINE).distinct()
        holders = refs.join(touched, LINE, "left_semi") if not self.refs.isEmpty() else new
        holders = holders.groupBy(*LINE, "doc_id").agg(F.sum("change").alias("held")).where("held > 0")
        counted = holders.groupBy(*LINE).agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
        common = self.common.join(touched, LINE, "left_anti").union(
            counted.where(F.col("n") >= self.min_documents).select(*LINE, "last")
        )
        common, shards = stored(common, "common-lines"), self.shards
        lines = common.count()
        while lines > shards * self.shard_lines:
            shards *= 2
        return replace(self, refs=refs, common=common, shards=shards, filters=self._filters(common, shards))

    def _filters(self, common: DataFrame, shards: int) -> DataFrame:
        """The filters after the common lines changed to ``common``; all are built anew if the number of shards changes."""

        def update(kept: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
            was, now, keys = lines["was"].to_numpy(), lines["now"].to_numpy(), lines["k1"].to_numpy()
            current = CuckooFilter.from_bytes(kept["filter"][0]) if len(kept) else CuckooFilter(now.sum())
            current.remove(keys[was & ~now])
            size = 2 * int(now.sum())
            if not current.add(keys[now & ~was] if len(kept) else keys[now]):
                while not (current := CuckooFilter(size)).add(keys[now]):
                    size *= 2
            shard = kept["shard"][0] if len(kept) else lines["shard"][0]
            return pd.DataFrame({"shard": [shard], "filter": [current.to_bytes()]})

        lines = (
            self.common.select(*LINE, F.lit(True).alias("was"), F.lit(False).alias("now"))
            .union(common.select(*LINE, F.lit(False), F.lit(True)))
            .groupBy(*LINE)
            .agg(F.max("was").alias("was"), F.max("now").alias("now"))
            .withColumn("shard", F.pmod("k2", F.lit(shards)).cast("int"))
        )
        changed = self.filters.where(F.lit(shards == self.shards)).groupBy("shard").cogroup(lines.groupBy("shard"))
        return stored(changed.applyInPandas(update, "shard int, filter binary"), "line-filters")

    def _suspects(self) -> DataFrame:
        """The references to lines that the filters don't rule out as common."""

        def ask(refs: pa.Table, held: pa.Table) -> pa.Table:
            if not len(refs):
                return refs.select(names)
            current = CuckooFilter.from_bytes(held["filter"][0].as_py())
            return refs.select(names).filter(pa.array(current.holds(refs["k1"].to_numpy())))

        names = self.refs.columns
        refs = self.refs.withColumn("shard", F.pmod("k2", F.lit(self.shards)).cast("int"))
        # a line can be in very many documents, so the references of a shard are dealt to several tasks by document
        parts = refs.groupBy("shard").agg(F.ceil(F.count("*") / ASKED).alias("parts"))
        filters = self.filters.join(parts, "shard")
        # two numbers for each ``shard_lines`` common lines: small enough to send, and no task gets a whole shard
        refs = refs.join(F.broadcast(filters.select("shard", "parts")), "shard").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
        filters = filters.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
        asked = refs.groupBy("shard", "part").cogroup(filters.select("shard", "part", "filter").groupBy("shard", "part"))
        return asked.applyInArrow(ask, self.refs.schema)

    def clean(self, documents: DataFrame) -> DataFrame:
        """``documents`` without the common lines, which stay only in the last document that holds them.

        All columns stay as they are but for ``text``; ``n_lines`` (before) and
        ``n_dropped`` are added, or replaced where the input has them. A null
        text counts as one empty line and becomes empty. Documents that aren't
        in the index, or have no doc_id, keep all their lines.
        """
        held = self._suspects().groupBy(*LINE, "doc_id").agg(F.sum("change").alias("held")).where("held > 0")
        drops = held.join(self.common, LINE).where("doc_id != last").groupBy("doc_id")
        mark = max(documents.columns, key=len) + "_drops"  # a name that the documents don't have
        drops = drops.agg(F.collect_list(F.struct(*LINE)).alias(mark))
        given = documents.drop("n_lines", "n_dropped")
        names, min_chars = given.columns, self.min_chars
        at = names.index("text")

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, lines, dropped = [], [], []
                for text, drop in zip(batch.column(at), batch.column(len(names))):
                    text, drop, gone = text.as_py() or "", drop.as_py(), 0
                    lines.append(text.count("\n") + 1)
                    if drop:
                        keys = {np.array([x["k1"], x["k2"]], np.int64).tobytes() for x in drop}
                        kept = [line for line in text.split("\n") if line_key(line, min_chars) not in keys]
                        gone, text = lines[-1] - len(kept), "\n".join(kept)
                    texts.append(text)
                    dropped.append(gone)
                columns = batch.columns[: len(names)]
                columns[at] = pa.array(texts, pa.string())
                yield pa.record_batch(
                    [*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())], [*names, "n_lines", "n_dropped"]
                )

        rows = given.join(drops.hint("shuffle_hash"), "doc_id", "left").select(*names, mark)
        schema = given.withColumns({"n_lines": F.lit(0).cast("bigint"), "n_dropped": F.lit(0).cast("bigint")}).schema
        return rows.mapInArrow(cut, schema)


def dedup_lines(documents: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``documents`` without the lines they repeat among themselves; see ``LineIndex.clean``."""
    index = LineIndex.empty(documents.sparkSession, min_chars, min_documents)
    return index.add(documents).clean(documents)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents``: lines before, lines dropped, and the checksum of the rest."""
    cleaned = dedup_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
