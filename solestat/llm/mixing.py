"""Mix the sources of a corpus to target weights, by drawing fixed-length blocks of words.

The words of each source, document after document, are packed into blocks of
one length. A source's target says how many blocks it gives. These go to the
output shards at random, so a shard's counts by source are a multinomial draw,
while the totals hold exactly. Slot ``j`` of a source takes the block at place
``j`` of a pseudorandom permutation of its blocks; a source that gives more than it
has runs through another permutation for each pass. So no block is taken twice
before all were taken once, and nothing but block numbers is shuffled until the
slots meet the documents.

Everything is a DataFrame expression; the same input, seed and settings give the same mixture.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solestat.session import stored

WORD = r"[^ \t-\r]+"
#: Where to cut a text so that each part is one word with the blanks before it.
AFTER_WORD = r"(?<=[^ \t-\r])(?=[ \t-\r])"

#: Each source is numbered in so many shares, as one may hold a large part of all documents.
SHARES = 512

#: Slots are made in runs of so many, so that no array grows with the corpus.
RUN = 10_000

#: Rounds of swaps that shuffle the blocks of a source.
ROUNDS = 32


def shuffled(place: Column, count: Column, *key: Column | str) -> Column:
    """The place below ``count`` that a pseudorandom permutation, another one for each ``key``, gives to ``place``.

    In each round all places are paired at random, and a hash of the pair says whether its two places are swapped. So
    every place is computed by itself, for any ``count``.
    """

    def swapped(at: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(*key, turn) - at, count)
        return F.when(F.xxhash64(*key, turn, F.greatest(at, other)) % 2 == 0, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place.cast("bigint"), swapped)


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source_no, source, source_size, target) from (source, source_size).

    Sources in order of code points, null last, get the weights in turn. The
    targets share the sum of all sizes by weight, but stop at ``most`` times the
    source's size; what is left over is shared again among the others.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())  # a row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("source_no", F.lit(len(weights))) + 1).cast("int"))
    weighed = (
        sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * float(most))
    )
    # sources reach their limits in the order of limit / weight; the level at which all is shared is the highest
    # that comes from taking the first few as full
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        weighed.withColumn("level", (F.sum("source_size").over(everything) - full) / others)
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .select("source_no", "source", "source_size", "target")
    )


def numbered(documents: DataFrame, size: Column) -> DataFrame:
    """``documents`` with ``size``, and ``twin`` to tell rows that share a doc_id apart, the same in every run."""
    mark = F.xxhash64("text", "source")
    twin = F.row_number().over(Window.partitionBy("doc_id").orderBy("size", "mark"))
    return documents.withColumn("size", size).withColumn("mark", mark).withColumn("twin", twin).drop("mark")


class Mixture:
    """Which words of which documents a mixture takes.

    ``documents`` needs ``doc_id`` (BIGINT), ``text`` and ``source``; null texts
    and texts without words have no words to give, a null source is a source of
    its own, and rows that share a doc_id are separate documents. ``block_words``
    is the length of a block; sources of fewer than ``200 * block_words`` words
    have shorter blocks, to come near their target too.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Sequence[float],
        most: float = 3,
        block_words: int = 1024,
        shards: int = 64,
        seed: int = 1,
    ):
        others = [name for name in documents.columns if name not in ("doc_id", "text", "source")]
        rest = F.struct(*others) if others else F.struct(F.lit(None))
        self.given, self.others = documents.select("doc_id", "text", "source", rest.alias("rest")), others
        words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
        sized = stored(numbered(self.given.drop("rest"), words).drop("text"), "document-sizes")
        targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
        block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("source_size") / 200)))
        blocks = F.ceil(F.col("source_size") / F.col("block"))
        slots = F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size")))
        self.sources = stored(
            targets.withColumn("block", block).withColumn("blocks", blocks).withColumn("slots", slots.cast("bigint")), "sources"
        )
        same = sized["source"].eqNullSafe(self.sources["source"])
        self.documents = sized.join(self.sources, same).drop(sized["source"])
        self.shards, self.seed = shards, seed

    def slots(self) -> DataFrame:
        """(source_no, at, pass, shard): block ``at`` of a source, taken in its ``pass``-th round, goes to ``shard``."""
        runs = self.sources.where("slots > 0").select(
            "source_no", "blocks", "slots", F.explode(F.expr(f"sequence(0, (slots - 1) div {RUN})")).alias("run")
        )
        slot = F.explode(F.expr(f"sequence(run * {RUN}, least(slots, (run + 1) * {RUN}) - 1)"))
        made = runs.repartition("source_no", "run").withColumn("slot", slot).withColumn("pass", F.expr("slot div blocks"))
        return made.select(
            "source_no",
            shuffled(F.col("slot") % F.col("blocks"), F.col("blocks"), "source_no", "pass", F.lit(self.seed)).alias("at"),
            "pass",
            F.pmod(F.xxhash64("source_no", "slot", F.lit(self.seed)), F.lit(self.shards)).alias("shard"),
        )

    def pieces(self) -> DataFrame:
        """(source_no, at, doc_id, twin, first, words): the words from ``first`` on that a document has in a block."""
        dealt = self.documents.where("size > 0").withColumn("share", F.pmod(F.xxhash64("doc_id", "twin"), F.lit(SHARES)))
        shares = dealt.groupBy("source_no", "share").agg(F.sum("size").alias("words"))
        earlier = Window.partitionBy("source_no").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
        starts = shares.select("source_no", "share", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
        within = Window.partitionBy("source_no", "share").orderBy("doc_id", "twin").rowsBetween(Window.unboundedPreceding, -1)
        placed = (
            dealt.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(starts, ["source_no", "share"])
            .withColumn("start", F.col("before") + F.col("within"))
            .withColumn("at", F.explode(F.expr("sequence(start div block, (start + size - 1) div block)")))
        )
        first = F.greatest(F.col("at") * F.col("block") - F.col("start"), F.lit(0))
        end = F.least((F.col("at") + 1) * F.col("block") - F.col("start"), F.col("size"))
        return placed.select("source_no", "at", "doc_id", "twin", first.alias("first"), (end - first).alias("words"))

    def taken(self) -> DataFrame:
        """(doc_id, size, source, source_size, target, taken) for each row of the documents."""
        uses = self.slots().groupBy("source_no", "at").agg(F.count("*").alias("uses"))
        words = self.pieces().join(uses, ["source_no", "at"]).groupBy("doc_id", "twin")
        words = words.agg(F.sum(F.col("words") * F.col("uses")).alias("taken")).withColumnsRenamed({"doc_id": "d", "twin": "t"})
        same = self.documents["doc_id"].eqNullSafe(words["d"]) & (self.documents["twin"] == words["t"])
        return self.documents.join(words, same, "left").select(
            "doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
        )

    def texts(self) -> DataFrame:
        """The mixture itself: a row for each run of adjacent blocks of a document that are taken in one pass.

        Each ``text`` is a contiguous part of its document, or all of it. The other columns are those
        of the documents, and ``shard``: that of the run's first block, in place of any column of that name.
        """
        document = ["doc_id", "twin", "pass"]
        earlier = F.row_number().over(Window.partitionBy(*document).orderBy("at"))
        parts = self.pieces().join(self.slots(), ["source_no", "at"]).withColumn("run", F.col("at") - earlier)
        parts = parts.groupBy(*document, "run").agg(
            F.min("first").alias("first"), F.sum("words").alias("words"), F.min_by("shard", "at").alias("first_shard")
        )
        parts = parts.withColumnsRenamed({"doc_id": "d", "twin": "t"})
        given = numbered(self.given, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"))
        some = F.expr(f"array_join(slice(split(text, r'{AFTER_WORD}'), cast(first + 1 as int), cast(words as int)), '')")
        text = F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(some)
        same = given["doc_id"].eqNullSafe(parts["d"]) & (given["twin"] == parts["t"])
        return given.join(parts, same).select(
            "doc_id",
            "source",
            text.alias("text"),
            *[F.col("rest")[name].alias(name) for name in self.others if name != "shard"],
            F.col("first_shard").alias("shard"),
        )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture of ``documents`` takes of each, with sources weighing 5, 2 and 1 in turn."""
    mixture = Mixture(spark.read.parquet(f"{folder}/documents.parquet"), weights=(5, 2, 1))
    return mixture.taken().select("doc_id", "size", "source_size", "target", "taken")
