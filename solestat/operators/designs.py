"""Design descriptions read against the design vocabulary (the catalog's shapes and colors).

Counts per word count all words of the designs first and join the catalog to
the result. Two uses read the whole vocabulary, a dimension table of a few dozen
words that does not grow with the purchases, into expressions: the grammar of a
design, and the sets of shapes from which pairs are counted. The latter first
aggregate the rows by their distinct set of shapes, so that pairs are not
expanded per purchase.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solestat.functions.columns import FLOAT_SUM_TYPE, exact_sum, exact_total, ratio, rest_sum, total, words
from solestat.session import shared_dir
from solestat.sources.schema import PURCHASE_COLUMNS

# Grammar violation reasons, in the order they are checked.
REASONS = ("empty", "white_space", "unknown_word", "bad_order")


@dataclass(frozen=True)
class Vocabulary:
    shapes: tuple[str, ...]
    colors: tuple[str, ...]

    @property
    def tokens(self) -> tuple[str, ...]:
        return self.shapes + self.colors


def vocabulary(catalog: DataFrame) -> Vocabulary:
    """The catalog's shape and color tokens, exact case, sorted."""
    rows = catalog.select("token", "kind").collect()
    shapes = tuple(sorted({r.token for r in rows if r.kind == "shape"}))
    colors = tuple(sorted({r.token for r in rows if r.kind == "color"}))
    return Vocabulary(shapes, colors)


def _literal_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def matched(tokens, description: str = "shoe_description") -> Column:
    """Distinct tokens (lower case) that some word of the description equals, ignoring case, sorted."""
    wanted = _literal_array(sorted({t.lower() for t in tokens}))
    return F.array_sort(F.array_intersect(words(description), wanted))


def _shape_sets(purchases: DataFrame, vocab: "Vocabulary", *aggs: Column) -> DataFrame:
    """Rows (and ``aggs``) per distinct set of matched shapes: at most 2^shapes groups, combined map-side."""
    return (
        purchases.withColumn("_s", matched(vocab.shapes))
        .groupBy("_s")
        .agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    )


def token_counts(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog token: matching words over all rows and rows with at least one; unseen tokens get 0."""
    pieces = purchases.select(words().alias("_pieces"))
    # a row counts once per token: at the token's first position among the row's words
    per_word = (
        pieces.select(F.posexplode("_pieces").alias("_pos", "_w"), "_pieces")
        .select("_w", (F.array_position("_pieces", F.col("_w")) == F.col("_pos") + 1).alias("_first"))
    )
    counts = per_word.groupBy("_w").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count(F.when(F.col("_first"), 1)).alias("rows_with")
    )
    tokens = catalog.select("token", "kind", F.lower("token").alias("_w"))
    return tokens.join(counts, "_w", "left").select(
        "token",
        "kind",
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
        F.coalesce("rows_with", F.lit(0)).cast("bigint").alias("rows_with"),
    )


def _catalog_shapes(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("kind") == "shape").select(F.col("token").alias("shape"), F.lower("token").alias("_a"))


def shape_effects(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog shape: rows with and without it, and their mean price and rating.

    The purchases are summed up per distinct set of shapes first. Each shape then
    splits these few sums into those with it and those without, so
    neither side is a difference of the other, and an infinite price stays on its side.
    """
    vocab = vocabulary(catalog)
    values = ("shoe_price", "shoe_rating")
    sums = [f(value).alias(f"{value}_{name}") for value in values for name, f in (("exact", exact_sum), ("rest", rest_sum))]
    shapes = _literal_array(sorted({shape.lower() for shape in vocab.shapes}))
    sets = _shape_sets(purchases, vocab, *sums).withColumn("_a", F.explode(shapes))
    has = F.coalesce(F.array_contains("_s", F.col("_a")), F.lit(False))
    columns = {"with_rows": F.sum(F.when(has, F.col("_rows"))), "without_rows": F.sum(F.when(~has, F.col("_rows")))}
    for side, chosen in (("with", has), ("without", ~has)):
        for value, name in zip(values, ("price", "rating")):
            parts = [F.sum(F.when(chosen, F.col(f"{value}_{part}"))) for part in ("exact", "rest")]
            columns[f"avg_{name}_{side}"] = ratio(total(*parts), columns[f"{side}_rows"])
    effects = sets.groupBy("_a").agg(*[column.alias(name) for name, column in columns.items()])
    return _catalog_shapes(catalog).join(effects, "_a", "left").fillna(0, ["with_rows", "without_rows"]).select("shape", *columns)


def shape_pairs(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per unordered pair of catalog shapes: rows with both, rows with each, and the lift.

    Each row yields one item for the whole table, one per shape it
    contains and one per pair of those shapes (at most 45 for ten shapes:
    the pairs are of the vocabulary, not of the data), and one aggregation
    counts them all. The 45 catalog pairs are joined to the counts so
    pairs never seen together appear with 0.
    """
    vocab = vocabulary(catalog)
    # pairs are expanded per distinct shape set, weighted by its rows, not per purchase row
    with_shapes = _shape_sets(purchases, vocab)
    sorted_s = F.col("_s")

    def item(kind: str, a: Column, b: Column) -> Column:
        return F.struct(F.lit(kind).alias("_kind"), a.cast("string").alias("_a"), b.cast("string").alias("_b"))

    pairs_in_row = F.flatten(
        F.transform(
            sorted_s,
            lambda a, i: F.transform(
                F.filter(sorted_s, lambda b, j: j > i), lambda b: item("pair", a, b)
            ),
        )
    )
    items = F.concat(
        F.array(item("all", F.lit(None), F.lit(None))),
        F.transform(sorted_s, lambda a: item("shape", a, F.lit(None))),
        pairs_in_row,
    )
    counts = (
        with_shapes.select(F.explode(items).alias("_item"), "_rows")
        .groupBy(F.col("_item._kind").alias("_kind"), F.col("_item._a").alias("_a"), F.col("_item._b").alias("_b"))
        .agg(F.sum("_rows").alias("_n"))
    )
    # at most 1 + 10 + 45 rows: checkpointed once so the branches below read it instead of each
    # re-scanning the purchases (their filters would otherwise be pushed below the aggregation)
    shared_dir(purchases.sparkSession)
    counts = counts.checkpoint()
    total = counts.where(F.col("_kind") == "all").select(F.col("_n").alias("_total"))
    singles = counts.where(F.col("_kind") == "shape").select("_a", "_n")
    both = counts.where(F.col("_kind") == "pair").select("_a", "_b", F.col("_n").alias("rows_with_both"))
    shapes = _catalog_shapes(catalog).agg(F.array_sort(F.collect_set(F.struct("_a", "shape"))).alias("_all"))
    catalog_pairs = (
        shapes.select(F.posexplode("_all").alias("_i", "_one"), "_all")
        .select("_one", F.explode(F.slice("_all", F.col("_i") + 2, F.size("_all"))).alias("_two"))
        .selectExpr("_one._a", "_two._a as _b", "_one.shape as shape_a", "_two.shape as shape_b")
    )
    a = singles.select(F.col("_a"), F.col("_n").alias("rows_with_a"))
    b = singles.select(F.col("_a").alias("_b"), F.col("_n").alias("rows_with_b"))
    joined = (
        catalog_pairs.join(both, ["_a", "_b"], "left")
        .join(a, "_a", "left")
        .join(b, "_b", "left")
        .unionByName(total, allowMissingColumns=True)
        .withColumn("_total", F.max("_total").over(Window.partitionBy()))
        .where(F.col("shape_a").isNotNull())
    )
    n_ab = F.coalesce("rows_with_both", F.lit(0)).cast("bigint")
    n_a = F.coalesce("rows_with_a", F.lit(0)).cast("bigint")
    n_b = F.coalesce("rows_with_b", F.lit(0)).cast("bigint")
    lift = F.when((n_a > 0) & (n_b > 0), n_ab.cast("double") * F.col("_total").cast("double") / (n_a * n_b).cast("double"))
    return joined.select(
        "shape_a", "shape_b",
        n_ab.alias("rows_with_both"), n_a.alias("rows_with_a"), n_b.alias("rows_with_b"), lift.alias("lift"),
    )


def _alternation(words) -> str:
    return "(?:" + "|".join(re.escape(w) for w in sorted(words, key=lambda w: (-len(w), w))) + ")"


def grammar_reason(vocab: Vocabulary, description: str = "shoe_description") -> Column:
    """The first grammar rule a description breaks, NULL when it is well formed.

    Well formed: one color alone, or color-then-shape pairs, words joined by
    single spaces, each word a catalog token of that kind in exact case. The
    rules are regular expressions over the vocabulary, evaluated per row
    without splitting the description.
    """
    d = F.col(description)
    token, color, shape = _alternation(vocab.tokens), _alternation(vocab.colors), _alternation(vocab.shapes)
    known_words = rf"\A{token}(?: {token})*\z"
    grammar = rf"\A(?:{color}|{color} {shape}(?: {color} {shape})*)\z"
    return (
        F.when(d == "", F.lit("empty"))
        .when(d.rlike(r"(?U)\A\s|\s\z|  |[^\S ]"), F.lit("white_space"))
        .when(~d.rlike(known_words), F.lit("unknown_word"))
        .when(~d.rlike(grammar), F.lit("bad_order"))
    )


def grammar_violations(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchases rows whose description is not well formed, unchanged, repeats kept, with ``reason``."""
    reason = grammar_reason(vocabulary(catalog))
    return purchases.select(*PURCHASE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def store_mix(receipts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per shop and catalog word it sold: receipts and revenue with the word, and their shares of the shop's sales.

    ``receipts`` holds each receipt once (``store_code``, ``shoe_description``,
    ``shoe_price``). Each receipt yields one item for its shop's total and one
    per distinct word in its design, and one aggregation per (shop,
    word) counts them, combining map-side, so a shop selling most receipts
    reaches the shuffle as one partial row per task and word. Words a shop
    never sold are left out (no shop-by-word cross product); revenue sums
    are exact.
    """
    distinct = F.array_distinct(words())
    items = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(distinct, F.array().cast("array<string>")))
    counts = (
        receipts.select("store_code", F.explode(items).alias("_w"), F.col("shoe_price").cast("double").alias("_p"))
        .groupBy("store_code", "_w")
        .agg(F.count(F.lit(1)).alias("_n"), exact_total("_p", FLOAT_SUM_TYPE).alias("_rev"))
    )
    shop = Window.partitionBy("store_code")
    with_totals = counts.select(
        "store_code", "_w", "_n", "_rev",
        F.max(F.when(F.col("_w").isNull(), F.col("_n"))).over(shop).alias("_tn"),
        F.max(F.when(F.col("_w").isNull(), F.col("_rev"))).over(shop).alias("_trev"),
    ).where(F.col("_w").isNotNull())
    tokens = catalog.select("token", "kind", F.lower("token").alias("_w"))
    return with_totals.join(tokens, "_w").select(
        "store_code",
        "token",
        "kind",
        F.col("_n").alias("receipts_with"),
        F.col("_tn").alias("receipts"),
        (F.col("_n") / F.col("_tn")).alias("receipt_share"),
        F.col("_rev").alias("revenue_with"),
        F.when(F.col("_trev") != 0, F.col("_rev") / F.col("_trev")).alias("revenue_share"),
    )
