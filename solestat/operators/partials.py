"""Mergeable partial summaries: summarize batches apart, merge them, finish them.

A batch of purchases has two mergeable forms, which are kept side by side:

* ``partial`` rows, one per customer and exact spelling of the name (optionally
  within one arrival batch): row count, price sum, first date, the highest- and
  lowest-rated rows, the highest-rated star row and whether there is a star row.
  Each field merges with a plain sum, min, max or or, so a row never grows.
* ``design_rows``: the circle designs bought, and a mark for star purchases.
  They merge by a union, and become sets only in ``finish``, only for customers
  without a star purchase.

Batches can be summarized independently and combined in any order or grouping:
``finish(merge(partial(a) + partial(b)), design_rows(a) + design_rows(b))`` is
the customer summary of ``a`` and ``b`` together.

Prices are summed in fixed point, with a second sum for values that it can't
hold, and the chosen purchases are rating-ordered keys, so repeated merging
neither drifts nor needs a sort. ``public`` turns partial rows into the
published layout (DOUBLE sum, purchase structs, sets of designs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solestat.functions.columns import EXACT_SUM_TYPE, exact_sum, is_star, key_to_purchase, rating_key, ratio, rest_sum, total
from solestat.operators.summary import SUMMARY_COLUMNS, with_designs

PARTIAL_KEYS = ("customer_id", "customer_name")


def partial(purchases: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Partial rows per ``by`` + (customer_id, customer_name), from one aggregation.

    ``by`` names extra grouping columns, such as ``("batch_id",)`` to keep
    one partial row per arrival batch.
    """
    key, star = rating_key(), is_star()
    return purchases.groupBy(*by, *PARTIAL_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        exact_sum("shoe_price").alias("price_sum"),
        rest_sum("shoe_price").alias("price_rest"),
        F.min("purchase_date").alias("first_date"),
        F.max(key).alias("best"),
        F.min(key).alias("worst"),
        F.max(F.when(star, key)).alias("best_star"),
        F.bool_or(star).alias("has_star"),
    )


def merge(parts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Merge partial rows into one per ``by`` + (customer_id, customer_name)."""
    return parts.groupBy(*by, *PARTIAL_KEYS).agg(
        F.sum("rows").alias("rows"),
        F.sum("price_sum").cast(EXACT_SUM_TYPE).alias("price_sum"),
        F.sum("price_rest").alias("price_rest"),
        F.min("first_date").alias("first_date"),
        F.max("best").alias("best"),
        F.min("worst").alias("worst"),
        F.max("best_star").alias("best_star"),
        F.bool_or("has_star").alias("has_star"),
    )


def finish(merged: DataFrame, designs: DataFrame) -> DataFrame:
    """Ten-column customer summary (documented rules) from merged partial rows and design rows.

    Expects one row per (customer_id, customer_name), as :func:`merge`
    returns, so each spelling's row count is complete.
    """
    usual = F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("customer_name").alias("name")))
    fixed = merged.groupBy("customer_id").agg(
        usual.alias("_usual"),
        F.collect_list("customer_name").alias("_names"),
        F.min("first_date").alias("first_purchase_date"),
        F.sum("rows").cast("bigint").alias("total_purchases"),
        total(F.sum("price_sum"), F.sum("price_rest")).alias("_price"),
        F.max("best").alias("_best"),
        F.min("worst").alias("_worst"),
        F.max("best_star").alias("_best_star"),
        F.bool_or("has_star").alias("has_star"),
    )
    name = F.col("_usual.name")
    summary = fixed.select(
        "customer_id",
        name.alias("customer_name"),
        F.array_sort(F.array_remove("_names", name)).alias("name_variants"),
        "first_purchase_date",
        "total_purchases",
        ratio(F.col("_price"), F.col("total_purchases")).alias("average_price"),
        key_to_purchase(F.col("_best")).alias("best_shoe"),
        key_to_purchase(F.col("_worst")).alias("worst_shoe"),
        key_to_purchase(F.col("_best_star")).alias("best_star_shoe"),
        "has_star",
    )
    niche = F.when(F.size("circle_lover_designs") > 0, F.col("circle_lover_designs"))
    found = with_designs(summary, designs, ("customer_id",)).withColumn("circle_lover_designs", niche)
    return found.select(*SUMMARY_COLUMNS)


def public(parts: DataFrame, designs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Partial rows in the published layout, each with its set of circle designs, or NULL if it has a star row."""
    keys = (*by, *PARTIAL_KEYS)
    return with_designs(parts, designs, keys, "_designs").select(
        *keys,
        F.col("rows").cast("bigint").alias("rows"),
        total(F.col("price_sum"), F.col("price_rest")).alias("price_sum"),
        "first_date",
        key_to_purchase(F.col("best")).alias("best"),
        key_to_purchase(F.col("worst")).alias("worst"),
        key_to_purchase(F.col("best_star")).alias("best_star"),
        "has_star",
        F.when(~F.col("has_star"), F.col("_designs")).alias("circle_designs"),
    )
