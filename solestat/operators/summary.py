"""The per-customer purchase summary and its parts.

Two rule sets exist. ``v2`` (the default) is the documented one: best is the
highest-rated purchase, worst the lowest, the best star purchase the
highest-rated star row, and circle designs are NULL for a customer with any
star row or with no circle row. ``v1`` is what the older rule set really
computes: best and worst swapped, the *lowest*-rated star row as best star,
and an empty (not NULL) circle set for star-free customers with no circle.

Plan shape. Counts, first date, price sum, the best, worst and star rows and
the usual name are one ``groupBy`` of built-in aggregates that combine before
the shuffle, so a customer with a third of all rows reaches it as one buffer
per task. Designs are not aggregated there: a second, filtered pass takes the
distinct (customer, circle design) pairs. They meet only summaries without a star
row, and only then become the sets that are part of the answer.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solestat.functions.columns import exact_total, is_circle, is_star, key_to_purchase, rating_key, ratio

RULE_SETS = ("v1", "v2")

SUMMARY_COLUMNS = (
    "customer_id",
    "customer_name",
    "name_variants",
    "first_purchase_date",
    "total_purchases",
    "average_price",
    "best_shoe",
    "worst_shoe",
    "best_star_shoe",
    "circle_lover_designs",
)


def design_rows(
    purchases: DataFrame, keys: tuple[str, ...], star: Column | None = None, circle: Column | None = None
) -> DataFrame:
    """(``keys``, shoe_description) of the circle rows; a NULL description stands for a star row.

    ``star`` and ``circle`` replace the usual tests of a row's design. The
    rows of several batches are merged by a plain union.
    """
    star = is_star() if star is None else star
    circle = is_circle() if circle is None else circle
    design = F.when(circle & ~star, F.col("shoe_description")).alias("shoe_description")
    return purchases.where(star | circle).select(*keys, design)


def niche_sets(rows: DataFrame, keys: tuple[str, ...], out: str = "circle_lover_designs") -> DataFrame:
    """Sorted distinct designs of ``design_rows`` per ``keys``, for the key values without a star row.

    Both sides are made distinct before they are joined, and a key with a star
    row is dropped before anything is collected.
    """
    starred = rows.where(F.col("shoe_description").isNull()).select(*keys).distinct()
    pairs = rows.where(F.col("shoe_description").isNotNull()).select(*keys, "shoe_description").distinct()
    return (
        pairs.join(starred, list(keys), "left_anti")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("shoe_description")).alias(out))
    )


def with_designs(rows: DataFrame, designs: DataFrame, keys: tuple[str, ...], out: str = "circle_lover_designs") -> DataFrame:
    """Add to each of ``rows`` without a star row its sorted distinct designs of ``design_rows``; the others get none.

    ``rows`` has one row per ``keys``, with ``has_star``. Both sides arrive by the same keys, so the
    designs are collected where they are joined.
    """
    pairs = designs.where(F.col("shoe_description").isNotNull()).select(*keys, F.col("shoe_description").alias("_design")).distinct()
    pairs = pairs.withColumnsRenamed({key: f"_of_{key}" for key in keys})
    same = reduce(and_, [F.col(key) == F.col(f"_of_{key}") for key in keys])
    others = [name for name in rows.columns if name not in keys]
    joined = rows.join(pairs, same & ~F.col("has_star"), "left").groupBy(*keys)
    collected = F.array_sort(F.collect_list("_design")).alias(out)
    return joined.agg(F.first(F.struct(*others)).alias("_row"), collected).select(*keys, "_row.*", out)


def summary_column(rules: str = "v2", star: Column | None = None) -> Column:
    """The summary fields from customer_name to best_star_shoe as one struct-valued aggregate, and ``has_star``.

    Usable in any ``agg``, next to other aggregates and under any grouping.
    """
    if rules not in RULE_SETS:
        raise ValueError(f"unknown rule set {rules!r}; expected one of {RULE_SETS}")
    key, star = rating_key(), is_star() if star is None else star
    name = F.mode("customer_name", True)
    count = F.count(F.lit(1))
    if rules == "v2":
        best, worst, best_star = F.max(key), F.min(key), F.max(F.when(star, key))
    else:
        best, worst, best_star = F.min(key), F.max(key), F.min(F.when(star, key))
    return F.struct(
        name.alias("customer_name"),
        F.array_sort(F.array_remove(F.collect_set("customer_name"), name)).alias("name_variants"),
        F.min("purchase_date").alias("first_purchase_date"),
        count.alias("total_purchases"),
        ratio(exact_total("shoe_price"), count).alias("average_price"),
        key_to_purchase(best).alias("best_shoe"),
        key_to_purchase(worst).alias("worst_shoe"),
        key_to_purchase(best_star).alias("best_star_shoe"),
        F.coalesce(F.bool_or(star), F.lit(False)).alias("has_star"),
    )


def summary_by(
    purchases: DataFrame,
    keys: tuple[str, ...],
    rules: str = "v2",
    star: Column | None = None,
    circle: Column | None = None,
) -> DataFrame:
    """The summary for each combination of the columns ``keys``, such as the customer and a calendar month."""
    fixed = purchases.groupBy(*keys).agg(summary_column(rules, star).alias("_s")).select(*keys, "_s.*")
    found = with_designs(fixed, design_rows(purchases, keys, star, circle), keys)
    shown = ~F.col("has_star") if rules == "v1" else F.size("circle_lover_designs") > 0
    found = found.withColumn("circle_lover_designs", F.when(shown, F.col("circle_lover_designs")))
    return found.select(*keys, *SUMMARY_COLUMNS[1:])


def customer_summary(purchases: DataFrame, rules: str = "v2") -> DataFrame:
    """One ten-column summary row per customer, under rule set ``v2`` or ``v1``."""
    return summary_by(purchases, ("customer_id",), rules)


def whole_word_summary(purchases: DataFrame) -> DataFrame:
    """The documented summary with designs told by whole words in any case: 'Star' counts, 'mustard' does not."""
    words = F.split(F.lower("shoe_description"), r"(?U)\s+")
    star, circle = (F.array_contains(words, word) for word in ("star", "circle"))
    return summary_by(purchases, ("customer_id",), "v2", star, circle)


def summary_preview(purchases: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` summaries with the smallest customer_id, ascending: the same rows every run.

    The ``n`` ids are found first and filter the scan, so only these customers are summarized.
    """
    ids = purchases.select("customer_id").distinct().orderBy("customer_id").limit(n).collect()
    chosen = purchases.where(F.col("customer_id").isin([row.customer_id for row in ids]))
    return customer_summary(chosen).orderBy("customer_id")


def customer_names(purchases: DataFrame) -> DataFrame:
    """Usual spelling (most rows, smallest on ties), its row count, and the other spellings.

    Counts are taken per (customer, spelling) first, so a customer with
    very many rows arrives at the second step as one row per spelling.
    """
    counts = purchases.groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("rows"))
    per = counts.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("rows")).alias("neg"), F.col("customer_name").alias("name"))).alias("_top"),
        F.collect_list("customer_name").alias("_names"),
        F.count(F.lit(1)).alias("distinct_names"),
    )
    usual = F.col("_top.name")
    return per.select(
        "customer_id",
        usual.alias("usual_name"),
        (-F.col("_top.neg")).alias("usual_name_rows"),
        "distinct_names",
        F.array_sort(F.array_remove("_names", usual)).alias("name_variants"),
    )


def purchase_stats(purchases: DataFrame) -> DataFrame:
    """Per customer: purchases (repeats count), first purchase day and exact mean price."""
    return purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.min("purchase_date").alias("first_purchase_date"),
        exact_total("shoe_price").alias("_sum"),
    ).select(
        "customer_id",
        "total_purchases",
        "first_purchase_date",
        ratio(F.col("_sum"), F.col("total_purchases")).alias("average_price"),
    )


def best_worst_purchases(purchases: DataFrame) -> DataFrame:
    """Per customer, the highest- and lowest-rated rows, whole, with their ratings."""
    key = rating_key()
    agg = purchases.groupBy("customer_id").agg(F.max(key).alias("_hi"), F.min(key).alias("_lo"))
    return agg.select(
        "customer_id",
        key_to_purchase(F.col("_hi")).alias("best_shoe"),
        key_to_purchase(F.col("_lo")).alias("worst_shoe"),
        F.col("_hi.shoe_rating").alias("best_rating"),
        F.col("_lo.shoe_rating").alias("worst_rating"),
    )


def _star_extreme(purchases: DataFrame, highest: bool, name: str) -> DataFrame:
    key = rating_key()
    pick = F.max(key) if highest else F.min(key)
    agg = purchases.where(is_star()).groupBy("customer_id").agg(
        pick.alias("_k"), F.count(F.lit(1)).alias("star_rows")
    )
    return agg.select(
        "customer_id",
        key_to_purchase(F.col("_k")).alias(f"{name}_shoe"),
        F.col("_k.shoe_rating").alias(f"{name}_rating"),
        "star_rows",
    )


def best_star_purchase(purchases: DataFrame) -> DataFrame:
    """For customers with a star row: the highest-rated star row and the number of star rows."""
    return _star_extreme(purchases, True, "best_star")


def lowest_star_purchase(purchases: DataFrame) -> DataFrame:
    """For customers with a star row: the lowest-rated star row (the older rules' best star)."""
    return _star_extreme(purchases, False, "lowest_star")


def _design_flags(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(
        F.count(F.when(is_star(), 1)).alias("star_rows"),
        F.count(F.when(is_circle(), 1)).alias("circle_rows"),
    )


def circle_lover_designs(purchases: DataFrame, rules: str = "v2") -> DataFrame:
    """Circle designs of star-free customers.

    ``v2``: customers with no star row and at least one circle row, with
    their distinct circle descriptions. ``v1``: every customer with no star
    row, the set possibly empty.
    """
    flags = _design_flags(purchases).where(F.col("star_rows") == 0)
    designs = niche_sets(design_rows(purchases, ("customer_id",)), ("customer_id",))
    if rules == "v2":
        out = flags.where(F.col("circle_rows") > 0).join(designs, "customer_id", "inner")
    elif rules == "v1":
        out = flags.join(designs, "customer_id", "left")
    else:
        raise ValueError(f"unknown rule set {rules!r}; expected one of {RULE_SETS}")
    return out.select(
        "customer_id",
        F.coalesce("circle_lover_designs", F.array().cast("array<string>")).alias("circle_lover_designs"),
        "circle_rows",
    )


def summary_shoe_rows(purchases: DataFrame) -> DataFrame:
    """Best, worst and best star rows of each customer as plain purchase rows with a role."""
    key = rating_key()
    agg = purchases.groupBy("customer_id").agg(
        F.max(key).alias("best"), F.min(key).alias("worst"), F.max(F.when(is_star(), key)).alias("best_star")
    )
    roles = F.array(
        *[F.struct(F.lit(r).alias("role"), key_to_purchase(F.col(r)).alias("row")) for r in ("best", "worst", "best_star")]
    )
    return (
        agg.select(F.explode(roles).alias("r"))
        .where(F.col("r.row").isNotNull())
        .select(F.col("r.role").alias("role"), "r.row.*")
    )


def summary_rules_diff(purchases: DataFrame) -> DataFrame:
    """Per customer, where the ``v1`` and ``v2`` rule sets answer differently."""
    star_rating = F.when(is_star(), F.col("shoe_rating"))
    agg = purchases.groupBy("customer_id").agg(
        F.max("shoe_rating").alias("best_rating_v2"),
        F.min("shoe_rating").alias("best_rating_v1"),
        F.max(star_rating).alias("star_rating_v2"),
        F.min(star_rating).alias("star_rating_v1"),
        F.count(F.when(is_star(), 1)).alias("_stars"),
        F.count(F.when(is_circle(), 1)).alias("_circles"),
    )
    return agg.select(
        "customer_id",
        "best_rating_v2",
        "best_rating_v1",
        (F.col("best_rating_v2") != F.col("best_rating_v1")).alias("best_differs"),
        "star_rating_v2",
        "star_rating_v1",
        F.coalesce(F.col("star_rating_v2") != F.col("star_rating_v1"), F.lit(False)).alias("star_differs"),
        ((F.col("_stars") == 0) & (F.col("_circles") == 0)).alias("designs_differ"),
    )


def summary_segments(purchases: DataFrame) -> DataFrame:
    """Customers and purchases in the star, circle-niche and neither segments; all three always present."""
    flags = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_star(), 1)).alias("stars"),
        F.count(F.when(is_circle(), 1)).alias("circles"),
    )
    segment = (
        F.when(F.col("stars") > 0, "star").when(F.col("circles") > 0, "circle").otherwise("neither")
    )
    counts = flags.groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("rows").alias("purchases")
    )
    spark = purchases.sparkSession
    all_segments = spark.createDataFrame([("star",), ("circle",), ("neither",)], "segment string")
    return all_segments.join(F.broadcast(counts), "segment", "left").select(
        "segment",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
    )


def star_purchases(purchases: DataFrame) -> DataFrame:
    """Rows whose design is a star design, unchanged, repeats kept."""
    return purchases.where(is_star())


def circle_purchases(purchases: DataFrame) -> DataFrame:
    """Rows whose design is a circle design (a circle and no star), unchanged, repeats kept."""
    return purchases.where(is_circle())


def summary_metrics(summaries: DataFrame) -> DataFrame:
    """Headline figures of a saved summary table, in one row, from one aggregation.

    customers, purchases, purchases per customer, the shares of customers
    who bought a star design, who are in the no-star circle niche and who
    used more than one spelling, the mean price over all purchases (each
    customer's mean weighted by their purchases) and the mean best and
    worst rating.
    """
    n = F.count(F.lit(1))
    purchases = F.sum("total_purchases")

    def share(cond: Column) -> Column:
        return F.count(F.when(cond, 1)) / n

    return summaries.agg(
        n.alias("customers"),
        purchases.cast("bigint").alias("purchases"),
        (purchases / n).alias("purchases_per_customer"),
        share(F.col("best_star_shoe").isNotNull()).alias("star_customer_share"),
        share(F.col("circle_lover_designs").isNotNull()).alias("circle_lover_share"),
        share(F.size("name_variants") > 0).alias("name_variant_share"),
        (F.sum(F.col("average_price") * F.col("total_purchases")) / purchases).alias("mean_price"),
        F.avg("best_shoe.shoe_rating").alias("mean_best_rating"),
        F.avg("worst_shoe.shoe_rating").alias("mean_worst_rating"),
    )
