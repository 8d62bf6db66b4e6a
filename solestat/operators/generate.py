"""Synthetic customers and purchases, generated as one distributed Spark job.

The job starts from the account ids, spreads them over a chosen number of
partitions, draws each customer's true name, cohort and purchase count,
explodes one row per purchase and draws every field of the row with
built-in expressions. There is no shuffle after the initial spread, so
each partition becomes one output file and the job scales with the
number of executors. Every draw is a hash of (seed, customer, purchase
number, field), see :mod:`solestat.functions.random`.

Distributions (fixed vocabulary):

- true name: two words of 3 to 12 random letters or digits;
- purchases per customer: ``max(1, floor(A - 5 + 10u + 0.5))``, i.e.
  A-5 .. A+5 with the two ends at half weight;
- name typo: with probability 0.1 one character at 1-based position
  ``max(1, k)``, k uniform on 0 .. length-3, becomes a random letter or
  digit;
- design: each shape included independently in a fixed order, each with
  its own uniformly drawn color, as ``<color> <shape>`` joined by spaces;
  one bare color when no shape is drawn;
- day uniform over 2020-01-01 .. 2022-12-31 (UTC), price uniform on
  [20, 60), rating uniform on [0, 1).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from solestat.functions.random import ALPHANUMERIC, pick, random_string, uniform

# Shapes with their inclusion probability, in the order they appear in a design,
# and the circle-lover cohort's probabilities where they differ.
SHAPE_RATES = (
    ("star", 0.2),
    ("circle", 0.2),
    ("square", 0.4),
    ("triangle", 0.4),
    ("rhombus", 0.3),
    ("hexagon", 0.5),
    ("crescent", 0.1),
    ("pentagon", 0.3),
)
LOVER_OVERRIDES = {"circle": 0.6, "star": 0.0}

# Colors, drawn uniformly.
COLORS = ("red", "blue", "green", "yellow", "orange", "purple")

TYPO_RATE = 0.1
FIRST_DAY = datetime.date(2020, 1, 1)
LAST_DAY = datetime.date(2022, 12, 31)
# purchases of customers without an account fall on the days of instants from here on
FIRST_INSTANT = datetime.datetime(2020, 1, 1, 18, 46, 32)
SPAN_DAYS = 1096


def purchase_count(u: Column, average: int) -> Column:
    """``max(1, floor(A - 5 + 10u + 0.5))``: A-5 .. A+5, the ends at half weight."""
    return F.greatest(F.lit(1), F.floor(F.lit(average - 5) + F.lit(10.0) * u + F.lit(0.5))).cast("bigint")


def customer_ids(spark: SparkSession, n: int, partitions: int, first_id: int = 0) -> DataFrame:
    """Ids ``first_id`` .. ``first_id + n - 1`` in ``partitions`` partitions, unlabeled, as the generator's input.

    A range needs no shuffle: each partition produces its own id range.
    """
    return spark.range(first_id, first_id + n, 1, partitions).select(
        F.col("id").alias("customer_id"), F.lit(None).cast("boolean").alias("circle_lover")
    )


def spread(accounts: DataFrame, partitions: int) -> DataFrame:
    """Accounts hash-partitioned by id over ``partitions`` partitions (the generator's only shuffle)."""
    return accounts.repartition(partitions, "customer_id")


def customers(
    accounts: DataFrame,
    average: int = 30,
    lover_share: float = 0.25,
    partitions: int = 8,
    seed: int = 0,
    use_labels: bool = True,
) -> DataFrame:
    """One stand-in customer per account: random true name, cohort and purchase count.

    ``circle_lover`` is the account's label where present (and
    ``use_labels``), else drawn with probability ``lover_share``.
    """
    ids = spread(accounts.select("customer_id", "circle_lover"), partitions)
    words = [
        random_string(seed, f"name{w}", F.lit(3) + pick(uniform(seed, f"len{w}", "customer_id"), 10), "customer_id")
        for w in (1, 2)
    ]
    drawn = uniform(seed, "lover", "customer_id") < F.lit(lover_share)
    lover = F.coalesce(F.col("circle_lover"), drawn) if use_labels else drawn
    return ids.select(
        "customer_id",
        F.concat_ws(" ", *words).alias("customer_name"),
        lover.alias("circle_lover"),
        purchase_count(uniform(seed, "count", "customer_id"), average).alias("purchase_count"),
    )


def with_typo(name: Column, seed: int, rate: float = TYPO_RATE) -> Column:
    """With probability ``rate``, one character at position max(1, k), k on 0..length-3, replaced."""
    row = ("customer_id", "n")
    k = pick(uniform(seed, "typo_pos", *row), F.greatest(F.length(name) - 2, F.lit(1)))
    ch = F.substring(F.lit(ALPHANUMERIC), pick(uniform(seed, "typo_char", *row), 62) + 1, 1)
    changed = F.overlay(name, ch, F.greatest(k, F.lit(1)), F.lit(1))
    return F.when(uniform(seed, "typo", *row) < F.lit(rate), changed).otherwise(name)


def _color(seed: int, tag: str, colors: tuple[str, ...], weights: tuple[float, ...] | None) -> Column:
    u = uniform(seed, tag, "customer_id", "n")
    if weights is None:
        return F.element_at(F.array(*[F.lit(c) for c in colors]), pick(u, len(colors)) + 1)
    total = sum(weights)
    expr, upto = None, 0.0
    for color, w in zip(colors[:-1], weights[:-1]):
        upto += w / total
        expr = F.when(u < F.lit(upto), F.lit(color)) if expr is None else expr.when(u < F.lit(upto), F.lit(color))
    return expr.otherwise(F.lit(colors[-1])) if expr is not None else F.lit(colors[-1])


def design(
    seed: int,
    shapes: tuple[tuple[str, float, float], ...],
    colors: tuple[str, ...],
    color_weights: tuple[float, ...] | None = None,
) -> Column:
    """A design: each (shape, rate, lover_rate) included with its rate, each with its own color."""
    pieces = []
    for shape, rate, lover_rate in shapes:
        p = F.when(F.col("circle_lover"), F.lit(lover_rate)).otherwise(F.lit(rate))
        drawn = uniform(seed, f"shape_{shape}", "customer_id", "n") < p
        color = _color(seed, f"color_{shape}", colors, color_weights)
        pieces.append(F.when(drawn, F.concat_ws(" ", color, F.lit(shape))))
    joined = F.concat_ws(" ", *pieces)
    return F.when(joined == F.lit(""), _color(seed, "bare_color", colors, color_weights)).otherwise(joined)


def _day(seed: int) -> Column:
    """A UTC day, uniform from ``FIRST_DAY`` to ``LAST_DAY``."""
    days = (LAST_DAY - FIRST_DAY).days + 1
    return F.date_add(F.lit(FIRST_DAY), pick(uniform(seed, "day", "customer_id", "n"), days))


def _day_of_instant(seed: int) -> Column:
    """The UTC day of an instant, uniform from ``FIRST_INSTANT`` on for ``SPAN_DAYS`` days: both end days are rarer."""
    start = (FIRST_INSTANT - datetime.datetime(1970, 1, 1)).total_seconds() / 86400
    days = F.lit(start) + F.lit(float(SPAN_DAYS)) * uniform(seed, "day", "customer_id", "n")
    return F.date_from_unix_date(F.floor(days).cast("int"))


def _rows(people: DataFrame, seed: int, description: Column, day: Column) -> DataFrame:
    rows = people.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("purchase_count"))).alias("n"))
    return rows.select(
        "customer_id",
        with_typo(F.col("customer_name"), seed).alias("customer_name"),
        day.alias("purchase_date"),
        description.alias("shoe_description"),
        (F.lit(20.0) + F.lit(40.0) * uniform(seed, "price", "customer_id", "n")).alias("shoe_price"),
        uniform(seed, "rating", "customer_id", "n").alias("shoe_rating"),
    )


def purchases(
    accounts: DataFrame, average: int = 30, lover_share: float = 0.25, partitions: int = 8, seed: int = 0
) -> DataFrame:
    """Purchases for every account id with the fixed shape and color vocabulary and random true names."""
    people = customers(accounts, average, lover_share, partitions, seed, use_labels=False)
    shapes = tuple((s, r, LOVER_OVERRIDES.get(s, r)) for s, r in SHAPE_RATES)
    return _rows(people, seed, design(seed, shapes, COLORS), _day(seed))


def purchases_of_new_customers(
    spark: SparkSession, n: int, average: int = 30, lover_share: float = 0.25, partitions: int = 8, seed: int = 0
) -> DataFrame:
    """Purchases of ``n`` customers with the ids 0 to ``n - 1``, who need no account table."""
    people = customers(customer_ids(spark, n, partitions), average, lover_share, partitions, seed, use_labels=False)
    shapes = tuple((s, r, LOVER_OVERRIDES.get(s, r)) for s, r in SHAPE_RATES)
    return _rows(people, seed, design(seed, shapes, COLORS), _day_of_instant(seed))


def catalog_vocabulary(catalog: DataFrame) -> tuple[tuple[tuple[str, float, float], ...], tuple[str, ...], tuple]:
    """Shapes (with rates) and colors (with shares) of the catalog, in its row order.

    The catalog is a fixed vocabulary that doesn't grow with the purchases;
    it becomes constants of the plan.
    """
    ordered = catalog.withColumn("_i", F.monotonically_increasing_id())
    rows = ordered.orderBy("_i").collect()
    shapes = tuple(
        (r["token"], r["base_rate"], r["lover_rate"] if r["lover_rate"] is not None else r["base_rate"])
        for r in rows
        if r["kind"] == "shape"
    )
    color_rows = [r for r in rows if r["kind"] == "color"]
    return shapes, tuple(r["token"] for r in color_rows), tuple(r["base_rate"] for r in color_rows)


def purchases_for_accounts(
    accounts: DataFrame,
    catalog: DataFrame,
    average: int = 30,
    lover_share: float = 0.25,
    partitions: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Purchases for the existing accounts under their registered names, rates from the design catalog."""
    shapes, colors, shares = catalog_vocabulary(catalog)
    ids = spread(accounts.select("customer_id", "account_name", "circle_lover"), partitions)
    drawn = uniform(seed, "lover", "customer_id") < F.lit(lover_share)
    people = ids.select(
        "customer_id",
        F.col("account_name").alias("customer_name"),
        F.coalesce(F.col("circle_lover"), drawn).alias("circle_lover"),
        purchase_count(uniform(seed, "count", "customer_id"), average).alias("purchase_count"),
    )
    return _rows(people, seed, design(seed, shapes, colors, shares), _day(seed))
