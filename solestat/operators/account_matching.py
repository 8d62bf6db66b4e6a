"""Pairs of accounts whose registered names are nearly the same.

Names are compared by their name keys (see ``names``), each distinct key once. Not all
pairs of keys are compared: a key is cut into four parts, and two edits leave at least two of them
whole. Keys that have two parts in common, at places that two edits can explain, are candidates, and
only their edit distance is measured. Two parts are about half of a name, so a frequent first name or surname
alone doesn't bring its bearers together.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solestat.operators.names import name_key
from solestat.session import stored

EDITS = 2
PARTS = EDITS + 2


def part(key: Column, length: Column, number: Column, shift: Column) -> Column:
    """The text of ``key`` at part ``number`` of a key of ``length`` code points, ``shift`` further on."""
    start, end = (F.floor(n * length / PARTS).cast("int") for n in (number, number + 1))
    return F.when(start + shift >= 0, F.substring(key, start + shift + 1, end - start))


def shared_parts(keys: DataFrame, places: list[tuple[int, ...]]) -> DataFrame:
    """(name_key, mark): a mark for each of ``places`` (two part numbers, their shifts, code points more than the other key)."""
    fields = ("a", "b", "shift_a", "shift_b", "longer")
    options = F.array(*[F.struct(*[F.lit(n).alias(name) for name, n in zip(fields, place)]) for place in places])
    rows = keys.select("name_key", F.length("name_key").alias("length"), F.explode(options).alias("at")).select("name_key", "length", "at.*")
    length = F.col("length") - F.col("longer")
    texts = [part(F.col("name_key"), length, F.col(name), F.col(f"shift_{name}")) for name in ("a", "b")]
    rows = rows.where(length > 0).select("name_key", F.xxhash64(length, "a", "b", *texts).alias("mark"), *[t.isNotNull().alias(n) for t, n in zip(texts, "xy")])
    return rows.where("x and y").select("name_key", "mark").distinct()


def near_keys(keys: DataFrame) -> DataFrame:
    """(key_a, key_b, distance) for each two different rows of ``keys`` (name_key, distinct) within two edits of each other.

    ``key_a`` is the shorter one, or the smaller one of two equally long keys.
    """
    pairs = list(combinations(range(PARTS), 2))
    # characters added before the first part, before the second one and in all; each change of them takes an edit
    shifts = [
        (a, b, longer)
        for a, b, longer in product(range(-EDITS, EDITS + 1), range(-EDITS, EDITS + 1), range(EDITS + 1))
        if abs(a) + abs(b - a) + abs(longer - b) <= EDITS
    ]
    short = shared_parts(keys, [(*pair, 0, 0, 0) for pair in pairs]).withColumnRenamed("name_key", "key_a")
    long = shared_parts(keys, [(*pair, *shift) for pair in pairs for shift in shifts]).withColumnRenamed("name_key", "key_b")
    lengths = F.length("key_a"), F.length("key_b")
    ordered = (lengths[0] < lengths[1]) | ((lengths[0] == lengths[1]) & (F.col("key_a") < F.col("key_b")))
    # a key has up to a hundred marks, which Spark doesn't foresee: it would take them for few enough to broadcast
    found = short.hint("merge").join(long, "mark").where(ordered).withColumn("distance", F.levenshtein("key_a", "key_b", EDITS))
    return found.where("distance >= 0").select("key_a", "key_b", "distance").distinct()


def duplicate_candidates(accounts: DataFrame) -> DataFrame:
    """Pairs of accounts whose name keys are at most two edits apart, with the distance.

    Accounts with the same name are pairs with each other, so a name that many accounts share
    gives as many rows as it has pairs. Accounts without a name are left out.
    """
    named = accounts.select("customer_id", "account_name", name_key(F.col("account_name")).alias("name_key"))
    named = stored(named.where("name_key != ''"), "account-names")
    tasks = int(named.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small now, but not with all their marks
    keys = named.select("name_key").repartition(tasks, "name_key").distinct()
    same = keys.selectExpr("name_key as key_a", "name_key as key_b", "0 as distance")
    left, right = (named.select(*[F.col(c).alias(f"{c}_{side}") for c in named.columns]) for side in "ab")
    found = (
        near_keys(keys)
        .unionByName(same)
        .join(left.withColumnRenamed("name_key_a", "key_a"), "key_a")
        .join(right.withColumnRenamed("name_key_b", "key_b"), "key_b")
        .where("key_a != key_b or customer_id_a < customer_id_b")
    )
    first = F.col("customer_id_a") < F.col("customer_id_b")
    return found.select(
        F.least("customer_id_a", "customer_id_b").alias("customer_id_a"),
        F.greatest("customer_id_a", "customer_id_b").alias("customer_id_b"),
        F.when(first, F.col("account_name_a")).otherwise(F.col("account_name_b")).alias("name_a"),
        F.when(first, F.col("account_name_b")).otherwise(F.col("account_name_a")).alias("name_b"),
        F.col("distance").cast("int").alias("distance"),
    )
