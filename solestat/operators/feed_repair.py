"""Mend arriving feed rows whose fault the customer accounts or the rating scale can correct.

Only rows without a name or a customer are joined to the accounts: the first by their customer, the others
by the name key, which must lead to a single account. All other rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solestat.operators.feed import FEED_COLUMNS
from solestat.operators.names import name_key


def repaired(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """All feed rows, mended where that is possible, with the names of the mended columns in ``repaired``.

    * No customer_name: that of the customer's account.
    * No customer_id: the account with the same name key, if exactly one has it.
    * A rating above 10 and up to 100 was sent on a scale to 100, and is divided by 10.

    Each fault is judged by the row as it arrived.
    """
    scale = (F.col("shoe_rating") > 10) & (F.col("shoe_rating") <= 100)
    rows = feed.select(*FEED_COLUMNS)
    names = accounts.select("customer_id", F.col("account_name").alias("known_name"))
    keyed = accounts.select("customer_id", name_key(F.col("account_name")).alias("key")).where("key != ''")
    single = keyed.groupBy("key").agg(F.min("customer_id").alias("known_id"), F.count("*").alias("n")).where("n = 1").drop("n")

    nameless = rows.where("customer_name is null").join(names, "customer_id", "left").withColumn("known_id", F.lit(None).cast("bigint"))
    lost = rows.where("customer_name is not null and customer_id is null").withColumn("key", name_key(F.col("customer_name")))
    lost = lost.join(single, "key", "left").withColumn("known_name", F.lit(None).cast("string")).drop("key")
    others = rows.where("customer_name is not null and customer_id is not null")
    found = nameless.unionByName(lost).unionByName(others, allowMissingColumns=True)

    fixes = {"customer_id": F.col("known_id"), "customer_name": F.col("known_name"), "shoe_rating": F.when(scale, F.col("shoe_rating") / 10)}
    mended = F.array_compact(F.array(*[F.when(fix.isNotNull(), F.lit(name)) for name, fix in fixes.items()]))
    values = [F.coalesce(fixes[name], name).alias(name) if name in fixes else F.col(name) for name in FEED_COLUMNS]
    return found.select(*values, mended.alias("repaired"))
