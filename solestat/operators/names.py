"""Customer name spellings: cleaned name keys, distance to the account name, and linked customers.

A spelling's *name key* is its Unicode NFC form, lower-cased, with runs
of white space made one space and outer spaces removed, so case, spacing
and composed versus decomposed accents stop mattering. Spark SQL has no
Unicode normalization, so the key comes from a vectorized pandas UDF; it
is applied to the distinct (customer, spelling) pairs, after one
map-side-combined aggregation, never to every purchase row.

Linked customers (two customers share a non-empty name key) form groups:
the connected components of the links from each customer to the first
customer of each of its shared keys.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from solestat.functions.graph import connected_components
from solestat.session import stored


@pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """NFC form, full lower case, white space runs made one space, outer spaces removed."""
    return names.str.normalize("NFC").str.lower().str.replace(r"\s+", " ", regex=True).str.strip(" ")


def spellings(purchases: DataFrame) -> DataFrame:
    """Rows per (customer_id, exact spelling)."""
    return purchases.groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("rows"))


def keyed_spellings(purchases: DataFrame) -> DataFrame:
    """Rows per (customer_id, exact spelling) with the spelling's name key."""
    return spellings(purchases).withColumn("name_key", name_key(F.col("customer_name")))


def normalized_names(purchases: DataFrame) -> DataFrame:
    """Per customer: the name key with the most rows, its rows, the other keys and the count of exact spellings."""
    per_key = keyed_spellings(purchases).groupBy("customer_id", "name_key").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("exact")
    )
    usual = F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("name_key").alias("key")))
    per_customer = per_key.groupBy("customer_id").agg(
        usual.alias("_usual"),
        F.collect_list("name_key").alias("_keys"),
        F.sum("exact").alias("spellings"),
    )
    key = F.col("_usual.key")
    return per_customer.select(
        "customer_id",
        key.alias("usual_key"),
        (-F.col("_usual.neg_rows")).cast("bigint").alias("usual_key_rows"),
        F.array_sort(F.array_remove("_keys", key)).alias("key_variants"),
        F.col("spellings").cast("bigint").alias("spellings"),
    )


def spelling_distance(purchases: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per customer with an account and exact spelling: rows, edit distance to the account name, same key."""
    names = spellings(purchases).join(accounts.select("customer_id", "account_name"), "customer_id")
    return names.select(
        "customer_id",
        "customer_name",
        "account_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.levenshtein("customer_name", "account_name").cast("int").alias("distance"),
        (name_key(F.col("customer_name")) == name_key(F.col("account_name"))).alias("same_after_cleanup"),
    )


def shared_spelling_groups(purchases: DataFrame) -> DataFrame:
    """Customers linked through shared non-empty name keys, with group id, group size and shared keys."""
    pairs = keyed_spellings(purchases).where(F.col("name_key") != "").select("customer_id", "name_key").distinct()
    shared = pairs.groupBy("name_key").agg(F.count(F.lit(1)).alias("_customers")).where(F.col("_customers") >= 2)
    edges = stored(pairs.join(shared.select("name_key"), "name_key", "left_semi"), "shared-spellings")
    first = edges.groupBy("name_key").agg(F.min("customer_id").alias("first"))
    labels = connected_components(edges.join(first, "name_key"), "customer_id", "first").select(
        F.col("node").alias("customer_id"), F.col("component").alias("label")
    )
    shared_keys = edges.groupBy("customer_id").agg(F.count(F.lit(1)).alias("shared_keys"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "label")
        .join(shared_keys, "customer_id")
        .select(
            "customer_id",
            F.col("label").alias("group_id"),
            F.col("group_size").cast("bigint").alias("group_size"),
            F.col("shared_keys").cast("bigint").alias("shared_keys"),
        )
    )
