"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solestat.session import stored

#: Bit masks that reorder the node ids from round to round; the first leaves them as they are.
ORDERS = (0, 0x2AAAAAAAAAAAAAAA, 0x1C71C71C71C71C71, 0x5A5A3C3C0F0F5A5B, 0x13579BDF02468ACE)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``: ``component`` is the smallest node it is linked to, directly or not.

    ``a`` and ``b`` are BIGINT columns; links with a null end are ignored and
    a link of a node to itself only makes the node appear. In each round every
    node joins the smallest of its neighbours and itself, and the links are
    rewritten between the joined nodes. What counts as smallest changes from
    round to round, so a long chain shrinks by a constant factor each time
    instead of passing one label along it link by link. Only ``min`` and
    joins are used, so a node with very many links is no burden for one task.
    Every round is written to the shared folder and survives lost executors.
    """
    given = stored(
        links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct(),
        "links",
    )
    rest, labels, turn = given.where("a != b"), None, 0
    while not rest.isEmpty():
        order = F.lit(ORDERS[turn % len(ORDERS)]).cast("bigint")
        ends = rest.select(F.col("a").alias("node"), F.col("b").alias("other")).union(rest.select("b", "a"))
        nearest = F.least(F.min(F.col("other").bitwiseXOR(order)), F.col("node").bitwiseXOR(order))
        joined = stored(ends.groupBy("node").agg(nearest.bitwiseXOR(order).alias("into")), "joined")
        to_a = joined.select(F.col("node").alias("a"), F.col("into").alias("into_a"))
        to_b = joined.select(F.col("node").alias("b"), F.col("into").alias("into_b"))
        rest = stored(
            rest.join(to_a, "a")
            .join(to_b, "b")
            .where("into_a != into_b")
            .select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b"))
            .distinct(),
            "links",
        )
        if labels is None:
            labels = joined
        else:
            step = joined.select(F.col("node").alias("into"), F.col("into").alias("next"))
            labels = labels.join(step, "into", "left").select("node", F.coalesce("next", "into").alias("into"))
        turn += 1
    alone = given.where("a = b").select(F.col("a").alias("node"))
    if labels is None:
        return alone.select("node", F.col("node").alias("component"))
    labels = stored(labels, "labels")
    smallest = labels.groupBy("into").agg(F.min("node").alias("component"))
    return (
        labels.join(smallest, "into")
        .select("node", "component")
        .union(alone.join(labels, "node", "left_anti").select("node", F.col("node").alias("component")))
    )
