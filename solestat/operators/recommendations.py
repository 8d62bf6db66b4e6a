"""Design recommendations: colored shapes that customers with similar purchases have bought.

An item is a color and a shape of the design vocabulary. The vocabulary is a few dozen words, so what
any two items have in common is a small matrix, however many customers there are. It is summed up from
one product of matrices per batch of customers, and then scores all items for each customer in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from solestat.functions.columns import words
from solestat.operators.designs import vocabulary
from solestat.session import stored


def held_items(items: list[tuple[str, str]]) -> Column:
    """The items, as ``color shape`` in lower case, whose color is directly followed by their shape in a design; each once."""
    pairs = F.zip_with(words(), F.slice(words(), 2, F.greatest(F.size(words()), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_intersect(pairs, F.array(*[F.lit(" ".join(item).lower()) for item in items]).cast("array<string>"))


def bought_items(purchases: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    """(customer_id, items): the numbers of the items that the customer's purchases hold, for every customer."""
    numbers = {" ".join(item).lower(): F.lit(n) for n, item in enumerate(items)}
    number = F.create_map(*[x for text, n in numbers.items() for x in (F.lit(text), n)]).cast("map<string,int>")
    held = purchases.select("customer_id", F.explode_outer(held_items(items)).alias("item")).withColumn("item", F.element_at(number, F.col("item")))
    return held.groupBy("customer_id").agg(F.collect_set("item").alias("items"))


def held_matrix(lists: pa.Array, items: int) -> np.ndarray:
    """A row per customer: 1, and then 1 for each item that the customer has bought."""
    out = np.zeros((len(lists), items + 1))
    out[:, 0] = 1
    out[pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).to_numpy() + 1] = 1
    return out


def recommended_designs(purchases: DataFrame, catalog: DataFrame, count: int = 5) -> DataFrame:
    """For each customer, the ``count`` best colored shapes that they haven't bought, ranked.

    An item's score is its mean share of buyers: among all customers, and among the buyers of each item that the customer
    has. The first decides for customers without an item, and tempers rare coincidences for the others. Ties
    go to the first color and shape. Customers who have bought every item have no row.
    """
    known = vocabulary(catalog)
    items = [(color, shape) for color in known.colors for shape in known.shapes]
    customers = stored(bought_items(purchases, items), "bought-items")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(items) + 1, len(items) + 1))
        for batch in batches:
            held = held_matrix(batch.column("items"), len(items))
            total += held.T @ held
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch([pa.array(a), pa.array(b), pa.array(total.ravel())], ["a", "b", "n"])

    buyers = np.zeros((len(items) + 1, len(items) + 1))
    for row in customers.select("items").mapInArrow(count_pairs, "a bigint, b bigint, n double").groupBy("a", "b").agg(F.sum("n").alias("n")).collect():
        buyers[row.a, row.b] = row.n
    shares = buyers[:, 1:] / np.maximum(np.diag(buyers), 1)[:, None]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        colors, shapes = (pa.array([item[k] for item in items], pa.string()) for k in (0, 1))
        for batch in batches:
            held = held_matrix(batch.column("items"), len(items))
            scores = np.where(held[:, 1:] > 0, -1, held @ shares / held.sum(1, keepdims=True))
            best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
            customer, rank = np.nonzero(np.take_along_axis(scores, best, 1) >= 0)
            chosen = pa.array(best[customer, rank])
            yield pa.record_batch(
                [batch.column("customer_id").take(pa.array(customer)), pa.array(rank + 1, pa.int32()), colors.take(chosen), shapes.take(chosen)],
                ["customer_id", "item_rank", "color", "shape"],
            )

    return customers.mapInArrow(choose, "customer_id bigint, item_rank int, color string, shape string")
