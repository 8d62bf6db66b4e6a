"""The customer summary with a Python function per customer, for logic that built-in expressions cannot state.

The function never sees a customer's raw purchases: it gets the customer's
mergeable partial rows (one per exact spelling, see
:mod:`solestat.operators.partials`), which a combining aggregation builds first.
A customer with a third of all purchases therefore arrives as a few hundred
rows, not as a third of the table in one task. Customers come in Arrow batches
of thousands of rows, so there is no call to Python or data frame per customer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solestat.functions.columns import total
from solestat.operators import partials
from solestat.operators.summary import SUMMARY_COLUMNS, design_rows, niche_sets
from solestat.sources.schema import PURCHASE_COLUMNS

PURCHASE = "struct<customer_id: bigint, customer_name: string, purchase_date: date, shoe_description: string, shoe_price: double, shoe_rating: double>"
FINISHED = (
    "customer_id bigint, customer_name string, name_variants array<string>, first_purchase_date date, "
    f"total_purchases bigint, average_price double, best_shoe {PURCHASE}, worst_shoe {PURCHASE}, best_star_shoe {PURCHASE}"
)
ARROW_PURCHASE = pa.struct(
    {
        "customer_id": pa.int64(),
        "customer_name": pa.string(),
        "purchase_date": pa.date32(),
        "shoe_description": pa.string(),
        "shoe_price": pa.float64(),
        "shoe_rating": pa.float64(),
    }
)
ARROW_FINISHED = pa.schema(
    {
        "customer_id": pa.int64(),
        "customer_name": pa.string(),
        "name_variants": pa.list_(pa.string()),
        "first_purchase_date": pa.date32(),
        "total_purchases": pa.int64(),
        "average_price": pa.float64(),
        "best_shoe": ARROW_PURCHASE,
        "worst_shoe": ARROW_PURCHASE,
        "best_star_shoe": ARROW_PURCHASE,
    }
)


def finish_customer(rows: list[dict]) -> dict:
    """One customer's partial rows (one per spelling) to the fields of the documented summary but for the designs."""

    def order(purchase: dict) -> tuple:  # the fields come in the order that ranks purchases
        return tuple(purchase.values())

    usual = min((-row["rows"], row["customer_name"]) for row in rows)[1]
    count = sum(row["rows"] for row in rows)
    return {
        "customer_id": rows[0]["customer_id"],
        "customer_name": usual,
        "name_variants": sorted(row["customer_name"] for row in rows if row["customer_name"] != usual),
        "first_purchase_date": min(row["first_date"] for row in rows),
        "total_purchases": count,
        "average_price": sum(row["price"] for row in rows) / count,
        "best_shoe": max((row["best"] for row in rows), key=order),
        "worst_shoe": min((row["worst"] for row in rows), key=order),
        "best_star_shoe": max((row["best_star"] for row in rows if row["best_star"]), key=order, default=None),
    }


def grouped_summary(purchases: DataFrame, finish: Callable[[list[dict]], dict] = finish_customer) -> DataFrame:
    """The ten-column summary with ``finish`` run once per customer over their partial rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []  # a customer's rows can go on in the next batch
        for batch in batches:
            customers = [list(rows) for _, rows in groupby(held + batch.to_pylist(), itemgetter("customer_id"))]
            held = customers.pop() if customers else []
            yield pa.RecordBatch.from_pylist([finish(rows) for rows in customers], ARROW_FINISHED)
        if held:
            yield pa.RecordBatch.from_pylist([finish(held)], ARROW_FINISHED)

    parts = partials.partial(purchases.select(*PURCHASE_COLUMNS)).select(
        *partials.PARTIAL_KEYS, "rows", total(F.col("price_sum"), F.col("price_rest")).alias("price"),
        "first_date", "best", "worst", "best_star",
    )
    finished = parts.repartition("customer_id").sortWithinPartitions("customer_id").mapInArrow(run, FINISHED)
    designs = niche_sets(design_rows(purchases, ("customer_id",)), ("customer_id",))
    return finished.join(designs, "customer_id", "left").select(*SUMMARY_COLUMNS)
