"""Till exports: binding to the purchases layout and counting each receipt once.

Tills export a receipt nightly and sometimes again a week later; rows that
share ``receipt_no`` and ``exported_at`` are identical. A receipt is one
purchase, and its earliest export is its content. Single-precision values
are widened to DOUBLE exactly (6.7f becomes 6.699999809265137) and never
rounded back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solestat.functions.columns import FLOAT_SUM_TYPE, exact_total
from solestat.sources.schema import PURCHASE_SCHEMA, conform

_EXPORT_CONTENT = (
    "store_code",
    "till_no",
    "customer_id",
    "customer_name",
    "purchase_date",
    "shoe_description",
    "shoe_price",
    "shoe_rating",
)


def conform_exports(exports: DataFrame) -> DataFrame:
    """Till rows in the purchases layout: bound by name, FLOAT widened exactly, extra columns dropped."""
    return conform(exports, PURCHASE_SCHEMA)


def first_exports(exports: DataFrame) -> DataFrame:
    """One row per receipt_no with the content of its earliest export and the number of exports.

    One grouped aggregation: ``min`` over a struct led by ``exported_at``
    picks the earliest export whole, combining map-side.
    """
    first = F.min(F.struct("exported_at", *_EXPORT_CONTENT))
    return exports.groupBy("receipt_no").agg(first.alias("_f"), F.count(F.lit(1)).alias("exports")).select(
        "receipt_no",
        F.col("_f.store_code").alias("store_code"),
        F.col("_f.till_no").alias("till_no"),
        F.col("_f.exported_at").alias("first_exported_at"),
        *[F.col(f"_f.{c}").alias(c) for c in _EXPORT_CONTENT[2:]],
        "exports",
    )


def first_export_of(exports: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per receipt_no with only ``columns`` of its earliest export, so the scan reads just those.

    Copies of a receipt share ``exported_at``, so the earliest export's
    values are the same whichever copy is read.
    """
    first = F.min(F.struct("exported_at", *columns))
    return exports.groupBy("receipt_no").agg(first.alias("_f")).select(
        "receipt_no", *[F.col(f"_f.{c}").alias(c) for c in columns]
    )


def daily_sales(exports: DataFrame) -> DataFrame:
    """Receipts, customers, revenue and mean rating per shop and purchase day, each receipt once."""
    receipts = first_exports(exports)
    per_day = receipts.groupBy("store_code", "purchase_date").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_distinct("customer_id").alias("customers"),
        exact_total(F.col("shoe_price").cast("double"), FLOAT_SUM_TYPE).alias("revenue"),
        exact_total(F.col("shoe_rating").cast("double"), FLOAT_SUM_TYPE).alias("_ratings"),
    )
    return per_day.select(
        "store_code",
        "purchase_date",
        "receipts",
        "customers",
        "revenue",
        (F.col("_ratings") / F.col("receipts")).alias("average_rating"),
    )


def receipt_rows(exports: DataFrame) -> DataFrame:
    """Each receipt once, in the purchases layout (earliest export's content)."""
    return conform_exports(first_exports(exports).drop("first_exported_at", "exports", "store_code", "till_no"))
