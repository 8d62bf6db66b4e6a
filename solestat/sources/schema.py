"""Schemas of the shop's tables and binding of other layouts to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASE_COLUMNS = (
    "customer_id",
    "customer_name",
    "purchase_date",
    "shoe_description",
    "shoe_price",
    "shoe_rating",
)

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("shoe_description", T.StringType()),
        T.StructField("shoe_price", T.DoubleType()),
        T.StructField("shoe_rating", T.DoubleType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("arrived_at", T.TimestampType())]
    + list(PURCHASE_SCHEMA.fields)
)

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("circle_lover", T.BooleanType()),
    ]
)

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("store_code", T.StringType()),
        T.StructField("till_no", T.IntegerType()),
        T.StructField("receipt_no", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("shoe_rating", T.FloatType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("shoe_price", T.FloatType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("shoe_description", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("base_rate", T.DoubleType()),
        T.StructField("lover_rate", T.DoubleType()),
    ]
)

# Source types that convert to a target type without losing information.
_SAFE_SOURCES: dict[type, tuple[type, ...]] = {
    T.LongType: (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    T.IntegerType: (T.ByteType, T.ShortType, T.IntegerType),
    T.DoubleType: (T.ByteType, T.ShortType, T.IntegerType, T.FloatType, T.DoubleType),
    T.FloatType: (T.ByteType, T.ShortType, T.FloatType),
    T.StringType: (T.StringType,),
    T.DateType: (T.DateType,),
    T.TimestampType: (T.TimestampType,),
    T.BooleanType: (T.BooleanType,),
}


class SchemaMismatch(ValueError):
    """A source lacks a required column or holds it in an unsafe type."""


def check_columns(schema: T.StructType, target: T.StructType) -> None:
    """Raise SchemaMismatch naming the first missing or narrowing column.

    Columns bind by exact name. Extra source columns are fine. Only the
    schema is inspected, so this fails before any job runs.
    """
    found = {f.name: f.dataType for f in schema.fields}
    for field in target.fields:
        if field.name not in found:
            raise SchemaMismatch(f"column {field.name!r} is missing")
        have = found[field.name]
        allowed = _SAFE_SOURCES.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(have, allowed):
            raise SchemaMismatch(
                f"column {field.name!r} has type {have.simpleString()}, "
                f"which does not widen safely to {field.dataType.simpleString()}"
            )


def conform(df: DataFrame, target: T.StructType = PURCHASE_SCHEMA) -> DataFrame:
    """Bind ``df`` to ``target`` by name: widen safely, drop extra columns, keep order of ``target``."""
    check_columns(df.schema, target)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])


def invalid_purchase(prefix: str = "") -> Column:
    """True where a purchase cannot be summarized: a NULL column or a NaN price or rating."""
    c = {name: F.col(prefix + name) for name in PURCHASE_COLUMNS}
    bad = F.lit(False)
    for name in PURCHASE_COLUMNS:
        bad = bad | c[name].isNull()
    return bad | F.isnan(c["shoe_price"]) | F.isnan(c["shoe_rating"])


def require_valid(df: DataFrame, on_invalid: str = "error") -> DataFrame:
    """Apply the NULL/NaN rule to purchase rows.

    ``error`` fails the job on the first invalid row, ``drop`` removes such
    rows and ``keep`` passes everything on unchanged.
    """
    if on_invalid == "keep":
        return df
    if on_invalid == "drop":
        return df.where(~invalid_purchase())
    if on_invalid == "error":
        check = F.assert_true(~invalid_purchase(), "purchase row with a NULL column or a NaN price or rating")
        return df.where(check.isNull())
    raise ValueError(f"on_invalid must be 'error', 'drop' or 'keep', not {on_invalid!r}")
