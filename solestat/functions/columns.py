"""Column expressions shared by the operators.

A purchase has no identifier, so ordering by rating alone leaves ties
open. ``rating_key`` orders rows by rating and then by every other column,
which makes "the highest-rated row" a single, repeatable answer: rows that
still tie are identical. Because the key carries all six columns, a plain
``max``/``min`` over it yields the winning row itself, with one comparison
and one buffer per group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from solestat.sources.schema import PURCHASE_COLUMNS

# Keywords of the two design families; matching is a case-sensitive substring test.
STAR = "star"
CIRCLE = "circle"

# Fixed-point type for sums of prices: exact and independent of row order.
EXACT_SUM_TYPE = "decimal(38,9)"

# The same for single-precision values: a float in [0, 64) is a multiple of 2^-24 at worst, which 24 decimals hold exactly.
FLOAT_SUM_TYPE = "decimal(38,24)"

_KEY_ORDER = ("shoe_rating", "purchase_date", "shoe_description", "shoe_price", "customer_name", "customer_id")


def is_star(description: str = "shoe_description", star: str = STAR) -> Column:
    """A star design: the description contains ``star`` (so 'mustard' counts, 'Star' does not)."""
    return F.col(description).contains(star)


def is_circle(description: str = "shoe_description", circle: str = CIRCLE, star: str = STAR) -> Column:
    """A circle design: the description contains ``circle`` and is not a star design."""
    return F.col(description).contains(circle) & ~F.col(description).contains(star)


def rating_key() -> Column:
    """Total order on purchase rows: rating first, then date, description, price, name, id."""
    return F.struct(*[F.col(c).alias(c) for c in _KEY_ORDER])


def key_to_purchase(key: Column) -> Column:
    """Turn a ``rating_key`` struct back into a purchase struct; NULL stays NULL."""
    row = F.struct(*[key.getField(c).alias(c) for c in PURCHASE_COLUMNS])
    return F.when(key.isNotNull(), row)


def words(description: str = "shoe_description") -> Column:
    """The words of a design in lower case, split at white space of any kind."""
    return F.split(F.lower(description), r"(?U)\s+")


def exact_sum(column: str | Column, kind: str = EXACT_SUM_TYPE) -> Column:
    """Sum in fixed point of the values that fit ``kind``: exact for up to its number of decimals, whatever the order of rows."""
    c = F.col(column) if isinstance(column, str) else column
    return F.sum(c.try_cast(kind))


def rest_sum(column: str | Column, kind: str = EXACT_SUM_TYPE) -> Column:
    """DOUBLE sum of the values that ``exact_sum`` can't hold, such as an infinite price; NULL without any."""
    c = F.col(column) if isinstance(column, str) else column
    return F.sum(F.when(c.try_cast(kind).isNull(), c.cast("double")))


def total(exact: Column, rest: Column) -> Column:
    """``exact_sum`` and ``rest_sum`` of the same values as one DOUBLE."""
    return F.when(rest.isNull(), exact.cast("double")).otherwise(rest + F.coalesce(exact.cast("double"), F.lit(0.0)))


def exact_total(column: str | Column, kind: str = EXACT_SUM_TYPE) -> Column:
    """Sum of all values of a column as DOUBLE, added up in fixed point as far as they fit it."""
    return total(exact_sum(column, kind), rest_sum(column, kind))


def ratio(total: Column, count: Column) -> Column:
    """``total / count`` as DOUBLE, NULL when count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))
