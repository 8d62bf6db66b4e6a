"""Deterministic random draws as column expressions.

A draw is a hash of the seed, the row's identifying columns and a tag
naming the draw, turned into a double uniform on [0, 1). Unlike
``rand(seed)``, it does not depend on partitioning, row order or task
retries, so a lost executor recomputes exactly the same rows, and a table
can be regenerated piecewise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 62 ASCII letters and digits that random strings draw from.
ALPHANUMERIC = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

_TWO_53 = float(2**53)


def uniform(seed: int, tag: str, *parts: Column | str) -> Column:
    """A double uniform on [0, 1), fixed by the seed, the tag and the given columns."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.xxhash64(F.lit(seed), F.lit(tag), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def pick(u: Column, n: Column | int) -> Column:
    """An integer uniform on 0 .. n-1 from a uniform draw ``u``."""
    m = F.lit(n) if isinstance(n, int) else n
    return F.floor(u * m).cast("int")


def random_string(seed: int, tag: str, length: Column, *parts: Column | str) -> Column:
    """``length`` characters, each drawn independently from the 62 letters and digits."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]

    def one_char(i: Column) -> Column:
        return F.substring(F.lit(ALPHANUMERIC), pick(uniform(seed, tag, *cols, i), 62) + 1, 1)

    return F.array_join(F.transform(F.sequence(F.lit(1), length), one_char), "")
