"""Vectors as lists of integers, so that sums over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A component of this size or more counts as not finite.
LIMIT = 2.0**45


def quantized(vector: Column, steps: int = 256) -> Column:
    """``floor(steps * x)`` of every component ``x``; null if the vector is null or holds null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LIMIT))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def rows_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A matrix with a row for each list of integers; shorter lists are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
