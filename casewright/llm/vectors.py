"""Embedding vectors as matrices of whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and none of its components is null, NaN or infinite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def widest(vectors: DataFrame, column: str) -> int:
    """The greatest number of components in the column, 0 for no rows."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def scaled(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row of `width` per vector; shorter vectors end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width), np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows[np.arange(width) < lengths[:, None]] = np.floor(scale * flat)
    return rows
