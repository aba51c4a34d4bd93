"""Embeddings as numeric matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(column: str = "embedding") -> Column:
    """True for vectors that are not null and hold no null, NaN or infinite component."""
    held = F.forall(F.col(column).cast("array<double>"), lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(math.inf)))
    return F.coalesce(held, F.lit(False))


def longest(vectors: DataFrame, column: str = "embedding") -> int:
    """Components of the longest vector; 0 for an empty table."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """One row of ``dims`` doubles per vector; shorter vectors end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == dims).all():
        return values.reshape(len(sizes), dims)
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = values
    return out


def scaled_integers(x: np.ndarray, scale: int, limit: int) -> np.ndarray:
    """floor(scale * x) as integers, held within ``limit`` either side of zero."""
    return np.clip(np.floor(x * scale), -limit, limit).astype(np.int64)
