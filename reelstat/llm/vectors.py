"""Reading vector columns inside Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & whole, F.lit(False))


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    width = width or int(lengths.max(initial=0))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out
