"""Vector columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether an array column is there and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite


def matrix(lists: pa.ChunkedArray | pa.Array, width: int, dtype: type = np.float64) -> np.ndarray:
    """One row per list; lists shorter than ``width`` are followed by zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), dtype)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out
