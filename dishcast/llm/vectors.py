"""Reading vectors from Arrow list columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def usable_vectors(column: pa.Array) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Which rows hold a usable vector, and by length their (row numbers, matrix in double precision).

    Vectors that are null, empty or zero, or hold null or non-finite components, are not usable.
    """
    column = column.cast(pa.large_list(pa.float64()))
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().fill_null(float("nan")).to_numpy(zero_copy_only=False)  # null lists add nothing
    starts = np.cumsum(lengths) - lengths
    usable, by_length = np.zeros(len(lengths), bool), {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        matrix = flat[starts[rows][:, None] + np.arange(length)]
        fine = np.isfinite(matrix).all(axis=1) & (matrix != 0).any(axis=1)
        usable[rows[fine]] = True
        if fine.any():
            by_length[length] = rows[fine], matrix[fine]
    return usable, by_length
