"""Embedding vectors as exact whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def whole_vectors(column: pa.Array, scale: int, width: int, largest: int, fill: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vectors can be used, and floor(scale * component) of each.

    A row is left out when its vector or one of its components is NULL or not
    finite, or when it has another number of components than ``width``; with
    ``fill`` shorter vectors are filled up with zeros instead. Raises ValueError
    where a result reaches ``largest``, because sums over it would no longer be exact.
    """
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    fits = (lengths >= 0) & (lengths <= width) if fill else lengths == width
    flat = column.filter(pa.array(fits)).flatten()
    values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False)  # NULL becomes NaN
    rows, lengths = np.flatnonzero(fits), lengths[fits]
    vectors = np.zeros((len(rows), width))
    vectors[np.arange(width) < lengths[:, None]] = values
    finite = np.isfinite(vectors).all(axis=1)
    vectors = np.floor(vectors[finite] * scale)
    if vectors.size and np.abs(vectors).max() >= largest:
        raise ValueError(f"vector components times {scale} must stay below {largest}")
    return rows[finite], vectors
