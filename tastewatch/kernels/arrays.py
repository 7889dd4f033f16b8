"""Conversions and index arithmetic shared by the kernels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Concatenate all lists into one flat array."""
    return values(pc.list_flatten(lists))


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return values(pc.list_value_length(lists).fill_null(0)).astype(np.int64)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return flatten_lists(vectors).astype(np.float64).reshape(len(vectors), -1)


def to_vector_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column. Inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def index_within_run(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element (or row) within its run of equal values."""
    index = np.arange(len(sorted_values))
    differs = sorted_values[1:] != sorted_values[:-1]
    is_run_start = np.ones(len(index), dtype=bool)
    is_run_start[1:] = differs.any(axis=1) if differs.ndim > 1 else differs
    return index - np.maximum.accumulate(index * is_run_start)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
