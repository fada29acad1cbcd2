"""Conversions between Arrow columns and NumPy matrices, for use inside Spark tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    return column


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = to_contiguous_array(column).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_array(matrix: np.ndarray) -> pa.Array:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a float64 matrix into one binary value to avoid per-element serialization in Spark."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * (n_cols * matrix.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.binary(), n_rows, buffers)


def unpack_matrix(column: ArrowColumn) -> np.ndarray:
    """Deserialize a column produced by `pack_matrix`. The column must have at least one row."""
    values = to_contiguous_array(column).cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data[start:stop], np.float64).reshape(len(values), -1)
