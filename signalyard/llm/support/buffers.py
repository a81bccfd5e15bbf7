"""Conversions between Arrow columns and flat NumPy arrays, for vectorised batch processing.

*Offsets* hold the start position of each row, followed by the end position of the last row.
"""

import numpy as np
import pyarrow as pa


def flatten_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    filled = (
        pa.chunked_array(values).cast(pa.large_binary()).fill_null(b"").combine_chunks()
    )
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and the offsets of a list array. Null lists become empty and null elements become NaN."""
    lists = pa.chunked_array(lists).combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to a binary array with one value per row."""
    n_rows, width = matrix.shape
    return build_binary_array(
        np.ascontiguousarray(matrix).ravel(), np.arange(n_rows + 1) * width
    ).cast(pa.binary())


def binary_array_to_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return flatten_binary_array(values)[0].reshape(len(values), -1)
