"""NumPy helpers for ragged arrays, stored as flat values and row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit `values`."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row `sizes` to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concatenate_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the rows at `row_indices`, which may contain duplicates."""
    sizes = offsets[row_indices + 1] - offsets[row_indices]
    return values[concatenate_ranges(offsets[row_indices], sizes)], sizes_to_offsets(
        sizes
    )


def concatenate_rows(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate several `(values, offsets)` chunks into one ragged array."""
    sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
    return np.concatenate([values for values, _ in chunks]), sizes_to_offsets(sizes)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the last axis, returning zero for empty rows."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((*values.shape[:-1], len(offsets) - 1), values.dtype)
    sums[..., nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], axis=-1)
    return sums


def column_sums(
    column_indices: np.ndarray,
    offsets: np.ndarray,
    row_weights: np.ndarray,
    n_columns: int,
) -> np.ndarray:
    """Compute weighted column sums of a binary CSR matrix for each vector in `row_weights`."""
    column_indices, sizes = column_indices.astype(np.intp), np.diff(offsets)
    sums = [
        np.bincount(column_indices, np.repeat(w, sizes), n_columns) for w in row_weights
    ]
    return np.array(sums, float)


def sort_and_deduplicate_rows(
    values: np.ndarray, offsets: np.ndarray, max_copies: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row, keep at most `max_copies` of each value, and return `(values, offsets)`."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    keep_mask = np.ones(len(values), bool)
    keep_mask[max_copies:] = values[max_copies:] != values[:-max_copies]
    keep_mask[
        concatenate_ranges(offsets[:-1], np.minimum(np.diff(offsets), max_copies))
    ] = True
    keep_indices = np.flatnonzero(keep_mask)
    return values[keep_indices], np.searchsorted(keep_indices, offsets)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as one binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [
        None,
        byte_offsets,
        pa.py_buffer(np.ascontiguousarray(values).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a string or binary column into `(values, offsets)`. It must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
