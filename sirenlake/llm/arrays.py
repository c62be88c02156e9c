"""Ragged arrays stored as flat NumPy values plus offsets, with conversions to and from Arrow.

Row ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with ``ufunc`` using a 64-bit accumulator. Empty rows reduce to 0."""
    result = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    if len(nonempty_rows):
        result[nonempty_rows] = ufunc.reduceat(
            values, offsets[nonempty_rows], dtype=result.dtype
        )
    return result


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def ranks_in_runs(key: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal keys."""
    offsets = run_offsets(key)
    return np.arange(len(key)) - np.repeat(offsets[:-1], np.diff(offsets))


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices with at most ``max_values`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        yield slice(start, start := max(stop, start + 1))


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column. Nulls become empty rows."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column containing each row's raw bytes."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def flatten_list_column(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list column. Nulls become empty rows."""
    return column.flatten(), lengths_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


class HashLookup:
    """Looks up 64-bit hashes in a sorted array using a prefix index on their leading bits."""

    def __init__(self, sorted_hashes: np.ndarray):
        prefix_bits = len(sorted_hashes).bit_length() + 1
        self._shift = np.uint64(64 - prefix_bits)
        self._size = len(sorted_hashes)
        self._hashes = np.append(sorted_hashes, np.uint64(2**64 - 1))
        prefixes = np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(sorted_hashes, prefixes).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash, or -1 if it is not found."""
        indices = self._directory.take((hashes >> self._shift).view(np.int64))
        pending = np.flatnonzero(self._hashes.take(indices) < hashes)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._hashes.take(indices[pending]) < hashes[pending]]
        return np.where(
            (self._hashes.take(indices) == hashes) & (indices < self._size), indices, -1
        )
