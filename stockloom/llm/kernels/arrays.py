"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of times as much memory as the input text.
BATCH_BYTES = 2 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds less than ``max_bytes`` in ``column``, excluding its last row."""
    for batch in batches:
        row_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + 1
        )[:-1]
        for start, end in pairwise(find_run_offsets(row_offsets // max_bytes)):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    When a key and its index fit in one integer, sorting the packed values is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def dense_ranks(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value, given the sort indices ``order``."""
    ranks = np.empty(len(values), np.int64)
    ranks[order] = offsets_to_parent_indices(find_run_offsets(values[order]))
    return ranks


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with the raw bytes of each sequence as one value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and offsets. The column must not contain nulls."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values.view(dtype), (offsets - offsets[0]) // itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
