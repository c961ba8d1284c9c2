"""Task-local helpers for ragged arrays, stored as flat NumPy values and row offsets (``bounds``)."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single array of indices."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flat(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of an Arrow list column without nulls."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_bounds(
        pc.list_value_length(lists).to_numpy()
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and row offsets of an Arrow string column without nulls."""
    joined = pc.binary_join(as_lists(strings, np.array([0, len(strings)])), "")[0]
    bounds = lengths_to_bounds(pc.binary_length(strings).to_numpy())
    return np.frombuffer(joined.as_buffer(), np.uint8), bounds


def as_strings(data: np.ndarray, bounds: np.ndarray) -> pa.StringArray:
    """Build an Arrow string column from bytes and row offsets. Inverse of :func:`utf8_bytes`."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each row's numbers into one binary value, which the JVM transfers faster than a list."""
    buffers = (
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    )
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column into ``dtype`` values and row offsets. Inverse of :func:`pack_binary`."""
    rows = column.cast(pa.binary())
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    joined = pc.binary_join(as_lists(rows, np.array([0, len(rows)])), b"")[0]
    values = np.frombuffer(joined.as_buffer(), dtype)
    return (
        values,
        lengths_to_bounds(pc.binary_length(rows).to_numpy()) // values.itemsize,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 21
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``size`` bytes, or list elements, in ``column``.

    Intermediate arrays are many times larger than their source text, so the slice size is what
    limits worker memory. Individual rows are never split.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        slice_ids = lengths_to_bounds(length_fn(batch[column]).to_numpy())[:-1] // size
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
