"""Helpers to convert ragged arrays between Arrow and NumPy, and chunk them to bound task memory.

A ragged array is a flat array plus `offsets`: row i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_changed = np.zeros(len(columns[0]), bool)
    is_changed[:1] = True
    for column in columns:
        is_changed[1:] |= column[1:] != column[:-1]
    return is_changed


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(lengths_of(lists))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. The inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_adjacent_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of adjacent lists, delimited by `offsets`, into a single list."""
    values, value_offsets = flatten_lists(lists)
    return to_list_array(values, value_offsets[offsets])


def lengths_of(rows: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the element count of each list, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(rows.type) else pc.binary_length
    )
    return length_func(rows).fill_null(0).to_numpy()


def iter_chunk_slices(sizes: np.ndarray, budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices whose total size exceeds `budget` by at most the size of their last row."""
    starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // budget))
    return (
        slice(*bounds) for bounds in pairwise([0, *starts[1:].tolist(), len(sizes)])
    )


def apply_in_chunks(func: Callable[[pa.Array], pa.Array], rows: pa.Array) -> pa.Array:
    """Apply `func` to `rows` one chunk at a time and concatenate the results."""
    return pa.concat_arrays(
        [func(rows[chunk]) for chunk in iter_chunk_slices(lengths_of(rows))]
    )
