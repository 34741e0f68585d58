"""Helpers for converting between Arrow arrays and flat NumPy arrays within a task.

Variable-length sequences are stored as one flat array plus *offsets*: sequence ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Columns = Mapping[str, pa.Array | np.ndarray]
CHUNK_SIZE = 1 << 20


def chunk_slices(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> list[slice]:
    """Slice strings or lists into chunks of about ``chunk_size`` bytes or items.

    Individual values are never split.
    """
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return slices_by_length(lengths.fill_null(0).to_numpy(), chunk_size)


def slices_by_length(lengths: np.ndarray, chunk_size: int) -> list[slice]:
    """Return consecutive slices, each totaling at most ``chunk_size`` excluding its last item."""
    chunk_offsets = run_offsets(lengths_to_offsets(lengths)[:-1] // chunk_size)
    return [slice(start, end) for start, end in pairwise(chunk_offsets.tolist())]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each item in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each sequence. Empty sequences sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a length-``size`` mask of the positions covered by any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1)
    deltas -= np.bincount(ends, minlength=size + 1)
    return np.cumsum(deltas[:size]) > 0


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as 0-based integer codes, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy()


def pair_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign an id to each distinct pair from two arrays of non-negative 32-bit integers."""
    return factorize(left.astype(np.int64) << 32 | right)


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate values, excluding the first occurrence of each."""
    return np.diff(np.maximum.accumulate(factorize(values)), prepend=-1) == 0


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = texts.buffers()
    (start,) = np.frombuffer(offsets_buffer, np.int64, count=1, offset=8 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8, count=offsets[-1], offset=start),
        offsets,
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened items of all lists and their offsets. Nulls are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_array(values: pa.Array) -> pa.Array:
    """Reinterpret binary values as Spark strings, which need not be valid UTF-8."""
    return values.cast(pa.binary()).view(pa.string())


def to_list_array(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat items and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items))
