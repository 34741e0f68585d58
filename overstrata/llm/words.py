"""Tokenize text on ASCII whitespace and compute sliding windows (n-grams) of words."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from overstrata.llm import arrays

_WORD = r"[^\x20\x09-\x0D]+"
_GAP = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD)), lit(0)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim, returning an empty string for null."""
    return trim(regexp_replace(coalesce(text, lit("")), _GAP, " "))


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the non-whitespace bytes in UTF-8 text."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class WordBatch:
    """A tokenized batch of texts, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte offset ``byte_bounds[t]``
    and word offset ``bounds[t]``, and ends where the next text starts. Null texts are empty.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_bounds = arrays.flatten_bytes(texts)
        self.inside = word_byte_mask(self.data)
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = self.inside[1:] != self.inside[:-1]
        is_boundary[self.byte_bounds] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self.inside)
        self.ends = np.flatnonzero(is_boundary[1:] & self.inside) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.owners(self.bounds)

    @property
    def distinct(self) -> pa.Array:
        """The distinct words, as byte strings."""
        return self._encoded.dictionary

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in ``distinct``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word. Unlike ids, hashes are stable across batches."""
        hashes = map(
            xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each ``width``-word window that lies within a single text."""
        end_text_ids = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Concatenate the words, each followed by a space, and return the bytes and offsets."""
        offsets = arrays.lengths_to_offsets(self.ends - self.starts + 1)
        word_mask = np.ones(offsets[-1], bool)
        word_mask[offsets[1:] - 1] = False
        buffer = np.full(offsets[-1], 0x20, np.uint8)
        buffer[word_mask] = self.data[self.inside]
        return buffer.tobytes(), offsets

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = arrays.lengths_to_offsets(self.ends - self.starts)
        return arrays.to_binary_array(
            self.data[self.inside], offsets
        ).dictionary_encode()


def reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, in about ``log2(width)`` steps.

    ``combine`` merges the results of two shorter, possibly overlapping windows into one.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Assign window ids that are equal if and only if the windows have the same id sequence."""
    return reduce_windows(ids, width, arrays.pair_ids)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each window from its word hashes."""
    return reduce_windows(hashes, width, _mix)


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
