"""A distributed count-min sketch for finding items that may be duplicates.

A sketch needs more counters than items to be useful, so a corpus-wide sketch does not fit on one
machine. Items are therefore hash-partitioned into *shards*. Each input block sends each shard a
sparse partial sketch: the 32-bit keys that index the counters. The shard merges the partial
sketches and returns, for each block, the keys whose estimated count exceeds one. The sketch never
underestimates, and nothing is collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from overstrata.llm import arrays

PARTIAL_SKETCH_SCHEMA = "block int, shard int, keys array<int>"

# One odd multiplier per row of counters. With four counters per key, three rows give a false
# positive rate of about 1%.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)


class CountMinSketch:
    """A sketch whose counters saturate at two. A key's estimate is the minimum of its counters."""

    def __init__(self, width: int) -> None:
        self._bits = min(max(width - 1, 1).bit_length(), 32)
        self._counters = np.zeros((len(_HASH_MULTIPLIERS), 1 << self._bits), np.uint8)

    def add(self, keys: np.ndarray) -> None:
        """Increment the counters for each key. ``keys`` may contain duplicates."""
        for row, multiplier in zip(self._counters, _HASH_MULTIPLIERS):
            cells = np.sort(self._cells(keys, multiplier))
            row[cells] = np.minimum(row[cells] + 1, 2)
            row[cells[1:][cells[1:] == cells[:-1]]] = 2

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Return an upper bound on each key's count, where 2 means two or more."""
        rows = zip(self._counters, _HASH_MULTIPLIERS)
        return np.minimum.reduce(
            [row[self._cells(keys, multiplier)] for row, multiplier in rows]
        )

    def _cells(self, keys: np.ndarray, multiplier: int) -> np.ndarray:
        return keys.view(np.uint32) * np.uint32(multiplier) >> np.uint32(
            32 - self._bits
        )


def build_partial_sketches(block: int, hashes: np.ndarray, n_shards: int) -> pa.Table:
    """Build a block's partial sketches from 64-bit item hashes, one row per non-empty shard."""
    packed_keys = np.sort(_pack_shard_and_key(hashes, n_shards))
    # Counters saturate at two, so a block needs to send each key at most twice.
    keep_mask = np.ones(len(packed_keys), bool)
    keep_mask[2:] = packed_keys[2:] != packed_keys[:-2]
    packed_keys = packed_keys[keep_mask]
    shards = (packed_keys >> np.uint64(32)).astype(np.int32)
    offsets = arrays.run_offsets(shards)
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, block, np.int32),
            "shard": shards[offsets[:-1]],
            "keys": arrays.to_list_array(packed_keys.astype(np.int32), offsets),
        }
    )


def estimate_duplicate_keys(partials: DataFrame, width: int) -> DataFrame:
    """Merge each shard's partials into a sketch of this ``width`` and keep likely duplicate keys."""

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_and_filter_duplicates(batches, width)

    return partials.groupBy("shard").applyInArrow(merge_shard, PARTIAL_SKETCH_SCHEMA)


def merge_and_filter_duplicates(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Filter one shard's partial sketches to possible duplicate keys, dropping empty rows.

    Estimates never decrease, so known duplicates are emitted immediately. Only a key's first
    occurrence is buffered until the end, so a hot key uses no more memory than any other.
    """
    sketch, pending = CountMinSketch(width), []
    for partials in batches:
        for chunk in _split_keys(partials):
            sketch.add(chunk)
        duplicate_mask = _is_duplicate(partials, sketch)
        yield _filter_keys(partials, duplicate_mask)
        pending.append(_filter_keys(partials, ~duplicate_mask))
    for partials in pending:
        yield _filter_keys(partials, _is_duplicate(partials, sketch))


def membership_mask(
    hashes: np.ndarray, partials: pa.Table, n_shards: int
) -> np.ndarray:
    """Return a mask of the hashes whose key appears in any of the partial sketches."""
    keys, offsets = arrays.flatten_lists(partials["keys"].combine_chunks())
    shards = np.repeat(partials["shard"].to_numpy().astype(np.uint64), np.diff(offsets))
    packed_keys = pa.array(shards << np.uint64(32) | keys.to_numpy().view(np.uint32))
    return pc.is_in(_pack_shard_and_key(hashes, n_shards), packed_keys).to_numpy(
        zero_copy_only=False
    )


def _pack_shard_and_key(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each item's shard into the upper 32 bits and its key into the lower 32 bits."""
    return hashes % np.uint64(n_shards << 32)


def _split_keys(partials: pa.RecordBatch) -> list[np.ndarray]:
    keys = partials["keys"].flatten().to_numpy()
    return np.array_split(keys, len(keys) // arrays.CHUNK_SIZE + 1)


def _is_duplicate(partials: pa.RecordBatch, sketch: CountMinSketch) -> np.ndarray:
    return np.concatenate(
        [sketch.estimate(chunk) > 1 for chunk in _split_keys(partials)]
    )


def _filter_keys(partials: pa.RecordBatch, mask: np.ndarray) -> pa.RecordBatch:
    """Keep the keys selected by ``mask`` and drop rows that have none left."""
    keys, offsets = arrays.flatten_lists(partials["keys"])
    counts = arrays.sums(mask, offsets)
    key_lists = arrays.to_list_array(
        keys.filter(mask), arrays.lengths_to_offsets(counts)
    )
    return (
        partials.select(["block", "shard"])
        .append_column("keys", key_lists)
        .filter(counts > 0)
    )
