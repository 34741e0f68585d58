"""Pairwise comparison within hash buckets of any size.

Large buckets are split into parts, and each pair of parts forms a *tile*. Every pair of entries in
a bucket belongs to exactly one tile, and no task holds more than one tile of a bucket at a time.
Pairs are generated as small batches of row indices and are never materialised as DataFrame rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from overstrata.llm import arrays
from overstrata.operators.aggregation import aggregate
from overstrata.operators.lookup import join_lookup
from overstrata.session import stage

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
PART_ROWS = 512
_PAIR_BATCH_SIZE = 1 << 16


def compare_within_buckets(
    entries: DataFrame,
    bucket_cols: Sequence[str],
    compare_fn: Callable[[pa.RecordBatch, Pairs], pa.RecordBatch],
    schema: str,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Apply ``compare_fn`` to all pairs of entries with equal values in ``bucket_cols``.

    ``entries`` must have a ``node`` column that is unique within each bucket. ``compare_fn`` takes
    a batch of entries and the row indices of its pairs, and returns rows matching ``schema``.
    """
    part_counts = aggregate(
        entries, bucket_cols, {"parts": f"int(ceil(count(*) / {part_rows}))"}
    )
    large_buckets = stage(part_counts.where("parts > 1"), "large-buckets")
    tile_cols = [*bucket_cols, "low", "high"]
    tiled = (
        join_lookup(entries, large_buckets, bucket_cols, "left")
        .fillna({"parts": 1})
        .selectExpr(
            "*",
            "pmod(hash(node), parts) AS part",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .selectExpr("*", "least(part, other) AS low", "greatest(part, other) AS high")
        .drop("parts", "other")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _align_batches_to_tiles(batches, tile_cols):
            yield compare_fn(batch, _generate_pairs(batch, offsets))

    # Also sort by node so that the output is deterministic across task retries.
    sorted_entries = tiled.repartition(*tile_cols).sortWithinPartitions(
        *tile_cols, "part", "node"
    )
    return sorted_entries.mapInArrow(compare_tiles, schema)


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch], tile_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so that no tile is split, yielding each batch with its tile offsets."""
    buffered = None
    for batch in batches:
        batch = batch if buffered is None else pa.concat_batches([buffered, batch])
        offsets = arrays.run_offsets(
            *(batch[key].to_numpy(zero_copy_only=False) for key in tile_cols)
        )
        if len(offsets) > 2:
            yield batch[: offsets[-2]], offsets[:-1]
        buffered = batch[offsets[-2] :]
    if buffered is not None:
        yield buffered, np.array([0, len(buffered)])


def _generate_pairs(batch: pa.RecordBatch, offsets: np.ndarray) -> Pairs:
    """Yield row index pairs: all combinations in a one-part tile, else the parts' cross product."""
    part, low, high = (batch[name].to_numpy() for name in ("part", "low", "high"))
    row_indices = np.arange(len(batch))
    tile_indices = arrays.owners(offsets)
    tile_ends = offsets[1:][tile_indices]
    high_part_starts = (offsets[:-1] + arrays.sums(part == low, offsets))[tile_indices]
    right_starts = np.where(
        low == high, row_indices + 1, np.where(part == low, high_part_starts, tile_ends)
    )
    n_pairs = tile_ends - right_starts
    for chunk in arrays.slices_by_length(n_pairs, _PAIR_BATCH_SIZE):
        yield np.repeat(row_indices[chunk], n_pairs[chunk]), arrays.concat_ranges(
            right_starts[chunk], n_pairs[chunk]
        )
