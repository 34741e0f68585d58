"""Exact substring deduplication: remove passages that occur earlier in the corpus.

Documents are partitioned once into blocks of a few megabytes, and every step operates on blocks:

1. Each block builds a count-min sketch of its windows, and the sketches are merged (``count_min``).
2. Only windows that the merged sketch flags as duplicate candidates are grouped, by exact content.
   They are deduplicated within the block first, so even the most frequent passage is shuffled only
   once per block.
3. Each block's first occurrences are compared with those of the other blocks. The shuffle key
   (``route``) is derived from a window's *anchor*, the minimum hash of its shorter n-grams. Equal
   windows share an anchor, as do most adjacent windows, which are therefore shuffled as a single
   excerpt instead of repeating the words they overlap on.
4. The word ranges of all later occurrences are shuffled back to their blocks and removed.

Hashes only determine what is compared and where, so collisions cannot change the result. Steps 1
and 3 process duplicates incrementally, so no task holds every occurrence of a frequent passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql.functions import col, lit, xxhash64

from overstrata.llm import arrays, count_min
from overstrata.llm.columns import column
from overstrata.llm.words import WordBatch, reduce_windows, window_hashes, window_ids
from overstrata.operators.aggregation import aggregate
from overstrata.session import stage

_RANGE_SCHEMA = "block int, start int, end int"
_COUNT_COLUMNS = ("n_words", "n_removed")
_CORPUS_ORDER = [("id", "ascending"), ("tie", "ascending")]
_EXCERPT_ORDER = [*_CORPUS_ORDER, ("block", "ascending"), ("start", "ascending")]
_ROW_BYTES = 64
_MIN_BLOCK_BYTES = 256 << 10
_BLOCKS_PER_SHARD = 4
# Excerpts overlap, so in a fully duplicated corpus they hold about four times a block's words.
_ROUTES_PER_BLOCK = 4


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    The corpus is ordered by document id, then by position within the document. Windows are matched
    against the original input, not the deduplicated text. Each word is removed with its trailing
    whitespace, and the rest of the text is unchanged. Every row is returned with ``n_words`` (the
    original count) and ``n_removed``, which replace existing columns of those names.
    ``block_bytes`` controls memory use per task and does not affect the result.

    Null, empty and short texts are returned unchanged. Null ids sort last. Rows that share an id
    are treated as separate documents, ordered by text hash. Exactly one of a set of duplicate rows
    keeps its words, even if they span many tasks. A document is never split across tasks,
    regardless of its length.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    input_cols = [name for name in docs.columns if name.lower() not in _COUNT_COLUMNS]
    aliases = {name: f"other_{i}" for i, name in enumerate(input_cols)}
    aliases |= {id_col: "id", text_col: "text"}
    df = docs.select(*(column(name).alias(alias) for name, alias in aliases.items()))
    df = df.withColumn("text", col("text").cast("string"))
    result_schema = df.withColumns(
        {name: lit(None).cast("long") for name in _COUNT_COLUMNS}
    ).schema
    id_type = df.schema["id"].dataType.simpleString()

    df, layout = _assign_blocks(
        df.withColumn("tie", xxhash64("id", "text")), window, block_bytes
    )
    hot_anchors = _find_hot_anchors(df, layout)

    def cogroup_by_block(other: DataFrame) -> PandasCogroupedOps:
        return df.groupBy("block").cogroup(other.groupBy("block"))

    def compare_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_duplicate_ranges(batches, window)

    sketches = df.groupBy("block").applyInArrow(
        lambda block: _Block(block, layout).sketch(), count_min.PARTIAL_SKETCH_SCHEMA
    )
    excerpts = cogroup_by_block(
        count_min.estimate_duplicate_keys(sketches, layout.sketch_width)
    ).applyInArrow(
        lambda block, duplicate_keys: _Block(block, layout).excerpts(
            duplicate_keys, hot_anchors
        ),
        f"{_RANGE_SCHEMA}, id {id_type}, tie long, route int, text binary",
    )
    duplicate_ranges = excerpts.groupBy("route").applyInArrow(
        compare_excerpts, _RANGE_SCHEMA
    )
    result = cogroup_by_block(duplicate_ranges).applyInArrow(
        lambda block, ranges: _Block(block, layout).without(ranges), result_schema
    )
    return result.toDF(*aliases, *_COUNT_COLUMNS)


def find_duplicate_ranges(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the word ranges of duplicate windows in one route, excluding first occurrences.

    An excerpt whose text is null or equals that of an earlier excerpt is a full duplicate, so its
    range is emitted immediately instead of being buffered.
    """
    buffered = None
    for batch in batches:
        excerpts = batch if buffered is None else pa.concat_batches([buffered, batch])
        excerpts = excerpts.sort_by(_EXCERPT_ORDER)
        texts = excerpts["text"]
        is_full_duplicate = pc.or_(
            texts.is_null(), arrays.duplicate_mask(texts.fill_null(b""))
        )
        full_duplicates = excerpts.select(["block", "start", "end"]).filter(
            is_full_duplicate
        )
        buffered = excerpts.filter(pc.invert(is_full_duplicate))
        yield full_duplicates
    if buffered is None:
        return

    words = WordBatch(buffered["text"])
    starts = words.window_starts(window)
    duplicate_starts = starts[
        arrays.duplicate_mask(window_ids(words.ids, window)[starts])
    ]
    offsets = arrays.run_offsets(
        duplicate_starts - np.arange(len(duplicate_starts)),
        words.owners[duplicate_starts],
    )
    first = duplicate_starts[offsets[:-1]]
    last = duplicate_starts[offsets[1:] - 1]
    excerpt_indices = words.owners[first]
    block_offsets = (
        buffered["start"].to_numpy()[excerpt_indices] - words.bounds[excerpt_indices]
    )
    columns = [
        buffered["block"].take(excerpt_indices),
        first + block_offsets,
        last + block_offsets + window,
    ]
    yield pa.record_batch(columns, schema=full_duplicates.schema)


@dataclass(frozen=True)
class _BlockLayout:
    window: int
    n_blocks: int
    n_bytes: int

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_blocks / _BLOCKS_PER_SHARD)

    @property
    def sketch_width(self) -> int:
        """Counters per shard. One counter per byte of text gives about six per window of prose."""
        return self.n_bytes // self.n_shards

    @property
    def n_routes(self) -> int:
        return self.n_blocks * _ROUTES_PER_BLOCK

    @property
    def phrase(self) -> int:
        """Words per anchor n-gram: enough to be rare, but few enough for many windows to share."""
        return max(2 * self.window // 5, 1)

    @property
    def phrases_per_window(self) -> int:
        return self.window - self.phrase + 1


def _assign_blocks(
    df: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, _BlockLayout]:
    """Add a ``block`` column and return the DataFrame with the block layout.

    Uses enough blocks to stay within ``block_bytes`` and, unless the input is small, use all cores.
    """
    row_bytes = f"coalesce(octet_length(text), 0) + {_ROW_BYTES}"
    bytes_by_hash = aggregate(
        df, ["tie"], {"total": f"sum({row_bytes})", "one": f"max({row_bytes})"}
    )
    total_bytes, max_duplicate_bytes = (
        bytes_by_hash.selectExpr("sum(total)", "max(total - one)").fillna(0).first()
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        min(total_bytes // _MIN_BLOCK_BYTES, 4 * cores),
        1,
    )
    layout = _BlockLayout(window, n_blocks, total_bytes)
    if max_duplicate_bytes <= block_bytes:
        return df.selectExpr("*", f"int(pmod(tie, {n_blocks})) AS block"), layout
    # Duplicates of a single row would overflow a block, and only their position distinguishes them.
    # Positions can change when a task is retried, so materialise the assignment.
    block_by_position = (
        f"int(pmod(xxhash64(monotonically_increasing_id()), {n_blocks})) AS block"
    )
    return stage(df.selectExpr("*", block_by_position), "blocks"), layout


def _find_hot_anchors(df: DataFrame, layout: _BlockLayout) -> np.ndarray:
    """Find anchors of common n-grams that would cause skew by sending many windows to one task.

    They only affect load balancing, so a single block is sampled, which also bounds their number.
    """
    anchors = (
        df.where("block = 0")
        .groupBy("block")
        .applyInArrow(
            lambda block: _Block(block, layout).crowded_anchors(), "anchor long"
        )
    )
    return np.array([row.anchor for row in anchors.collect()], np.int64).view(np.uint64)


class _Block:
    """A block's documents, sorted in corpus order so that word indices match across steps."""

    def __init__(self, rows: pa.Table, layout: _BlockLayout) -> None:
        self.layout = layout
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([*_CORPUS_ORDER, ("text", "ascending")])
        self.words = WordBatch(self.rows["text"].combine_chunks())

    @cached_property
    def starts(self) -> np.ndarray:
        return self.words.window_starts(self.layout.window)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of the window starting at each word."""
        return window_hashes(self.words.hashes, self.layout.window)

    def anchors(self, starts: np.ndarray) -> np.ndarray:
        ngram_hashes = window_hashes(self.words.hashes, self.layout.phrase)
        return reduce_windows(ngram_hashes, self.layout.phrases_per_window, np.minimum)[
            starts
        ]

    def sketch(self) -> pa.Table:
        return count_min.build_partial_sketches(
            self.number, self.hashes[self.starts], self.layout.n_shards
        )

    def crowded_anchors(self) -> pa.Table:
        """Return anchors with more distinct windows than two occurrences of an n-gram can produce."""
        distinct_starts = self.starts[~arrays.duplicate_mask(self.hashes[self.starts])]
        anchors, counts = np.unique(self.anchors(distinct_starts), return_counts=True)
        hot_anchors = anchors[counts > 2 * self.layout.phrases_per_window]
        return pa.table({"anchor": hot_anchors.view(np.int64)})

    def excerpts(self, duplicate_keys: pa.Table, hot_anchors: np.ndarray) -> pa.Table:
        """Return runs of candidate windows, with null text if they occur earlier in this block."""
        window = self.layout.window
        is_candidate = count_min.membership_mask(
            self.hashes[self.starts], duplicate_keys, self.layout.n_shards
        )
        candidates = self.starts[is_candidate]
        covered_words = np.flatnonzero(
            arrays.range_coverage_mask(candidates, candidates + window, len(self.words))
        )
        ids = window_ids(self.words.ids[covered_words], window)[
            np.searchsorted(covered_words, candidates)
        ]
        is_duplicate = arrays.duplicate_mask(ids)
        duplicate_starts = candidates[is_duplicate]
        first_starts = candidates[~is_duplicate]

        anchors = self.anchors(first_starts)
        shuffle_keys = np.where(
            np.isin(anchors, hot_anchors), self.hashes[first_starts], anchors
        )
        candidate_runs = self._runs(
            first_starts, shuffle_keys % np.uint64(self.layout.n_routes)
        )
        duplicate_runs = self._runs(
            duplicate_starts, np.full(len(duplicate_starts), self.number)
        )

        data = self.words.data.tobytes()
        byte_starts = self.words.starts[candidate_runs["start"].to_numpy()].tolist()
        byte_ends = self.words.ends[candidate_runs["end"].to_numpy() - 1].tolist()
        texts = [data[start:end] for start, end in zip(byte_starts, byte_ends)] + [
            None
        ] * len(duplicate_runs)
        runs = pa.concat_tables([candidate_runs, duplicate_runs])
        return runs.append_column("text", pa.array(texts, pa.binary()))

    def without(self, ranges: pa.Table) -> pa.Table:
        """Return the block's rows with the given word ranges removed from their texts."""
        words = self.words
        is_removed = arrays.range_coverage_mask(
            ranges["start"].to_numpy(), ranges["end"].to_numpy(), len(words)
        )
        # Each word's byte range extends to the start of the next word or the end of its text.
        next_starts = np.append(words.starts, len(words.data))[1:]
        lengths = (
            np.minimum(next_starts, words.byte_bounds[words.owners + 1]) - words.starts
        )
        data = np.delete(
            words.data,
            arrays.concat_ranges(words.starts[is_removed], lengths[is_removed]),
        )
        offsets = words.byte_bounds - arrays.lengths_to_offsets(
            arrays.sums(lengths * is_removed, words.bounds)
        )

        original = self.rows["text"]
        cleaned = arrays.to_string_array(arrays.to_binary_array(data, offsets)).cast(
            original.type
        )
        columns = {name: self.rows[name] for name in self.rows.column_names}
        columns["text"] = pc.if_else(original.is_valid(), cleaned, original)
        columns |= zip(
            _COUNT_COLUMNS,
            [np.diff(words.bounds), arrays.sums(is_removed, words.bounds)],
        )
        return pa.table(columns).drop_columns(["tie", "block"])

    def _runs(self, starts: np.ndarray, routes: np.ndarray) -> pa.Table:
        """Merge consecutive windows with the same document and route into word ranges."""
        doc_indices = self.words.owners[starts]
        offsets = arrays.run_offsets(
            starts - np.arange(len(starts)), doc_indices, routes
        )
        first, last = offsets[:-1], offsets[1:] - 1
        return pa.table(
            {
                "block": np.full(len(first), self.number, np.int32),
                "start": starts[first].astype(np.int32),
                "end": (starts[last] + self.layout.window).astype(np.int32),
                "id": self.rows["id"].take(doc_indices[first]),
                "tie": self.rows["tie"].take(doc_indices[first]),
                "route": routes[first].astype(np.int32),
            }
        )
