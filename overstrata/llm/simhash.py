"""Near-duplicate text detection using SimHash and covering locality-sensitive hashing.

Each hash table buckets the fingerprints under one bit mask. The masks are built so that, for any
``radius`` bit positions, at least one mask is zero at all of them (Pagh, "Locality-sensitive
hashing without false negatives", 2016). Every pair within the Hamming radius therefore shares a
bucket in at least one table.

Fingerprints are deduplicated before indexing, and each bucket emits a spanning forest instead of
its full edge list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, struct, xxhash64

from overstrata.llm import arrays
from overstrata.llm.columns import column, temp_column_name, add_computed_columns
from overstrata.llm.components import UnionFind, add_component_ids
from overstrata.llm.tiles import PART_ROWS, Pairs, compare_within_buckets
from overstrata.llm.words import WordBatch
from overstrata.operators.lookup import join_salted
from overstrata.session import stage

_SEED = 42
_MAX_RADIUS = 10
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle: int = 4,
    radius: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and near-duplicate group (``component_id``).

    The fingerprint is a long holding the bitwise strict majority of the XXH64 hashes of the text's
    shingles. A shingle is ``shingle`` consecutive words, ASCII-lowercased and joined by spaces.
    Fingerprints within Hamming distance ``radius`` are connected by an edge, and ``component_id``
    is the minimum id in the connected component.

    A text with fewer words is a single shingle. Null and empty texts have fingerprint 0, which is
    matched like any other. Duplicate rows are preserved. The minimum ignores null ids, so
    ``component_id`` is null only if every id in the group is null. Other columns are not read.
    """
    groups = _group_by_fingerprint(docs, shingle, radius, id_col, text_col)
    return groups.select(col("row.id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 4,
    radius: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the minimum id from each of the ``near_duplicate_groups``.

    All columns are preserved, and exact duplicates are reduced to one row. Rows with a null id
    cannot represent a group and are dropped.
    """
    groups = _group_by_fingerprint(docs, shingle, radius, id_col, text_col)
    row_key = _row_key(id_col, text_col)
    # Flat join keys need no cast, so the join and dropDuplicates share one shuffle of the texts.
    join_keys = {temp_column_name(): row_key[field] for field in ("id", "text_hash")}
    representatives = (
        groups.where("row.id = component_id").select("row.*").toDF(*join_keys)
    )
    matched = docs.withColumns(join_keys).join(
        representatives, list(join_keys), "left_semi"
    )
    return matched.dropDuplicates(list(join_keys)).drop(*join_keys)


def covering_masks(radius: int) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` signed masks such that any ``radius`` bits are zero in one.

    Each bit position is assigned a vector of ``radius + 1`` bits. Each non-zero vector defines a
    mask of the positions whose dot product with it is odd. For any ``radius`` vectors, some
    non-zero vector is orthogonal to all of them. Assigning the vectors evenly sets about half of
    the 64 bits in every mask.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"the radius must be between 0 and {_MAX_RADIUS} bits")
    vectors = np.arange(1, 2 << radius)
    position_vectors = np.resize(np.random.default_rng(_SEED).permutation(vectors), 64)
    bits = np.bitwise_count(vectors[:, None] & position_vectors) & 1
    return np.packbits(bits, bitorder="little").view("<i8").tolist()


def find_near_duplicate_edges(
    nodes: DataFrame, radius: int, part_rows: int = PART_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``radius``.

    ``nodes`` must contain distinct fingerprints in its ``node`` column.
    """

    def build_spanning_forest(batch: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        node_ids = batch["node"].to_numpy()
        bits = node_ids.view(np.uint64)
        union_find = UnionFind(len(batch))
        for left, right in pairs:
            within_radius = np.bitwise_count(bits[left] ^ bits[right]) <= radius
            union_find.link(left[within_radius], right[within_radius])
        roots = node_ids[union_find.roots]
        return pa.record_batch({"a": roots, "b": node_ids}).filter(roots != node_ids)

    masks = posexplode(lit(np.array(covering_masks(radius)))).alias("table_no", "mask")
    entries = nodes.select("node", masks).selectExpr(
        "node", "table_no", "node & mask AS masked"
    )
    bucket_cols = ["masked", "table_no"]
    return compare_within_buckets(
        entries, bucket_cols, build_spanning_forest, "a long, b long", part_rows
    )


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
    words = WordBatch(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle + 1, np.minimum(n_words, 1))
    shingle_starts = arrays.concat_ranges(words.bounds[:-1], n_shingles)
    doc_indices = words.owners[shingle_starts]
    buffer, offsets = words.spaced()
    ends = (
        offsets[np.minimum(shingle_starts + shingle, words.bounds[doc_indices + 1])] - 1
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = (
        hash_fn(buffer[start:end], _SEED)
        for start, end in zip(offsets[shingle_starts].data, ends.data)
    )

    # Building per-text byte histograms first takes eight passes over the hashes instead of 64.
    bin_offsets = doc_indices.astype(np.int64) * 256
    bit_counts = []
    for byte_values in (
        np.fromiter(hashes, "<u8", len(shingle_starts)).view(np.uint8).reshape(-1, 8).T
    ):
        histograms = np.bincount(
            bin_offsets + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        bit_counts.append(histograms.astype(float) @ _BYTE_TO_BITS)
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash, to distinguish texts that share an id."""
    text_hash = xxhash64(column(text_col))
    return struct(column(id_col).alias("id"), text_hash.alias("text_hash"))


def _group_by_fingerprint(
    docs: DataFrame, shingle: int, radius: int, id_col: str, text_col: str
) -> DataFrame:
    if shingle < 1:
        raise ValueError("a shingle has at least one word")
    text = column(text_col).cast("string")
    fingerprinted = add_computed_columns(
        docs.select(_row_key(id_col, text_col).alias("row"), text.alias("text")),
        col("text"),
        lambda texts: {"node": fingerprints(texts, shingle)},
        "node long",
    )
    fingerprinted = stage(fingerprinted.drop("text"), "fingerprints")
    nodes = stage(
        fingerprinted.groupBy("node").agg(F.min("row.id").alias("id")),
        "distinct-fingerprints",
    )
    components = add_component_ids(
        nodes, find_near_duplicate_edges(nodes, radius)
    ).drop("id")
    grouped = join_salted(fingerprinted, components, ["node"], "inner", spread_by="row")
    return grouped.withColumnRenamed("node", "fingerprint")
