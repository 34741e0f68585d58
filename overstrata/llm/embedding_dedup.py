"""Near-duplicate detection for embeddings, using multi-index hashing over learned binary codes.

Identical vectors are deduplicated into one weighted point. Each point's code (see ``quantisation``)
is indexed under each of its keys, without the vector. Two points become a candidate pair in the
first hash table where they share a key, provided their full codes are close in Hamming distance.
A vector is then shuffled only to the tables where it has a candidate, and compared there by cosine
similarity. Each bucket returns link counts per point and a spanning forest, so even dense clusters
do not emit every pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    monotonically_increasing_id,
)

from overstrata.llm import arrays
from overstrata.llm.columns import column, add_computed_columns
from overstrata.llm.components import UnionFind, add_component_ids
from overstrata.llm.quantisation import BinaryQuantiser
from overstrata.llm.sampling import deterministic_sample
from overstrata.llm.tiles import PART_ROWS, Pairs, compare_within_buckets
from overstrata.operators.aggregation import aggregate
from overstrata.operators.lookup import join_lookup
from overstrata.session import stage

# Spark orders NaN above infinity, so one comparison excludes both.
_IS_COMPARABLE = """coalesce(label IS NOT NULL
    AND forall(vector, x -> abs(x) < double('Infinity'))
    AND exists(vector, x -> x != 0), false)"""
_BUCKET_KEY = ("key", "table_no", "label", "length")
_TARGET_BUCKET_ROWS = 64
_LEAST_KEY_BITS, _MOST_KEY_BITS = 8, 30
_MAX_ELEMENTS_PER_BATCH = 1 << 20


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.93,
    recall: float = 0.995,
    sample_size: int = 10_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if their labels match (or ``label_col`` is None), the index finds the pair,
    and their double-precision cosine similarity is at least ``threshold``. The index is fitted on
    at most ``sample_size`` vectors but covers all of them. It is sized to achieve ``recall`` for
    pairs exactly at the threshold, with higher recall for closer pairs. ``component_id`` is the
    minimum id in the connected component, and the row with that id is kept.

    Rows are never linked if their label is null, or their vector is null, empty, all zeros or has
    a null or non-finite element. Vectors of different lengths are not linked either. Duplicate rows
    link to each other and are all returned. Rows with a null id are never kept. Other columns are
    not read.
    """
    if not (-1 <= threshold <= 1 and 0 < recall <= 1):
        raise ValueError("the threshold is a cosine, and the recall a share above 0")
    rows = embeddings.select(
        column(id_col).alias("id"),
        (column(label_col) if label_col else lit(0)).alias("label"),
        column(vector_col).alias("vector"),
    )
    comparable = rows.where(_IS_COMPARABLE)
    points = aggregate(
        comparable, ["label", "vector"], {"id": "min(id)", "copies": "count(*)"}
    )
    points = stage(points.withColumn("node", monotonically_increasing_id()), "points")

    quantiser = _fit_quantiser(points, threshold, recall, sample_size)
    shortlist = stage(_shortlist_candidates(points, quantiser, part_rows), "shortlist")
    matches = stage(_rerank(shortlist, quantiser, threshold, part_rows), "neighbours")
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    edges = matches.selectExpr("root AS a", "node AS b")
    point_results = (
        add_component_ids(points.select("node", "id", "copies"), edges)
        .join(degrees, "node", "left")
        .withColumn("n_links", expr("coalesce(n_links, 0) + copies - 1"))
    )
    non_comparable = rows.where(f"NOT {_IS_COMPARABLE}").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    return (
        _join_results_to_rows(comparable, points, stage(point_results, "linked-points"))
        .union(non_comparable)
        .selectExpr("*", "coalesce(id = component_id, false) AS kept")
        .withColumnRenamed("id", id_col)
    )


def _fit_quantiser(
    points: DataFrame, threshold: float, recall: float, sample_size: int
) -> BinaryQuantiser:
    """Fit a quantiser, scaling key width with the largest label group to keep buckets small."""
    label_stats = aggregate(
        points, ["label"], {"n": "count(*)", "d": "max(size(vector))"}
    )
    max_group_size, n_dimensions = label_stats.selectExpr(
        "coalesce(max(n), 1)", "coalesce(max(d), 1)"
    ).first()
    target_bits = math.ceil(math.log2(max_group_size / _TARGET_BUCKET_ROWS))
    key_bits = min(max(target_bits, _LEAST_KEY_BITS), _MOST_KEY_BITS)
    sample = deterministic_sample(
        points.select("vector"), sample_size, "vector"
    ).toArrow()
    vectors = _to_normalized_matrix(sample["vector"].combine_chunks(), n_dimensions)
    return BinaryQuantiser.fit(vectors, threshold, key_bits, recall)


def _shortlist_candidates(
    points: DataFrame, quantiser: BinaryQuantiser, part_rows: int
) -> DataFrame:
    """Return points that have candidates, with their ``code`` and the ``tables`` they matched in."""

    def encode(vectors: pa.Array) -> arrays.Columns:
        keys = quantiser.keys(_to_normalized_matrix(vectors, len(quantiser.centre)))
        return {
            "code": arrays.to_list_array(
                keys.ravel(), np.arange(len(keys) + 1) * quantiser.n_tables
            )
        }

    def filter_candidates(batch: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        has_candidate = np.zeros(len(batch), bool)
        for left, right in pairs:
            needs_check = ~(has_candidate[left] & has_candidate[right])
            left, right = _candidate_pairs(
                batch, left[needs_check], right[needs_check], quantiser
            )
            has_candidate[left] = has_candidate[right] = True
        return batch.select(["node", "table_no"]).filter(has_candidate)

    encoded = add_computed_columns(points, col("vector"), encode, "code array<int>")
    codes = stage(
        encoded.selectExpr("node", "label", "size(vector) AS length", "code"), "codes"
    )
    entries = codes.selectExpr("*", "posexplode(code) AS (table_no, key)")
    schema = "node long, table_no int"
    hits = compare_within_buckets(
        entries, _BUCKET_KEY, filter_candidates, schema, part_rows
    )
    tables = hits.groupBy("node").agg(collect_set("table_no").alias("tables"))
    return tables.join(codes, "node").join(
        points.select("node", "copies", "vector"), "node"
    )


def _rerank(
    shortlist: DataFrame, quantiser: BinaryQuantiser, threshold: float, part_rows: int
) -> DataFrame:
    """Return each linked ``node`` with its spanning tree ``root`` and ``n_links``, per tile."""

    def link_matches(batch: pa.RecordBatch, pairs: Pairs) -> pa.RecordBatch:
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        vectors = _to_scaled_matrix(batch["vector"], len(quantiser.centre))
        forest = UnionFind(len(batch))
        n_links = np.zeros(len(batch), np.int64)
        for left, right in pairs:
            left, right = _candidate_pairs(batch, left, right, quantiser)
            is_match = _cosine_similarities(vectors, left, right) >= threshold
            left, right = left[is_match], right[is_match]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            forest.link(left, right)
        result = {"node": nodes, "root": nodes[forest.roots], "n_links": n_links}
        return pa.record_batch(result).filter(n_links > 0)

    entries = shortlist.selectExpr("*", "explode(tables) AS table_no").drop("tables")
    entries = entries.selectExpr("*", "code[table_no] AS key")
    schema = "node long, root long, n_links long"
    return compare_within_buckets(entries, _BUCKET_KEY, link_matches, schema, part_rows)


def _candidate_pairs(
    entries: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    quantiser: BinaryQuantiser,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs within the maximum Hamming distance that share no key in an earlier table."""
    codes = (
        entries["code"].flatten().to_numpy().reshape(len(entries), quantiser.n_tables)
    )
    distances = np.bitwise_count(codes[left] ^ codes[right])
    is_candidate = distances.argmin(axis=1) == entries["table_no"].to_numpy()[left]
    is_candidate &= distances.sum(axis=1) <= quantiser.max_distance
    return left[is_candidate], right[is_candidate]


def _join_results_to_rows(
    rows: DataFrame, points: DataFrame, point_results: DataFrame
) -> DataFrame:
    """Map point results back to the input rows. Only points with duplicates need a lookup join."""
    result_cols = ["id", "n_links", "component_id"]
    duplicate_points = points.where("copies > 1").join(
        point_results.where("copies > 1"), "node"
    )
    duplicate_points = duplicate_points.select(
        "label", "vector", "n_links", "component_id"
    )
    duplicate_rows = join_lookup(rows, duplicate_points, ["label", "vector"])
    return (
        point_results.where("copies = 1")
        .select(*result_cols)
        .union(duplicate_rows.select(*result_cols))
    )


def _to_scaled_matrix(vectors: pa.Array, n_dimensions: int) -> np.ndarray:
    """Return a zero-padded matrix with each row scaled by a power of two.

    The scaling is exact and prevents overflow and underflow when computing squared norms.
    """
    values, offsets = arrays.flatten_lists(vectors)
    matrix = np.zeros((len(vectors), n_dimensions))
    matrix[np.arange(n_dimensions) < np.diff(offsets)[:, None]] = values.to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _to_normalized_matrix(vectors: pa.Array, n_dimensions: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, n_dimensions)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    similarities = np.empty(len(left))
    for chunk in arrays.slices_by_length(
        np.full(len(left), vectors.shape[1]), _MAX_ELEMENTS_PER_BATCH
    ):
        a, b = vectors[left[chunk]], vectors[right[chunk]]
        similarities[chunk] = np.vecdot(a, b) / np.sqrt(
            np.vecdot(a, a) * np.vecdot(b, b)
        )
    return similarities
