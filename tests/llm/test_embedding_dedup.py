"""Tests for embedding near-duplicate detection against all-pairs cosine similarity."""

from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from overstrata.llm.embedding_dedup import find_near_duplicate_vectors
from overstrata.llm.quantisation import BinaryQuantiser, learn_rotation
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = unit(orthogonal - vectors * np.vecdot(orthogonal, vectors)[:, None])
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_edges_and_components_match_brute_force_for_dense_cluster_duplicates_and_chains(
    spark,
):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.standard_normal((150, 64)))
    cluster = rotate_to_cosine(np.repeat(base_vectors[:1], 120, axis=0), 0.995, rng)
    near_duplicates = rotate_to_cosine(base_vectors[1:40], 0.96, rng)
    below_threshold = rotate_to_cosine(base_vectors[40:80], 0.929, rng)
    parts = [
        base_vectors,
        cluster,
        near_duplicates,
        rotate_to_cosine(near_duplicates, 0.96, rng),
        below_threshold,
    ]
    vectors = np.vstack([*parts, np.repeat(base_vectors[1:2], 450, axis=0)])
    labels = np.where(np.arange(len(vectors)) % 7, 0, 1)
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    components = brute_force.components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = make_dataframe(
        spark, zip(range(len(vectors)), 3 * vectors, labels), EMBEDDINGS_SCHEMA
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(df, part_rows=16), order="vec_id"
    ) == [
        (vec_id, adjacency[vec_id].sum() - 1, group_id, vec_id == group_id)
        for vec_id, group_id in components.items()
    ]


@pytest.mark.parametrize(
    ("n_dimensions", "offset"), [(4, 0), (64, 0), (64, 1.5), (160, 0.3)]
)
def test_pairs_at_similarity_threshold_share_a_bucket_key(n_dimensions, offset):
    rng = np.random.default_rng(2)
    scales = np.linspace(0.3, 1.5, n_dimensions)
    sample, held_out = (
        unit(rng.normal(offset, scales, (2000, n_dimensions))) for _ in range(2)
    )
    quantiser = BinaryQuantiser.fit(sample, threshold=0.93, key_bits=10, recall=0.99)
    distances = np.bitwise_count(
        quantiser.keys(held_out) ^ quantiser.keys(rotate_to_cosine(held_out, 0.93, rng))
    )
    is_candidate = (distances.min(axis=1) == 0) & (
        distances.sum(axis=1) <= quantiser.max_distance
    )
    assert is_candidate.mean() >= 0.98


def test_quantiser_supports_fewer_bits_than_dimensions():
    rng = np.random.default_rng(4)
    vectors = unit(rng.standard_normal((500, 768)))
    quantiser = BinaryQuantiser.fit(vectors, threshold=0.98, key_bits=8, recall=0.99)
    key_matches = quantiser.keys(vectors) == quantiser.keys(
        rotate_to_cosine(vectors, 0.98, rng)
    )
    assert (
        quantiser.planes.shape == (768, 8 * quantiser.n_tables)
        and key_matches.any(axis=1).mean() >= 0.98
    )


def test_learned_rotation_reduces_quantisation_error_and_balances_bits():
    points = np.random.default_rng(3).normal(0, np.geomspace(3, 0.1, 16), (3000, 16))
    rotation = learn_rotation(points)
    assert rotation @ rotation.T == pytest.approx(np.eye(16))
    assert np.abs(points @ rotation).sum() > 1.2 * np.abs(points).sum()
    assert (points @ rotation > 0).mean(axis=0) == pytest.approx(0.5, abs=0.04)


def test_invalid_and_incomparable_vectors_remain_singletons(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(1, [1.0, 0.0], None), (2, [1.0, 0.0], None), (3, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(5, [1e300, 0.0], 1), (5, [1e300, -0.0], 1)]
    rows += [(6, [1e-300, 0.0], 1), (None, [1.0, 0.1], 1)]
    df = with_conflicting_columns(
        make_dataframe(spark, rows, EMBEDDINGS_SCHEMA), "id", "vector", "kept", "node"
    )
    expected_group = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (6, 3, 5, False),
        (None, 3, 5, False),
    ]
    assert Counter(collect_sorted_rows(find_near_duplicate_vectors(df))) == Counter(
        expected_singletons + expected_group
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            make_dataframe(spark, [], EMBEDDINGS_SCHEMA), label_col=None
        ).collect()
        == []
    )
