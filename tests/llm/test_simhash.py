"""Tests for SimHash fingerprints, covering masks and connected components against brute force."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from overstrata.llm.components import add_component_ids
from overstrata.llm.simhash import (
    find_near_duplicate_edges,
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_every_bit_difference_within_radius(radius):
    bit_combinations = combinations([1 << bit for bit in range(64)], radius)
    differences = np.fromiter(map(sum, bit_combinations), np.uint64)
    masks = np.array(covering_masks(radius)).view(np.uint64)
    assert np.bitwise_count(masks).min() >= 32
    assert np.logical_or.reduce([differences & mask == 0 for mask in masks]).all()


def test_splitting_buckets_into_tiles_preserves_components(spark):
    rng = Random(4)
    fingerprints = {0, 2**64 - 1, 2**63}
    for positions, flip_counts in [(range(64), (4, 5)), (range(48, 64), (2, 6))]:
        for _ in range(150):
            flip_mask = sum(
                1 << bit for bit in rng.sample(positions, rng.choice(flip_counts))
            )
            fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    signed_to_unsigned = {(bits + 2**63) % 2**64 - 2**63: bits for bits in fingerprints}
    edges_df = find_near_duplicate_edges(
        make_dataframe(spark, [(node,) for node in signed_to_unsigned], "node long"),
        4,
        part_rows=3,
    )
    actual = brute_force.components(signed_to_unsigned, edges_df.distinct().collect())
    assert actual == brute_force.hamming_components(signed_to_unsigned, 4)


def test_groups_match_brute_force_for_duplicates_near_duplicates_and_edge_cases(spark):
    original = random_text(1, 400).split()
    near_duplicates = [
        " ".join([*original[: 9 * n], "EDIT", *original[9 * n + n % 7 :]])
        for n in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *(random_text(n, 30) for n in range(2, 30)),
        *["Hot copy"] * 500,
    ]
    texts += ["hot  COPY", random_text(50, 30_000)]
    docs = with_conflicting_columns(
        documents(spark, texts), "node", "fingerprint", "row"
    )
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    components = brute_force.hamming_components(fingerprints, 4)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    rows = collect_sorted_rows(near_duplicate_groups(docs), order="doc_id")
    assert [(doc_id, bits % 2**64, group_id) for doc_id, bits, group_id in rows] == [
        (doc_id, bits, components[doc_id]) for doc_id, bits in fingerprints.items()
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    texts = ["a b", "A b", "A b", "c d", "c d", "e f", "g h", None, ""]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[5, 2, 2, None, 7, 7, None, 9, 8]), "row"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (2, "A b"),
        (7, "c d"),
        (7, "e f"),
        (8, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_contracts_graph_too_large_for_one_task(spark):
    nodes = Random(6).sample(range(10_000), 1000)
    edges = [
        *zip(nodes[:400], nodes[1:401]),
        *((nodes[500], leaf) for leaf in nodes[500:850]),
    ]
    edges += [*zip(nodes[900:950], nodes[950:])] * 2
    nodes_df = make_dataframe(
        spark, [(node, -node) for node in nodes], "node long, id long"
    )
    components_df = add_component_ids(
        nodes_df, make_dataframe(spark, edges, "a long, b long"), links_per_task=120
    )
    expected = brute_force.components(
        [-node for node in nodes], [(-a, -b) for a, b in edges]
    )
    assert dict(collect_sorted_rows(components_df, "id", "component_id")) == expected
