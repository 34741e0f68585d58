"""Tests for substring deduplication against a brute-force reference that tracks every window."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from overstrata.llm import words
from overstrata.llm.count_min import CountMinSketch, merge_and_filter_duplicates
from overstrata.llm.substring_dedup import (
    find_duplicate_ranges,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def assert_matches_brute_force(spark, texts, window, block_bytes):
    ids = [(n * 37) % 1009 - 500 for n in range(len(texts))]
    docs = documents(spark, texts, doc_id=ids)
    rows = remove_repeated_passages(
        docs, window=window, block_bytes=block_bytes
    ).collect()
    expected = brute_force.remove_repeated_windows(dict(zip(ids, texts)), window)
    assert {row.doc_id: brute_force.words(row.text) for row in rows} == expected
    assert all(row.n_words - row.n_removed == len(expected[row.doc_id]) for row in rows)


@pytest.mark.parametrize("window", [1, 5])
def test_short_windows_with_small_vocabulary(spark, window):
    texts = [*EDGE_CASE_TEXTS * 2, *(random_text(n, n % 70, "a") for n in range(200))]
    assert_matches_brute_force(spark, texts, window, block_bytes=4000)


def test_duplicates_shared_passages_and_boilerplate_across_blocks(spark):
    passage = random_text(0, 60)
    phrase = random_text(1, 12)
    shared = {n: passage if n % 3 else phrase for n in range(2, 200)}
    texts = [
        f"{random_text(n, 30)} {middle} {random_text(n + 500, 30)}"
        for n, middle in shared.items()
    ]
    boundary_texts = [" ".join(passage.split()[5 : 5 + n]) for n in (19, 20, 21)]
    long_text = f"{random_text(999, 60_000)}\n{passage.upper()} {random_text(999, 25)}"
    assert_matches_brute_force(
        spark, [*texts, *texts[::2], *boundary_texts, long_text], 20, block_bytes=60_000
    )


def test_shards_and_routes_spanning_multiple_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    passage = random_text(0, 30)
    texts = [
        f"{random_text(n % 40 + 1, 9)} {passage} {random_text(n + 100, 9, 'a')}"
        for n in range(90)
    ]
    assert_matches_brute_force(spark, texts, 5, block_bytes=2000)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        words, "_mix", lambda left, right: (left + right) % np.uint64(3)
    )
    assert_matches_brute_force(
        spark, [random_text(n, 50, "a") for n in range(60)], 5, block_bytes=3000
    )


def test_preserves_whitespace_other_columns_and_one_text_per_duplicate_group(spark):
    texts = ["a b c", " x\ta  b\nc y\n", "p q r", "p q r", "a b c", "k l m", None]
    docs = documents(spark, texts, doc_id=[1, 2, 3, 3, None, None, 4])
    docs = with_conflicting_columns(docs, "id", "block", "tie", "other_2", "n_removed")
    result = remove_repeated_passages(docs, window=3)
    assert result.columns == [*docs.drop("n_removed").columns, "n_words", "n_removed"]
    expected = [
        (1, "a b c", 0),
        (2, " x\ty\n", 3),
        (3, "p q r", 0),
        (3, "", 3),
        (4, None, 0),
    ]
    expected += [(None, "", 3), (None, "k l m", 0)]
    actual = collect_sorted_rows(result, "doc_id", "text", "n_removed", "block")
    assert Counter(actual) == Counter((*row, "mine") for row in expected)


def test_heavily_duplicated_row_avoids_partition_skew_and_keeps_one_full_text(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicate_text = random_text(0, 80)
    unique_text = random_text(1, 80)
    docs = documents(
        spark, [unique_text, *[duplicate_text] * 300], doc_id=[1, *[7] * 300]
    )
    result = remove_repeated_passages(docs, block_bytes=8000)
    rows = result.selectExpr("doc_id", "text", "spark_partition_id() AS task").collect()
    assert Counter(row.text for row in rows) == {
        unique_text: 1,
        duplicate_text: 1,
        "": 299,
    }
    assert max(Counter(row.task for row in rows).values()) < 150


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    result = remove_repeated_passages(documents(spark, texts))
    assert collect_sorted_rows(result, "text", "n_words", order="doc_id") == [
        (text, 0) for text in texts
    ]


@pytest.mark.parametrize(("width", "false_alarms"), [(8, 1.0), (40_000, 0.02)])
def test_count_min_sketch_never_underestimates(width, false_alarms):
    keys = np.unique(
        np.random.default_rng(0).integers(-(2**31), 2**31, 10_000, np.int32)
    )
    sketch = CountMinSketch(width)
    sketch.add(np.concatenate([keys, keys[:50], np.repeat(keys[50], 255)]))
    sketch.add(keys[51:100])
    assert (sketch.estimate(keys[:100]) == 2).all() and (
        sketch.estimate(keys) >= 1
    ).all()
    assert (sketch.estimate(keys[100:]) == 2).mean() <= false_alarms


def test_key_shared_by_all_blocks_is_emitted_incrementally():
    def make_key_batch(block):
        keys = pa.array([[7, 1000 + block]], pa.list_(pa.int32()))
        return pa.record_batch({"block": [block], "shard": [0], "keys": keys})

    actual = [
        batch.to_pylist()
        for batch in merge_and_filter_duplicates(
            map(make_key_batch, range(50)), 1 << 16
        )
    ]
    expected = [[{"block": block, "shard": 0, "keys": [7]}] for block in range(50)]
    assert actual[:50] == [[], *expected[1:]]
    assert [rows for rows in actual[50:] if rows] == expected[:1]


def test_passage_shared_by_all_blocks_is_deduplicated_incrementally():
    def make_excerpt_batch(block):
        row = {
            "block": block,
            "start": 0,
            "end": 3,
            "id": -block,
            "tie": 0,
            "text": b"a b c",
        }
        return pa.RecordBatch.from_pylist([row])

    actual = [
        batch["block"].to_pylist()
        for batch in find_duplicate_ranges(map(make_excerpt_batch, range(50)), 3)
    ]
    assert actual == [[], *([block] for block in range(49)), []]
