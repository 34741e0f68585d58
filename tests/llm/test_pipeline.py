"""Tests for the corpus pipeline, using a synthetic corpus seeded with one defect per stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from overstrata.session import stage
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table

SHARED_PASSAGE = random_text(1000, 55)
CLEAN_DOCS = {n: random_text(n, 100) for n in range(60)}
JUNK_DOCS = {n: random_text(n, 100).replace(" ", "### ") for n in range(60, 80)}
SEEDED_CASE_DOCS = {
    80: random_text(80, 3000),
    81: random_text(80, 3000) + " postscript",
    82: CLEAN_DOCS[0].upper(),
    83: f"{random_text(83, 60)}\n{SHARED_PASSAGE}",
    84: f"{SHARED_PASSAGE}\n{random_text(84, 60)}",
    85: SHARED_PASSAGE,
    86: None,
    87: "too short",
}


def write_corpus(output_dir, texts):
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in range(0, 80, 2)
        if doc_id in texts
    ]
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), output_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id long, quality int"),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, CLEAN_DOCS | JUNK_DOCS | SEEDED_CASE_DOCS)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = []
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = stage(apply_stage(spark, docs, corpus_dir), name)
        results.append(docs.collect())
    filtered, near_deduped, substring_deduped, mixed, encoded = results

    assert {row.doc_id for row in filtered} == {*CLEAN_DOCS, 80, 81, 82, 83, 84, 85}
    assert {row.doc_id for row in near_deduped} == {*CLEAN_DOCS, 80, 83, 84, 85}
    expected = CLEAN_DOCS | {
        80: SEEDED_CASE_DOCS[80],
        83: SEEDED_CASE_DOCS[83],
        84: random_text(84, 60),
    }
    assert {row.doc_id: row.text for row in substring_deduped} == expected
    assert all(row.n_chars == len(row.text) for row in substring_deduped)

    word_counts = [
        sum(len(brute_force.words(row.text)) for row in rows)
        for rows in (substring_deduped, mixed)
    ]
    assert set(mixed) <= set(substring_deduped) and max(Counter(mixed).values()) == 2
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=1600)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 2),
        ("simhash_near_dedup", 7),
        ("substring_dedup", 18),
        ("source_mixing", None),
        ("bpe_encoding", 19),
    ],
)
def test_stage_handles_nulls_duplicate_rows_and_conflicting_columns(
    spark, tmp_path, name, n_rows
):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 50_000)]
    docs = documents(
        spark, [*texts * 2, None], doc_id=[*range(len(texts))] * 2 + [None]
    )
    docs = with_conflicting_columns(
        docs, "row", "kept", "n_words", "n_removed", "size", "token_ids"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_corpus(tmp_path, {}))
    rows = result.select("row", "n_words", "`odd.name`").collect()
    assert set(rows) == {("mine",) * 3} and n_rows in (None, len(rows))
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []
