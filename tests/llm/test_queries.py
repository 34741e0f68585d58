"""Tests for the predefined queries on sample data, against DuckDB, brute force and held-out rows."""

import hashlib
import os
import pickle
import subprocess
import sys
import zlib
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from overstrata.llm import bpe, queries, queries_sql, simhash
from tests.llm import brute_force
from tests.support import assert_same_rows, collect_sorted_rows


def table(data_dir, name):
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


@pytest.fixture(scope="module")
def texts(sample_dir):
    return table(sample_dir, "documents").set_index("doc_id").text.to_dict()


def assert_agrees_with_sql(result_df, sql, data_dir):
    """Assert that the result matches the DuckDB query, ignoring columns the query does not return."""
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        expected = connection.sql(sql)
        assert_same_rows(
            collect_sorted_rows(result_df, *expected.columns), expected.fetchall()
        )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.source_mix, queries_sql.MIX_TARGETS),
        (queries.url_verdicts, queries_sql.URL_RULE_MATCHES),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.embedding_groups, queries_sql.EMBEDDING_LINKS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_agrees_with_sql(query(spark, sample_dir), sql, sample_dir)


def test_quality_verdicts_match_reference_sql_and_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_agrees_with_sql(verdicts_df, queries_sql.TEXT_STATISTICS, sample_dir)
    labelled_pdf = (
        verdicts_df.where("NOT base_failed")
        .toPandas()
        .merge(table(sample_dir, "labels"))
    )
    assert (labelled_pdf.kept == labelled_pdf.quality).mean() > 0.99


def test_token_digests_match_tokenizers_library(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE))
    )
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    assert sorted(
        collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir))
    ) == sorted(
        (
            doc_id,
            len(tokens),
            sha256_hex(",".join(map(str, tokens.ids))),
            sha256_hex(text),
        )
        for (doc_id, text), tokens in zip(texts.items(), encoded)
    )


def test_simhash_groups_match_brute_force(spark, sample_dir, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    components = brute_force.hamming_components(fingerprints, 4)
    assert sorted(
        collect_sorted_rows(queries.simhash_groups(spark, sample_dir))
    ) == sorted(
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_pdf = queries.language_predictions(spark, sample_dir).toPandas()
    assert list(predictions_pdf.held_out) == [
        held_out(doc_id, 4) for doc_id in predictions_pdf.doc_id
    ]
    held_out_pdf = predictions_pdf[predictions_pdf.held_out].merge(
        table(sample_dir, "documents")
    )
    assert (
        held_out_pdf.lang_pred == held_out_pdf.lang
    ).mean() > 0.98 and predictions_pdf.score.between(0, 1).all()


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    scores_pdf = queries.language_model_scores(spark, sample_dir).toPandas()
    assert list(scores_pdf.held_out) == [
        held_out(doc_id, 7) for doc_id in scores_pdf.doc_id
    ]
    assert list(scores_pdf.n_tokens) == [
        len(brute_force.words(texts[doc_id])) + 1 for doc_id in scores_pdf.doc_id
    ]
    assert set(scores_pdf.train_tokens) == {
        scores_pdf.n_tokens[~scores_pdf.held_out].sum()
    }
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.2


def test_executor_code_unpickles_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        [simhash.fingerprints, bpe.Vocabulary], pickle.HIGHEST_PROTOCOL
    )
    script = "import pickle, sys; sys.modules['overstrata'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
