"""Predefined queries with the signature ``query(spark, data_dir)``, each over a full table.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each stored
as ``<name>.parquet``. Text and token outputs are returned as digests so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from overstrata.llm import bpe
from overstrata.llm.class_lm import fit_class_model, score_texts
from overstrata.llm.embedding_dedup import find_near_duplicate_vectors
from overstrata.llm.language_id import fit_language_identifier, predict_language
from overstrata.llm.mixing import CorpusMix
from overstrata.llm.quality import QualityFilter
from overstrata.llm.simhash import near_duplicate_groups
from overstrata.llm.substring_dedup import remove_repeated_passages
from overstrata.llm.url_filter import UrlRule, classify_urls, is_junk_page
from overstrata.llm.words import normalize_whitespace

TRAINING_MIX = CorpusMix(weights=(3, 1, 2), budget=1.5, max_copies=2)
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(read(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix and its source's target."""
    allocation = TRAINING_MIX.allocate(read(spark, data_dir, "documents"))
    return allocation.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to its host's junk page rate."""
    pages = read(spark, data_dir, "pages")
    classified = classify_urls(pages, is_junk_page(col("html")), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding a quarter out of training."""
    docs = _with_holdout_flag(read(spark, data_dir, "documents"), folds=4)
    predictions = predict_language(
        docs, fit_language_identifier(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned rules."""
    docs = read(spark, data_dir, "documents")
    verdicts = QualityFilter().fit(docs, read(spark, data_dir, "labels")).judge(docs)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the rest."""
    cleaned = remove_repeated_passages(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(normalize_whitespace(col("text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vector's same-label near duplicates and flag each group's representative."""
    return find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.93
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model, holding a seventh out of training."""
    docs = _with_holdout_flag(
        read(spark, data_dir, "documents").select("doc_id", "text"), folds=7
    )
    return score_texts(docs, fit_class_model(docs.where("NOT held_out")))


def _with_holdout_flag(docs: DataFrame, folds: int) -> DataFrame:
    return docs.withColumn("held_out", expr(f"crc32(string(doc_id)) % {folds} <=> 2"))
