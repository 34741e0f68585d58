"""Build a filtered, deduplicated, mixed and tokenised training corpus from raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Each result is checkpointed as Parquet in shared storage, so losing an executor recomputes at most
part of one stage. All stages except the last preserve the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, struct

from overstrata.llm import bpe
from overstrata.llm.quality import QualityFilter
from overstrata.llm.queries import TRAINING_MIX, read
from overstrata.llm.simhash import drop_near_duplicates
from overstrata.llm.substring_dedup import remove_repeated_passages
from overstrata.session import stage, temporary_stages


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have null text or fail the base rules or those fitted on ``labels``."""
    return QualityFilter().fit(docs, read(spark, sf_dir, "labels")).keep(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping one row with the lowest id per near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate passages of 20 or more words and update ``n_chars``.

    A document is dropped only if all of its words are removed. Documents that had no words to
    begin with are left unchanged.
    """
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("row")
    )
    deduped_df = remove_repeated_passages(packed_df, window=20).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    updates = {
        "text": col("text"),
        "n_chars": expr("if(n_removed = 0, row.n_chars, length(text))"),
    }
    return deduped_df.select(
        *(updates.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to meet its target."""
    return TRAINING_MIX.apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token ids and check that they round-trip. Null text is treated as empty."""
    vocabulary = bpe.Vocabulary.load()
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return decoded_df.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "round_trips": expr("decoded = coalesce(text, '')"),
        }
    ).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the persisted, tokenised corpus."""
    docs = read(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        with temporary_stages(spark):
            docs = stage(apply_stage(spark, docs, sf_dir), name, keep=True)
    return docs
