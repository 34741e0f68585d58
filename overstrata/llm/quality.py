"""Quality filtering with two fixed base rules and a decision list learned from labelled documents.

Text statistics are computed in a single pass. Rules are thresholds on ratios of those statistics
and run as one Spark ``CASE`` expression, so every rejection has a human-readable reason. Texts are
never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, when

from overstrata.functions.sql import alias_exprs
from overstrata.llm import arrays
from overstrata.llm.columns import column, add_computed_columns
from overstrata.llm.decision_list import DecisionRule, first_match_expr, learn_rules
from overstrata.llm.sampling import deterministic_sample
from overstrata.llm.words import WordBatch, word_byte_mask, window_ids

STATISTICS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_lines",  # lines with at least one word
    "n_dup_lines",  # lines with at least one word that duplicate an earlier line
    "n_distinct_words",
    "n_repeat_words",  # words covered by a word trigram that occurs more than once in the text
)

# Features available to rules, as Spark SQL expressions over the statistics.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
}

# The characters counted by each statistic.
_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityFilter:
    """Rejects texts that are too short or repetitive, and then those that match a learned rule."""

    min_words: int = 50
    max_repeat_percent: int = 50
    rules: Sequence[DecisionRule] = ()

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
        max_labelled: int = 20_000,
    ) -> QualityFilter:
        """Return a copy with rules learned from ``labels``, where 0 or false marks a bad document.

        Samples at most ``max_labelled`` labelled documents by a hash of their id, and trains on
        those that pass the base rules. Null labels and ids are ignored. Duplicate rows count once,
        and a document with conflicting labels is treated as bad. Unless both classes are present,
        no rules are learned and only the base rules apply.
        """
        join_key = column(id_col).alias("id")
        texts = docs.select(join_key, column(text_col).alias("text"))
        doc_labels = (
            labels.groupBy(join_key)
            .agg(F.max(~column(label_col).cast("boolean")).alias("bad"))
            .dropna()
            .join(texts.select("id").distinct(), "id", "left_semi")
        )
        labelled = texts.join(
            broadcast(deterministic_sample(doc_labels, max_labelled, "id")), "id"
        )
        examples = (
            replace(self, rules=())
            .judge(labelled)
            .where("NOT base_failed")
            .selectExpr(
                "id", f"struct(bad, {', '.join(alias_exprs(FEATURES))}) AS example"
            )
            .groupBy("id")
            .agg(F.min("example").alias("example"))
            .select("id", "example.*")
            .toArrow()
            .sort_by("id")
        )
        features = {name: examples[name].to_numpy() for name in FEATURES}
        return replace(
            self, rules=tuple(learn_rules(features, examples["bad"].to_numpy()))
        )

    def judge(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the ``STATISTICS`` of each full text, plus ``base_failed``, ``rule`` and ``kept``.

        ``rule`` describes the first learned rule that rejects the text, or is null. All statistics
        are 0 for null and empty texts. Rows are evaluated independently, including duplicates, and
        existing columns with the same names as the output columns are overwritten.
        """
        schema = ", ".join(f"{name} long" for name in STATISTICS)
        text = column(text_col).cast("string")
        too_short = col("n_words") < self.min_words
        too_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        matched_rule = when(
            ~col("base_failed"), expr(first_match_expr(self.rules, FEATURES))
        )
        return (
            add_computed_columns(docs, text, _compute_statistics, schema)
            .withColumn("base_failed", too_short | too_repetitive)
            .withColumn("rule", matched_rule)
            .withColumn("kept", expr("NOT base_failed AND rule IS NULL"))
        )

    def keep(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Return the rows that pass ``judge``, preserving the input columns even if names collide."""
        packed = docs.select(struct("*").alias("row"), column(text_col).alias("text"))
        return self.judge(packed).where("kept").select("row.*")


def _compute_statistics(texts: pa.Array) -> arrays.Columns:
    words = WordBatch(texts)
    is_continuation = words.data >> 6 == 0b10
    counts = {
        "n_words": np.diff(words.bounds),
        "word_chars": arrays.sums(words.inside & ~is_continuation, words.byte_bounds),
        **_character_counts(words),
        **_line_counts(words),
        **_repetition_counts(words),
    }
    return {name: counts[name] for name in STATISTICS}


def _character_counts(words: WordBatch) -> arrays.Columns:
    # Prefilter: most bytes are whitespace, lowercase letters or non-ASCII, which are never counted.
    data = words.data
    positions = np.flatnonzero(
        (data > 0x20) & (data < 0x7F) & ((data < 0x61) | (data > 0x7A))
    )
    candidate_bytes = data[positions]
    offsets = np.searchsorted(positions, words.byte_bounds)
    return {
        name: arrays.sums(np.isin(candidate_bytes, list(characters.encode())), offsets)
        for name, characters in _COUNTED_CHARACTERS.items()
    }


def _line_counts(words: WordBatch) -> arrays.Columns:
    texts = arrays.to_binary_array(words.data, words.byte_bounds)
    lines, text_offsets = arrays.flatten_lists(pc.split_pattern(texts, b"\n"))
    data, line_offsets = arrays.flatten_bytes(lines)
    has_words = arrays.sums(word_byte_mask(data), line_offsets) > 0
    is_duplicate = arrays.duplicate_mask(
        arrays.pair_ids(arrays.owners(text_offsets), arrays.factorize(lines))
    )
    return {
        "n_lines": arrays.sums(has_words, text_offsets),
        "n_dup_lines": arrays.sums(has_words & is_duplicate, text_offsets),
    }


def _repetition_counts(words: WordBatch) -> arrays.Columns:
    # Word ids are scoped to their text, so windows from different texts never match.
    ids = arrays.pair_ids(words.owners, words.ids)
    starts = words.window_starts(_REPEAT_WINDOW)
    windows = window_ids(ids, _REPEAT_WINDOW)[starts]
    repeat_starts = starts[np.bincount(windows)[windows] > 1]
    in_repeat = arrays.range_coverage_mask(
        repeat_starts, repeat_starts + _REPEAT_WINDOW, len(words)
    )
    return {
        "n_distinct_words": arrays.sums(~arrays.duplicate_mask(ids), words.bounds),
        "n_repeat_words": arrays.sums(in_repeat, words.bounds),
    }
