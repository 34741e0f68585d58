"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a binary codeword. For each bit, a binary naive Bayes classifier over
hashed character n-grams separates the languages with that bit set from the rest. A text is assigned
the language whose codeword is nearest to its predicted bits. Decoding is loss-weighted (Escalera,
Pujol and Radeva, 2008): each bit is weighted by its classifier's accuracy on that language.

Training takes two aggregation passes over the labelled texts, and the size of the aggregates
depends only on the number of languages. Prediction requires no shuffle.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from overstrata.llm import arrays
from overstrata.llm.columns import column, add_computed_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
# Smoothing: the fraction of a language's n-grams expected to come from others, e.g. in quotations.
_FOREIGN_SHARE = 0.01
# Confidence saturates at about this many letters, because n-grams are not independent.
_FULL_CONFIDENCE_LETTERS = 20
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted ECOC model, with one codeword per language and one classifier per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray  # shape (languages, bits); values are +1 or -1
    weights: np.ndarray  # shape (bits, n-gram buckets)
    reliability: np.ndarray  # shape (languages, bits); each row sums to 1

    def margins(self, texts: _NormalizedTexts) -> np.ndarray:
        """Return the log odds that each bit is set, for each text."""
        log_odds = np.zeros((len(texts.bounds) - 1, len(self.weights)))
        for buckets, offsets in texts.ngrams():
            for bit, weights in enumerate(self.weights):
                log_odds[:, bit] += arrays.sums(weights[buckets], offsets)
        damping = _FULL_CONFIDENCE_LETTERS / (
            np.diff(texts.bounds) + _FULL_CONFIDENCE_LETTERS
        )
        return log_odds * damping[:, None] / _MAX_NGRAM_LENGTH

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and score of the nearest language for each row of margins.

        Ties go to the first language. The score is the normalized inverse distance: 1 for an exact
        codeword match, and 1/2 midway between two codewords.
        """
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        distances = np.einsum(
            "tb,lb->tl", loss_if_set, self.reliability * (self.codewords > 0)
        )
        distances += np.einsum(
            "tb,lb->tl", loss_if_clear, self.reliability * (self.codewords < 0)
        )
        similarity = 1 / (distances + 1e-12)
        return similarity.argmax(axis=1), similarity.max(axis=1) / similarity.sum(
            axis=1
        )

    def predict(self, texts: pa.Array) -> arrays.Columns:
        """Predict the language and score of each text. Texts must be valid UTF-8."""
        normalized = _NormalizedTexts(texts)
        nearest, scores = self.decode(self.margins(normalized))
        labels = np.where(
            normalized.present, np.array(self.languages, object)[nearest], UNDETERMINED
        )
        scores[labels == UNDETERMINED] = 0
        return {"lang_pred": pa.array(labels, pa.string()), "score": scores}


def fit_language_identifier(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang"
) -> LanguageIdentifier:
    """Fit a model on all rows with a language label and at least one letter.

    Duplicate rows each count. Languages are weighted equally regardless of how many texts they
    have. With no usable rows, the model predicts ``und`` for every text. More than
    ``MAX_LANGUAGES`` distinct labels suggests the wrong column and raises ``ValueError``.
    """
    lang = column(lang_col).cast("string")
    labelled = docs.select(_to_valid_utf8(text_col).alias("text"), lang.alias("lang"))
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    distinct_langs = [
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    ]
    if len(distinct_langs) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(distinct_langs)) or (UNDETERMINED,)
    codebook = codewords(len(languages))

    def count_ngrams(
        texts: _NormalizedTexts, labels: np.ndarray, counts: np.ndarray
    ) -> None:
        for buckets, offsets in texts.ngrams():
            np.add.at(
                counts.ravel(),
                np.repeat(labels * _N_BUCKETS, np.diff(offsets)) + buckets,
                1,
            )

    weights = _bit_weights(
        _sum_by_language(labelled, languages, _N_BUCKETS, count_ngrams), codebook
    )
    unweighted = LanguageIdentifier(
        languages, codebook, weights, np.ones(codebook.shape)
    )

    def count_correct_bits(
        texts: _NormalizedTexts, labels: np.ndarray, counts: np.ndarray
    ) -> None:
        np.add.at(counts, labels, unweighted.margins(texts) * codebook[labels] > 0)

    n_correct = (
        _sum_by_language(labelled, languages, codebook.shape[1], count_correct_bits) + 1
    )
    return replace(
        unweighted, reliability=n_correct / n_correct.sum(axis=1, keepdims=True)
    )


def predict_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    *,
    text_col: str = "text",
    confidence_threshold: float = 0.9,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns, based on the full text.

    A text is ambiguous if other codewords are close enough to push its score below
    ``confidence_threshold``. Null texts and texts with no letters get ``und`` with score 0. Ties go
    to the first language in sorted order. Rows are classified independently, and existing columns
    with the same names as the output columns are overwritten.
    """
    schema = "lang_pred string, score double"
    predicted = add_computed_columns(
        docs, _to_valid_utf8(text_col), identifier.predict, schema, _CHUNK_BYTES
    )
    return predicted.withColumn("ambiguous", col("score") < confidence_threshold)


def codewords(n_languages: int) -> np.ndarray:
    """Build a codebook of well-separated +1/-1 codewords, one row per language.

    With few languages the code is exhaustive, with one bit per binary split. Otherwise it is the
    best separated of many random codes, each made of ``10 * log2(n)`` balanced splits.
    """
    n_bits = math.ceil(10 * math.log2(n_languages))
    if 2 ** (n_languages - 1) - 1 <= n_bits:
        splits = np.arange(1, 2 ** (n_languages - 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_splits = np.tile(2 * (np.arange(n_languages)[:, None] % 2) - 1, n_bits)
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


class _NormalizedTexts:
    """Texts as lowercase code points, with one space around each run of letters and marks."""

    def __init__(self, texts: pa.Array) -> None:
        padded = [f" {text or ''} " for text in texts.to_pylist()]
        offsets = arrays.lengths_to_offsets([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )

        counts = np.bincount(code_points)
        lowercase_map = np.full(len(counts), 0x20, np.uint32)
        is_letter = np.zeros(len(counts), bool)
        for code_point in np.flatnonzero(counts).tolist():
            category = unicodedata.category(chr(code_point))[0]
            is_letter[code_point] = category == "L"
            if category in "LM":
                lowercase_map[code_point] = ord(chr(code_point).lower()[0])

        self.present = np.logical_or.reduceat(is_letter[code_points], offsets[:-1])
        code_points = lowercase_map[code_points]
        keep = code_points != 0x20
        keep[1:] |= keep[:-1]
        keep[offsets[:-1]] = True
        self.points = code_points[keep]
        self.bounds = arrays.lengths_to_offsets(arrays.sums(keep, offsets))

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the hash buckets and each text's offsets into them."""
        hashes = np.zeros(len(self.points), np.uint32)
        offsets = self.bounds
        last_code_points = self.points
        for _ in range(_MAX_NGRAM_LENGTH):
            hashes ^= hashes >> np.uint32(15)
            hashes = (hashes + last_code_points) * np.uint32(0x9E3779B1)
            yield (hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp), offsets
            # A text's last n-gram cannot be extended, and no longer n-gram ends where its first does.
            non_empty = np.flatnonzero(np.diff(offsets))
            hashes = np.delete(hashes, offsets[non_empty + 1] - 1)
            last_code_points = np.delete(last_code_points, offsets[non_empty])
            offsets = arrays.lengths_to_offsets(np.maximum(np.diff(offsets) - 1, 0))


def _to_valid_utf8(text_col: str) -> Column:
    return make_valid_utf8(column(text_col).cast("string"))


def _bit_weights(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log-likelihood ratio for every bit. Unseen n-grams get zero weight."""
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    frequencies += _FOREIGN_SHARE * (frequencies.mean(axis=0) + 1 / _N_BUCKETS)
    p_set, p_clear = (
        (mask / mask.sum(axis=0)).T @ frequencies
        for mask in (codebook > 0, codebook < 0)
    )
    return np.log(p_set / p_clear)


def _sum_by_language(
    labelled: DataFrame,
    languages: tuple[str, ...],
    width: int,
    accumulate: Callable[[_NormalizedTexts, np.ndarray, np.ndarray], None],
) -> np.ndarray:
    """Aggregate ``width`` counts per language by calling ``accumulate`` on each chunk of texts."""
    shape = (len(languages), width)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for chunk in arrays.chunk_slices(batch["text"], _CHUNK_BYTES):
                accumulate(
                    _NormalizedTexts(batch["text"][chunk]), labels[chunk], counts
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})

    partial_counts = labelled.mapInArrow(aggregate_partition, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape, np.int64)
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts
