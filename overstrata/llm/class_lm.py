"""Score texts with a class-based bigram language model (Brown et al., 1992).

A token's probability is P(class | previous class) * P(token | class). Tokens are ASCII-lowercased
words, plus one end-of-text token per text.

The model counts all training text and stores a count for every word. Frequent words are clustered
individually. Rare words have too little context for that, so they are clustered by suffix bucket,
which also assigns a class to unseen words. A size-limited lexicon of frequent words is shipped with
each task. Counts for the remaining words are looked up by joining the vocabulary table.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from overstrata.llm import arrays, exchange
from overstrata.llm.columns import column, temp_column_name, add_computed_columns
from overstrata.llm.words import WordBatch
from overstrata.operators.lookup import join_salted
from overstrata.session import stage, temporary_stages

_N_SUFFIX_BUCKETS = 4096
_SUFFIX_BYTES = 3
_MAX_LEXICON_WORD_BYTES = 64
_CHUNK_BYTES = 4 << 20
_TOKENS_PER_FLUSH = 2_000_000


@dataclass(frozen=True)
class Lexicon:
    """Frequent words by descending count. The first ``n_clustered`` are clustered individually."""

    words: pa.Array
    counts: np.ndarray
    n_clustered: int

    @property
    def n_units(self) -> int:
        """Number of clustering units: the text boundary, clustered words and suffix buckets."""
        return 1 + self.n_clustered + _N_SUFFIX_BUCKETS

    def of_units(self) -> Lexicon:
        """Return the subset of the lexicon needed to map words to units."""
        indices = np.arange(self.n_clustered)
        return Lexicon(self.words.take(indices), self.counts[indices], self.n_clustered)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. The count is 0 for words not in the lexicon."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        is_rare = indices >= self.n_clustered
        suffixes = pc.binary_slice(
            words.filter(is_rare), -_SUFFIX_BYTES
        ).dictionary_encode()
        hashes = np.fromiter(map(zlib.crc32, suffixes.dictionary.to_pylist()), np.int64)
        units = 1 + indices
        units[is_rare] = (
            1
            + self.n_clustered
            + hashes[suffixes.indices.to_numpy()] % _N_SUFFIX_BUCKETS
        )
        return units, np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class ClassModel:
    """A fitted model: word counts, class bigram counts and the class assigned to each unit."""

    vocabulary: DataFrame  # one row per `word`, with its `count`
    lexicon: Lexicon
    classes: np.ndarray
    class_pairs: np.ndarray
    class_words: np.ndarray  # the number of distinct words in each class

    @property
    def train_tokens(self) -> int:
        """Number of training tokens, including end-of-text tokens."""
        return int(self.class_pairs.sum())

    @property
    def distinct_tokens(self) -> int:
        """Number of distinct training tokens, including the end-of-text token."""
        return int(self.class_words.sum()) + (self.train_tokens > 0)

    def transitions(self) -> np.ndarray:
        """Return class transition probabilities, smoothed towards the class unigram prior."""
        n_classes = len(self.class_pairs)
        priors = (self.class_pairs.sum(axis=0) + 1) / (self.train_tokens + n_classes)
        smoothed = self.class_pairs + n_classes * priors
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    def emission_totals(self) -> np.ndarray:
        """Return each class's add-one smoothing denominator, allowing for one unseen word."""
        return self.class_pairs.sum(axis=0) + self.class_words + 1


def fit_class_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    n_classes: int = 32,
    rounds: int = 6,
    clustered_words: int = 8192,
    listed_words: int = 1 << 18,
) -> ClassModel:
    """Fit a model on all rows, including duplicates. Null texts are treated as empty.

    ``clustered_words`` is the number of words clustered individually. ``listed_words`` caps the
    lexicon that is collected and sent to tasks (at most 64 bytes per word) and does not affect
    scores. Ties in word count are broken by byte order. Empty input yields an empty vocabulary.
    """
    if n_classes < 2 or clustered_words > min(
        listed_words, exchange.MAX_UNITS - _N_SUFFIX_BUCKETS - 1
    ):
        raise ValueError(
            "a model needs two classes, and cannot cluster so many words one by one"
        )
    texts = docs.select(column(text_col).cast("string").alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    vocabulary = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    lexicon = _build_lexicon(vocabulary, listed_words, clustered_words)

    unit_lexicon = lexicon.of_units()
    bigrams = texts.mapInArrow(
        lambda batches: _count_bigrams(batches, unit_lexicon), exchange.NEIGHBOUR_SCHEMA
    )
    with temporary_stages(docs.sparkSession):
        neighbours = stage(exchange.merge_neighbours(bigrams), "bigrams")
        classes, class_pairs = exchange.cluster(
            neighbours, lexicon.n_units, n_classes, rounds
        )

    classified = add_computed_columns(
        vocabulary,
        col("word"),
        lambda words: {"of": classes[unit_lexicon.look_up(words)[0]]},
        "of long",
    )
    class_sizes = dict(classified.groupBy("of").count().collect())
    class_words = np.array(
        [class_sizes.get(class_id, 0) for class_id in range(n_classes)]
    )
    return ClassModel(vocabulary, lexicon, classes, class_pairs, class_words)


def score_texts(
    docs: DataFrame, model: ClassModel, *, text_col: str = "text"
) -> DataFrame:
    """Replace the text column with score columns, overwriting any columns of the same name.

    ``score`` is the log10 probability of the whole text and ``perplexity`` its per-token perplexity.
    ``base_score`` is an add-one unigram baseline that shows the gain from using classes. ``n_known``
    is how many of the ``n_tokens`` were seen among the ``train_tokens``. Null and empty texts are
    scored as a single end-of-text token. Rows are scored independently, including duplicates.
    """
    other_cols = [name for name in docs.columns if name != text_col]
    packed = docs.select(
        struct(lit(0).alias(temp_column_name()), *map(column, other_cols)).alias("row"),
        column(text_col).cast("string").alias("text"),
    )
    schema = "n_tokens long, n_known long, base_score double, score double, unlisted array<binary>"
    scored = add_computed_columns(
        packed, col("text"), _make_scorer(model), schema, _CHUNK_BYTES
    ).drop("text")
    scored = stage(scored.withColumn("row_no", monotonically_increasing_id()), "scores")

    # Words outside the lexicon were scored as unseen. Correct each by adding log10(count + 1).
    unlisted_words = scored.select("row_no", explode("unlisted").alias("word"))
    corrections = (
        join_salted(
            unlisted_words, model.vocabulary, ["word"], "inner", spread_by="row_no"
        )
        .groupBy("row_no")
        .agg(
            count("*").alias("known"),
            # Decimal sums are order-independent, so reruns give bit-identical results.
            expr("double(sum(CAST(log10(count + 1) AS decimal(18, 15)))) AS logs"),
        )
    )
    joined = scored.join(corrections, "row_no", "left").fillna(0, ["known", "logs"])
    score_cols = {
        "n_tokens": col("n_tokens"),
        "n_known": expr("n_known + known"),
        "train_tokens": lit(model.train_tokens).cast("long"),
        "base_score": expr("base_score + logs"),
        "score": expr("score + logs"),
        "perplexity": expr("pow(10, -(score + logs) / n_tokens)"),
    }
    passthrough_cols = {
        name: col("row")[name] for name in other_cols if name.lower() not in score_cols
    }
    return joined.select(
        *(value.alias(name) for name, value in (passthrough_cols | score_cols).items())
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[WordBatch]:
    for batch in batches:
        for chunk in arrays.chunk_slices(batch["text"], _CHUNK_BYTES):
            yield WordBatch(pc.ascii_lower(batch["text"][chunk]))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _tokenize_batches(batches):
        counts = {
            "word": words.distinct.cast(pa.binary()),
            "count": np.bincount(words.ids),
        }
        yield pa.record_batch(counts)


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    sequence = np.zeros(1, np.int32)
    for words in _tokenize_batches(batches):
        units, _ = lexicon.look_up(words.distinct)
        sequence = np.append(sequence, np.insert(units[words.ids], words.bounds[1:], 0))
        if len(sequence) >= _TOKENS_PER_FLUSH:
            yield exchange.count_neighbours(sequence)
            sequence = sequence[-1:]
    yield exchange.count_neighbours(sequence)


def _build_lexicon(vocabulary: DataFrame, max_words: int, n_clustered: int) -> Lexicon:
    """Collect the most frequent words, prefiltering by count so few rows reach the final task."""
    eligible = vocabulary.where(length("word") <= _MAX_LEXICON_WORD_BYTES)
    count_bin = floor(4 * log2("count"))
    histogram = sorted(eligible.groupBy(count_bin).count().collect(), reverse=True)
    limit_reached = np.cumsum([n for _, n in histogram]) >= max_words
    min_bin = histogram[limit_reached.argmax()][0] if limit_reached.any() else 0
    top_words = (
        eligible.where(count_bin >= min_bin)
        .orderBy(desc("count"), "word")
        .limit(max_words)
    )
    table = top_words.toArrow()
    words = table["word"].combine_chunks().cast(pa.large_binary())
    return Lexicon(words, table["count"].to_numpy(), min(n_clustered, len(words)))


def _make_scorer(model: ClassModel) -> Callable[[pa.Array], arrays.Columns]:
    """Return a function that scores a chunk of texts, capturing only the model state tasks need."""
    lexicon, classes = model.lexicon, model.classes
    log_transitions = np.log10(model.transitions())
    log_totals = np.log10(model.emission_totals())
    log_base_total = np.log10(model.train_tokens + model.distinct_tokens + 1)
    n_end_tokens = model.class_pairs[:, 0].sum()

    def score(texts: pa.Array) -> arrays.Columns:
        words = WordBatch(pc.ascii_lower(texts))
        units, counts = lexicon.look_up(words.distinct)
        word_classes = classes[units][words.ids]
        in_lexicon = (counts > 0)[words.ids]
        n_tokens = np.diff(words.bounds) + 1
        log_counts = arrays.sums(np.log10(counts + 1)[words.ids], words.bounds)

        class_seq = np.insert(word_classes, words.bounds, 0)
        transition_scores = arrays.sums(
            log_transitions[class_seq[:-1], class_seq[1:]],
            arrays.lengths_to_offsets(n_tokens),
        )
        unlisted_indices = np.flatnonzero(~in_lexicon)
        return {
            "n_tokens": n_tokens,
            "n_known": arrays.sums(in_lexicon, words.bounds) + (n_end_tokens > 0),
            "base_score": log_counts
            + np.log10(n_end_tokens + 1)
            - n_tokens * log_base_total,
            "score": transition_scores
            + log_counts
            - arrays.sums(log_totals[word_classes], words.bounds),
            "unlisted": arrays.to_list_array(
                words.distinct.take(words.ids[unlisted_indices]).cast(pa.binary()),
                np.searchsorted(unlisted_indices, words.bounds),
            ),
        }

    return score
