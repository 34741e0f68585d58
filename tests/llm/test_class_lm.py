"""Tests for the class-based bigram model against a token-by-token reference implementation."""

import zlib
from collections import Counter
from itertools import pairwise
from math import log10
from random import Random

import numpy as np
import pytest

from overstrata.llm import exchange
from overstrata.llm.class_lm import fit_class_model, score_texts
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PARTS_OF_SPEECH = [
    ["the", "a", "some"],
    ["bank", "teller", "client", "vault", "loan", "coin"],
    ["pays", "holds", "opens", "returns", "counts"],
]


def random_sentences(seed, count):
    rng = Random(seed)
    return " ".join(
        rng.choice(pos_words) for _ in range(count) for pos_words in PARTS_OF_SPEECH
    )


TRAINING_TEXTS = [
    *(random_sentences(n, 20) for n in range(60)),
    *EDGE_CASE_TEXTS * 2,
    "b b b",
    "x" * 99,
]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, TRAINING_TEXTS).repartition(3)
    return fit_class_model(
        docs, n_classes=6, rounds=9, clustered_words=15, listed_words=17
    )


def test_exchange_clustering_recovers_parts_of_speech(model):
    classes = dict(zip(model.lexicon.words.to_pylist(), model.classes[1:]))
    classes_by_pos = [
        {classes[word.encode()] for word in pos_words if word != "a"}
        for pos_words in PARTS_OF_SPEECH
    ]
    assert (
        all(len(class_ids) == 1 for class_ids in classes_by_pos)
        and len(set.union(*classes_by_pos)) == 3
    )


def test_scores_match_reference_for_seen_unseen_edge_case_and_long_texts(spark, model):
    clustered_words = [word.decode() for word in model.lexicon.words.to_pylist()[:15]]

    def get_class(token):
        unit = (
            clustered_words.index(token)
            if token in clustered_words
            else 15 + zlib.crc32(token.encode()[-3:]) % 4096
        )
        return model.classes[1 + unit] if token else 0

    train_tokens = [
        token
        for text in TRAINING_TEXTS
        for token in [*brute_force.lower_words(text), ""]
    ]
    counts = Counter(train_tokens)
    class_counts = Counter(map(get_class, train_tokens))
    bigram_counts = Counter(pairwise(map(get_class, ["", *train_tokens])))
    class_sizes = Counter(map(get_class, counts))
    base_total = len(train_tokens) + len(counts) + 1

    def bigram_probability(prev_token, token):
        prev_class = get_class(prev_token)
        token_class = get_class(token)
        prior = (class_counts[token_class] + 1) / (len(train_tokens) + 6)
        transition = (bigram_counts[prev_class, token_class] + 6 * prior) / (
            class_counts[prev_class] + 6
        )
        emission = (counts[token] + 1) / (
            class_counts[token_class] + class_sizes[token_class] + 1
        )
        return transition * (emission if token else 1)

    texts = [
        *EDGE_CASE_TEXTS,
        *TRAINING_TEXTS[-2:] * 2,
        random_sentences(99, 20_000),
        random_text(1, 50),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "row", "word", "row_no"
    )
    rows = score_texts(docs, model).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        tokens = [*brute_force.lower_words(text), ""]
        base_score = sum(log10((counts[token] + 1) / base_total) for token in tokens)
        score = sum(
            log10(bigram_probability(*pair)) for pair in pairwise(["", *tokens])
        )
        assert (row.n_tokens, row.train_tokens, row.word) == (
            len(tokens),
            len(train_tokens),
            "mine",
        )
        assert row.n_known == sum(token in counts for token in tokens)
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-10
        )
        assert row.perplexity == pytest.approx(10 ** (-score / len(tokens)))


def test_word_order_affects_bigram_score_but_not_unigram_baseline(spark, model):
    text = random_sentences(100, 50)
    docs = documents(spark, [text, " ".join(reversed(text.split()))])
    original_row, reversed_row = score_texts(docs, model).orderBy("doc_id").collect()
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score


def test_assignment_gain_equals_change_in_log_likelihood():
    rng = np.random.default_rng(0)
    sequence = np.append(rng.integers(0, 12, 500), 0)
    classes = rng.integers(0, 4, 12)
    sequence[0] = 0
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (sequence[:-1], sequence[1:]), 1)

    def count_class_bigrams(unit_class):
        membership = np.eye(4)[np.where(np.arange(12) == 5, unit_class, classes)]
        return membership.T @ bigrams @ membership

    other_membership = np.eye(4)[classes] * (np.arange(12) != 5)[:, None]
    context = (
        bigrams[5] @ other_membership,
        bigrams[:, 5] @ other_membership,
        bigrams[5, 5],
    )
    gains = exchange.class_assignment_gains(
        count_class_bigrams(classes[5]), classes[5], *context
    )
    likelihoods = np.array(
        [exchange.log_likelihood(count_class_bigrams(target)) for target in range(4)]
    )
    assert gains - gains[0] == pytest.approx(likelihoods - likelihoods[0])


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    empty_model = fit_class_model(documents(spark, []), rounds=1)
    scored_df = score_texts(documents(spark, ["new words"]), empty_model)
    assert collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "train_tokens", "base_score"
    ) == [(3, 0, 0, 0.0)]
    assert score_texts(documents(spark, []), empty_model).collect() == []
