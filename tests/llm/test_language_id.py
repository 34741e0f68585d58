"""Tests for language identification, using synthetic languages with different alphabets."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest

from overstrata.llm.language_id import (
    codewords,
    fit_language_identifier,
    predict_language,
)
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows

LETTERS = "abcdefghijklmnopqrstuvwxyzéñß"
ALPHABETS = {f"l{n}": "".join(Random(n).sample(LETTERS, 9)) for n in range(10)}
ALPHABETS |= {"han": "中文字山水火木金土", "cyrillic": "абвгдежзи"}


@pytest.fixture(scope="module")
def identifier(spark):
    labels = [*ALPHABETS] * 8 + ["l0"] * 60
    texts = [
        random_text(seed, 150, ALPHABETS[lang]) for seed, lang in enumerate(labels)
    ]
    texts, labels = [*texts, None, "123", "unlabelled"], [*labels, "l1", "digits", None]
    return fit_language_identifier(documents(spark, texts, lang=labels).repartition(3))


def test_predicts_language_of_unseen_texts(spark, identifier):
    assert identifier.languages == tuple(sorted(ALPHABETS))
    labels = [*ALPHABETS] * 10
    texts = [
        random_text(1000 + n, 12, ALPHABETS[lang]).title()
        for n, lang in enumerate(labels)
    ]
    predictions_df = predict_language(documents(spark, texts), identifier)
    assert collect_sorted_rows(
        predictions_df, "lang_pred", "ambiguous", order="doc_id"
    ) == [(lang, False) for lang in labels]


def test_handles_edge_case_and_mixed_language_texts(spark, identifier):
    cyrillic_text, han_text = (
        random_text(1, 500, ALPHABETS[lang]) for lang in ("cyrillic", "han")
    )
    long_text = f"{han_text} {random_text(2, 100_000, ALPHABETS['cyrillic'])}"
    texts = [
        None,
        "",
        " 12 ½ 😀 \u0301",
        "ελληνικά",
        f"{cyrillic_text} {han_text}",
        long_text,
        cyrillic_text,
        cyrillic_text,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "score", "lang_pred")
    rows = collect_sorted_rows(
        predict_language(docs, identifier),
        "lang_pred",
        "score",
        "ambiguous",
        order="doc_id",
    )
    assert rows[:3] == [("und", 0.0, True)] * 3
    assert all(lang in ALPHABETS and 0 < score <= 1 for lang, score, _ in rows[3:])
    assert [ambiguous for _, _, ambiguous in rows[3:]] == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert rows[5][0] == rows[6][0] == "cyrillic" and rows[6] == rows[7]
    assert predict_language(docs.limit(0), identifier).collect() == []


def test_decode_corrects_bit_errors_and_ignores_unreliable_bits(identifier):
    margins = 3.0 * identifier.codewords
    margins[:, :6] *= -1
    assert identifier.decode(margins)[0].tolist() == list(range(len(ALPHABETS)))
    margins[:, 6:20] *= -1
    reliability = identifier.reliability * (np.arange(margins.shape[1]) >= 20)
    reweighted_identifier = replace(identifier, reliability=reliability)
    assert reweighted_identifier.decode(margins)[0].tolist() == list(
        range(len(ALPHABETS))
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 7, 100])
def test_codewords_meet_minimum_hamming_distance(n_languages):
    codebook = codewords(n_languages)
    distances = (codebook[:, None] != codebook).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ]
    assert (
        distances.min() >= 0.3 * codebook.shape[1]
        and (np.ptp(codebook, axis=0) == 2).all()
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("only", ("only", 1.0))]
)
def test_fit_handles_zero_or_one_language(spark, lang, expected):
    docs = documents(spark, ["some words"], lang=[lang])
    assert collect_sorted_rows(
        predict_language(docs, fit_language_identifier(docs)), "lang_pred", "score"
    ) == [expected]
