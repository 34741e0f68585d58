"""Tests for BPE encoding and decoding against the reference library for each tokenizer format."""

import base64
import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from overstrata.llm import arrays, bpe
from overstrata.llm.merges import MergeTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, get_physical_plan, collect_sorted_rows

END = "<|endoftext|>"
FRAGMENTS = [
    *"' s t re ve m ll d S a aa 1 ½ Ⅷ ! é 中 😀 <| |>".split(),
    *" \t\n\xa0\x85\x1c",
    END,
]
MIXED_TEXTS = [
    *EDGE_CASE_TEXTS[1:],
    random_text(3, 3000),
    random_text(4, 3000, "aeé.0 ").replace(" ", ""),
    "привет",
]
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
EDGE_CASE_FRAGMENT_STRATEGY = st.sampled_from(
    [*FRAGMENTS, "Σ", "İ", "e\u0301", "▁", "<s>", "the", END.upper()]
)
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.lists(EDGE_CASE_FRAGMENT_STRATEGY, max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return bpe.Vocabulary.load(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def word_ends(path):
    tokenizer_path = path.with_name("word_bpe_49k.json")
    return bpe.Vocabulary.load(tokenizer_path), Tokenizer.from_file(str(tokenizer_path))


@pytest.fixture(scope="module")
def sentence_pieces(path):
    model_path = path.with_name("piece_bpe_32k.model")
    return bpe.Vocabulary.load(model_path), SentencePieceProcessor(
        model_file=str(model_path)
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_batch_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference_token_ids(library, text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_bmp_character_classes_match_reference(vocabulary, library):
    text = "".join(
        f"a{chr(code_point)}'s1{chr(code_point)}!" for code_point in range(0xD800)
    )
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        reference_token_ids(library, text)
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(
    vocabulary, library, ids
):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_edge_case_long_and_duplicate_texts_round_trip(spark, vocabulary, library):
    long_word = random_text(2, 10_000).replace(" ", "").replace("\n", "")
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 100_000),
        "a" * 100_001,
        long_word,
        f"x {END}{END} y",
        "one",
    ]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert result.columns == docs.columns and "Exchange" not in get_physical_plan(
        result
    )
    assert collect_sorted_rows(
        result, "token_ids", "decoded", "`odd.name`", order="doc_id"
    ) == [(reference_token_ids(library, text), text or "", "mine") for text in texts]
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary), vocabulary).collect() == []


def test_null_ids_are_skipped_and_invalid_bytes_replaced(spark, vocabulary):
    token_ids_df = make_dataframe(
        spark, [(None,), ([None, 64, -1, 1 << 40],)], "token_ids array<long>"
    )
    assert collect_sorted_rows(bpe.decode(token_ids_df, vocabulary), "decoded") == [
        ("",),
        ("a",),
    ]
    invalid_utf8_df = bpe.encode(
        spark.sql("SELECT CAST(X'61FF62' AS string) AS text"), vocabulary
    )
    assert (
        bpe.decode(invalid_utf8_df, vocabulary).first().decoded
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_added_tokens_can_be_encoded_as_plain_text(vocabulary):
    encoded = vocabulary.encode(pa.array([f"a{END}b"]), match_added=False)
    assert vocabulary.added[END] not in encoded[0].as_py()
    assert vocabulary.decode(encoded).to_pylist() == [f"a{END}b"]


def test_reversed_merge_order_matches_reference(path, tmp_path):
    config = json.loads(path.read_text(encoding="utf-8"))
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    reference = Tokenizer.from_file(str(tmp_path / "reversed.json"))
    encoded = bpe.Vocabulary.load(tmp_path / "reversed.json").encode(
        pa.array(MIXED_TEXTS)
    )
    assert encoded.to_pylist() == [
        reference_token_ids(reference, text) for text in MIXED_TEXTS
    ]


def test_ranks_file_encoding_matches_tiktoken(path):
    ranks_file = path.with_name("byte_bpe_multi_50k.tiktoken")
    lines = map(bytes.split, ranks_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    vocabulary = bpe.Vocabulary.load(ranks_file)
    encoded = vocabulary.encode(pa.array(MIXED_TEXTS))
    assert encoded.to_pylist() == [
        reference.encode_ordinary(text) for text in MIXED_TEXTS
    ]
    assert vocabulary.decode(encoded).to_pylist() == MIXED_TEXTS


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=4).map(str.encode), st.integers(0, 4)
    ),
    st.lists(st.text("ab", min_size=1, max_size=40)),
)
def test_batched_merges_match_sequential_merges_for_any_ranks_and_ties(ranks, words):
    ids = {token: token_id for token_id, token in enumerate([b"a", b"b", *ranks])}
    expected = []
    for word in words:
        tokens = [char.encode() for char in word]
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(tokens))
            if a + b in ranks
        ]:
            _, i = min(pairs)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        expected += map(ids.get, tokens)
    data, offsets = arrays.flatten_bytes(pa.array(words, pa.string()))
    merged = MergeTable.implied(ids, ranks).apply(
        data, offsets, data.astype(np.int32) - ord("a")
    )
    assert merged[merged >= 0].tolist() == expected


@settings(max_examples=200, deadline=None, database=None)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_end_of_word_bpe_encoding_matches_reference(word_ends, texts):
    vocabulary, reference = word_ends
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        reference_token_ids(reference, text) for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(EDGE_CASE_TEXTS_STRATEGY | st.lists(st.text()))
def test_sentencepiece_encoding_and_decoding_match_reference(sentence_pieces, texts):
    vocabulary, reference = sentence_pieces
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text) for text in texts]
    assert encoded.to_pylist() == expected
    assert vocabulary.decode(encoded).to_pylist() == [
        reference.decode(ids) for ids in expected
    ]


def test_end_of_word_bpe_and_sentencepiece_handle_edge_case_and_long_texts(
    spark, word_ends, sentence_pieces
):
    texts = ["It's  12\nO'CLOCK!", None, *MIXED_TEXTS, "a" * 100_001, " " * 500]
    docs = documents(spark, texts)

    def round_trip(vocabulary):
        result = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
        return collect_sorted_rows(result, "token_ids", "decoded", order="doc_id")

    vocabulary, reference = sentence_pieces
    assert round_trip(vocabulary) == [
        (reference.encode(text or ""), text or "") for text in texts
    ]
    vocabulary, reference = word_ends
    ids, decoded = zip(*round_trip(vocabulary))
    assert list(ids) == [reference_token_ids(reference, text) for text in texts]
    assert decoded[:2] == ("it 's 1 2 o ' clock !", "")


@pytest.mark.parametrize(
    ("change", "reason"),
    [
        ({"pre_tokenizer": {"type": "Whitespace"}}, "byte-level"),
        ({"normalizer": {"type": "NFKC"}}, "normalizer"),
    ],
)
@pytest.mark.parametrize("name", [bpe.DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_rejects_unsupported_tokenizer_config(path, tmp_path, name, change, reason):
    (tmp_path / name).write_text(
        json.dumps(json.loads(path.with_name(name).read_bytes()) | change)
    )
    with pytest.raises(ValueError, match=reason):
        bpe.Vocabulary.load(tmp_path / name)
