"""Tests for the block-wise separator scan against a sequential scan of each file."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from overstrata.llm.token_counts import TokenFormat, count_tokens, write_token_files
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows

SEPARATOR_TOKEN_ID = 0xC450


def get_document_spans(tokens):
    spans, start = [], 0
    for position, token in enumerate(tokens):
        if token == SEPARATOR_TOKEN_ID:
            spans.append((len(spans), start, position - start, True))
            start = position + 1
    return spans + [(len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 7), ("<u4", 1000)])
def test_counts_documents_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    # A misaligned read of the first two token IDs would decode as the separator.
    random_tokens = np.random.default_rng(1).choice(
        [0x5000, 0xC4, SEPARATOR_TOKEN_ID], 300, p=[0.45, 0.45, 0.1]
    )
    files = {
        "random 50%+.bin": random_tokens.tolist(),
        "one_long_document.bin": [1] * 200 + [SEPARATOR_TOKEN_ID],
        "only_separators.bin": [SEPARATOR_TOKEN_ID] * 14,
        "no_separator.bin": [1] * 21,
        "on_block_edges.bin": ([1] * 6 + [SEPARATOR_TOKEN_ID]) * 2
        + [SEPARATOR_TOKEN_ID, 1],
        "empty.bin": [],
    }
    for name, tokens in files.items():
        trailing_byte = b"\x50" * (len(tokens) % 2)
        (tmp_path / name).write_bytes(np.array(tokens, dtype).tobytes() + trailing_byte)
    token_format = TokenFormat(SEPARATOR_TOKEN_ID, dtype)
    counts_df = count_tokens(
        spark, str(tmp_path), token_format, block_tokens=block_tokens, stretch=4
    )
    assert sorted(
        (file.rpartition("/")[2], *rest) for file, *rest in counts_df.collect()
    ) == sorted(
        (name, *span)
        for name, tokens in files.items()
        for span in get_document_spans(tokens)
    )


def test_token_files_contain_raw_ids_and_round_trip(spark, tmp_path):
    token_lists = [
        [10, 13, 0xFFFF, 0],
        None,
        [],
        [5, None],
        [5, None],
        list(range(40_000)),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, [(ids,) for ids in token_lists], "token_ids array<int>"),
        "value",
    )
    output_dir = tmp_path / "tokens"
    token_format = TokenFormat(SEPARATOR_TOKEN_ID)
    write_token_files(docs.coalesce(1), str(output_dir), token_format)
    (file,) = output_dir.glob("part-*")
    expected = [
        token
        for ids in token_lists
        for token in [*(ids or []), SEPARATOR_TOKEN_ID]
        if token is not None
    ]
    assert np.fromfile(file, "<u2").tolist() == expected
    counts_df = count_tokens(spark, str(output_dir), token_format)
    assert collect_sorted_rows(counts_df, "n_tokens", order="doc_no") == [
        (n,) for n in (4, 0, 0, 1, 1, 40_000)
    ]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert (
        count_tokens(spark, str(tmp_path), TokenFormat(SEPARATOR_TOKEN_ID)).collect()
        == []
    )


@pytest.mark.parametrize("token", [SEPARATOR_TOKEN_ID, 1 << 16])
def test_rejects_separator_and_out_of_range_token_ids(spark, tmp_path, token):
    docs = make_dataframe(spark, [([token],)], "token_ids array<int>")
    with pytest.raises(PySparkException, match="cannot be stored"):
        write_token_files(
            docs, str(tmp_path / "tokens"), TokenFormat(SEPARATOR_TOKEN_ID)
        )
