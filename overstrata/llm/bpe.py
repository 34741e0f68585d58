"""BPE encoding and decoding for byte-level, end-of-word and SentencePiece vocabularies.

Each task pre-tokenizes its texts into pieces (``alphabets``), applies merges to the distinct pieces
of a chunk in one batch (``merges``), and maps the ids back to the texts. No shuffle is required.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from overstrata.functions.sql import quoted
from overstrata.llm import alphabets, arrays
from overstrata.llm.columns import column, add_computed_columns
from overstrata.llm.merges import MergeTable
from overstrata.llm.pieces import SPACE_MARK, WORD_PATTERN

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_ENCODE_CHUNK_BYTES = 2 << 20

# Tokenizer JSON settings equivalent to the preprocessing in ``alphabets.EndOfWordAlphabet``.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDS = dict(
    type="Split", pattern={"Regex": WORD_PATTERN}, behavior="Removed", invert=True
)


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    ids_col: str = "token_ids",
    match_added: bool = True,
) -> DataFrame:
    """Tokenize each text, without truncation, into ``ids_col``, replacing any existing column.

    Null and empty texts produce no ids. Rows are encoded independently, including duplicates, and
    other columns pass through. If ``match_added`` is false, added tokens such as ``<|endoftext|>``
    are treated as ordinary text, so their ids never appear inside a document.
    """
    return add_computed_columns(
        docs_df,
        make_valid_utf8(column(text_col).cast("string")),
        lambda texts: {ids_col: vocabulary.encode(texts, match_added)},
        f"{quoted(ids_col)} array<int>",
        _ENCODE_CHUNK_BYTES,
    )


def decode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode each list of token ids into ``text_col``, replacing any existing column.

    Null and empty lists decode to an empty string. Null and unknown ids are skipped, added tokens
    decode to their literal text, and invalid UTF-8 bytes become U+FFFD. End-of-word vocabularies
    produce lowercase words separated by single spaces. SentencePiece control ids produce no text.
    """
    return add_computed_columns(
        docs_df,
        column(ids_col),
        lambda ids: {text_col: vocabulary.decode(ids)},
        f"{quoted(text_col)} string",
    )


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a BPE tokenizer, serialized with each task (about 2 MB)."""

    spellings: pa.Array  # token bytes, indexed by id
    alphabet: alphabets.ByteAlphabet
    merges: MergeTable
    added: dict[str, int]  # added tokens, matched verbatim before pre-tokenization
    whole_first: bool = (
        False  # whether to skip merges for pieces already in the vocabulary
    )

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, ``.tiktoken`` ranks or a SentencePiece ``.model``.

        Defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``. Rank files do not store a pre-tokenization
        pattern, so they must have been trained with the one ``pieces.split`` uses. Other formats
        are rejected if they require unsupported processing steps.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
        readers = {".tiktoken": _from_ranks, ".model": _from_sentencepiece}
        return readers.get(path.suffix, _from_json)(path.read_bytes())

    def encode(self, texts: pa.Array, match_added: bool = True) -> pa.Array:
        """Encode each text as a list of token ids. Texts must be valid UTF-8."""
        added_tokens = self.added if match_added else {}
        pieces, piece_offsets = self.alphabet.split(texts, added_tokens)
        pieces = pieces.dictionary_encode()
        data, offsets = arrays.flatten_bytes(pieces.dictionary)
        tokens = self.merges.apply(data, offsets, self.alphabet.symbols(data, offsets))

        vocab_ids = (
            pc.index_in(pieces.dictionary, self.spellings).fill_null(-1).to_numpy()
        )
        is_whole_token = (
            vocab_ids >= 0
            if self.whole_first
            else np.isin(vocab_ids, list(added_tokens.values()))
        )
        tokens[np.repeat(is_whole_token, np.diff(offsets))] = -1
        tokens[offsets[:-1][is_whole_token]] = vocab_ids[is_whole_token]

        token_starts = np.flatnonzero(tokens >= 0)
        ids_per_piece = arrays.to_list_array(
            tokens[token_starts], np.searchsorted(token_starts, offsets)
        )
        ids, id_offsets = arrays.flatten_lists(ids_per_piece.take(pieces.indices))
        return arrays.to_list_array(ids, id_offsets[piece_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, id_offsets = arrays.flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        data, offsets = arrays.flatten_bytes(self.spellings.take(valid_ids))
        byte_strings = arrays.to_binary_array(data, offsets[id_offsets]).to_pylist()
        return pa.array(
            [self.alphabet.text(token_bytes) for token_bytes in byte_strings],
            pa.string(),
        )


def _from_json(content: bytes) -> Vocabulary:
    config = json.loads(content)
    char_to_byte = _unicode_to_byte_map()
    _validate_tokenizer_config(config)
    model = config["model"]
    word_suffix = model.get("end_of_word_suffix") or ""

    def token_to_bytes(token: str) -> bytes:
        stem = token.removesuffix(word_suffix)
        return bytes(map(char_to_byte.get, stem)) + (b"" if stem == token else b" ")

    bytes_by_token = {
        token: token_to_bytes(token)
        for token in model["vocab"]
        if char_to_byte.keys() >= set(token)
    }
    ids = {
        token_bytes: model["vocab"][token]
        for token, token_bytes in bytes_by_token.items()
    }
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (bytes_by_token[left], bytes_by_token[right], rank)
        for rank, (left, right) in enumerate(pairs)
    ]
    if word_suffix:
        alphabet = alphabets.EndOfWordAlphabet(
            _byte_token_ids(ids), closing_ids=_byte_token_ids(ids, b" ")
        )
    else:
        alphabet = alphabets.ByteAlphabet(_byte_token_ids(ids))
    id_to_token = _build_id_to_token(
        ids, {token.encode(): token_id for token, token_id in added_tokens.items()}
    )
    ignore_merges = bool(model.get("ignore_merges"))
    return Vocabulary(
        id_to_token,
        alphabet,
        MergeTable.listed(ids, merges),
        added_tokens,
        ignore_merges,
    )


def _from_ranks(content: bytes) -> Vocabulary:
    """Parse a ``.tiktoken`` file, where each token's id is also its merge rank."""
    lines = map(bytes.split, content.splitlines())
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    alphabet = alphabets.ByteAlphabet(_byte_token_ids(ids))
    merges = MergeTable.implied(ids, ranks=ids)
    return Vocabulary(
        _build_id_to_token(ids), alphabet, merges, added={}, whole_first=True
    )


def _from_sentencepiece(content: bytes) -> Vocabulary:
    """Parse a SentencePiece model, where higher-scoring pieces merge first.

    The ``sentencepiece`` package is only needed to load the model.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    special_checks = (model.is_byte, model.is_control, model.is_unknown)
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    texts = [piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(piece_ids)]
    ids = dict(zip(map(str.encode, texts), piece_ids))
    _, ranks = np.unique(
        [-model.get_score(piece_id) for piece_id in piece_ids], return_inverse=True
    )
    fallback_ids = {
        bytes([byte]): model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
    }
    characters = [text.encode() for text in texts if len(text) == 1]
    alphabet = alphabets.CharacterAlphabet(
        _byte_token_ids(fallback_ids),
        pa.array(characters, pa.large_binary()),
        pa.array([ids[character] for character in characters], pa.int32()),
    )
    merges = MergeTable.implied(ids, dict(zip(ids, ranks)))
    vocabulary = Vocabulary(
        _build_id_to_token(ids, fallback_ids), alphabet, merges, added={}
    )

    # The processor does not expose the model type or normalizer, so compare sample encodings.
    sample_texts = [
        *map("".join, pairwise(texts)),
        "  A  \N{LATIN SMALL LIGATURE FI}\t\U0010ffff ",
    ]
    if vocabulary.encode(pa.array(sample_texts)).to_pylist() != model.encode(
        sample_texts
    ):
        raise ValueError("the model is not BPE with byte fallback over unchanged text")
    return vocabulary


def _byte_token_ids(ids: Mapping[bytes, int], suffix: bytes = b"") -> np.ndarray:
    return np.array([ids[bytes([byte]) + suffix] for byte in range(256)], np.int32)


def _build_id_to_token(*id_maps: Mapping[bytes, int]) -> pa.Array:
    tokens = {token_id: token for ids in id_maps for token, token_id in ids.items()}
    return pa.array(
        [tokens.get(token_id) for token_id in range(max(tokens) + 1)], pa.large_binary()
    )


def _unicode_to_byte_map() -> dict[str, int]:
    """Map the characters used in a tokenizer file to the bytes they represent.

    Printable non-space bytes keep their code point, and the rest are assigned from U+0100 upward.
    """
    placeholders = map(chr, range(0x100, 0x200))
    return {
        (
            chr(byte)
            if chr(byte).isprintable() and byte != 0x20
            else next(placeholders)
        ): byte
        for byte in range(0x100)
    }


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    *split_steps, byte_level = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if model.get("type") != "BPE" or byte_level.get("type") != "ByteLevel":
        raise ValueError("the file does not hold a byte-level BPE tokenizer")
    has_word_suffix = bool(model.get("end_of_word_suffix"))
    expected_normalizer = (
        {"type": "Sequence", "normalizers": _LOWERCASE_NORMALIZERS}
        if has_word_suffix
        else None
    )
    unsupported = {
        "normalizer": config.get("normalizer") != expected_normalizer,
        "pre_tokenizer": split_steps != ([_WORDS] if has_word_suffix else []),
        "use_regex": byte_level.get("use_regex", True) == has_word_suffix,
        "add_prefix_space": byte_level.get("add_prefix_space"),
        "dropout": model.get("dropout"),
        "continuing_subword_prefix": model.get("continuing_subword_prefix"),
        "ignore_merges": has_word_suffix and model.get("ignore_merges"),
    }
    for option in (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if has_word_suffix else []),
    ):
        unsupported[option] = any(token.get(option) for token in config["added_tokens"])
    if names := [name for name, is_set in unsupported.items() if is_set]:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(names)}")
