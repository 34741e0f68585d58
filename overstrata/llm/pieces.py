"""Vectorized pre-tokenization: split a batch of texts into the pieces that BPE merges within.

The split patterns are not run as regular expressions. Matches are derived from character classes.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from overstrata.llm import arrays

Pieces = tuple[pa.Array, np.ndarray]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def split(texts: pa.Array, added_tokens: Iterable[str] = ()) -> Pieces:
    r"""Split valid UTF-8 texts into byte-string pieces, returned with each text's offsets into them.

    Each added token is a single piece, and the text on either side is split independently by

        's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """
    data, text_offsets = arrays.flatten_bytes(texts)
    return _split_by_character_class(
        data,
        text_offsets,
        _find_added_token_spans(data, text_offsets, added_tokens),
        bare_words=False,
    )


def split_normalized_words(texts: pa.Array, added_tokens: Iterable[str] = ()) -> Pieces:
    """Like ``split``, but apply NFC normalization and lowercasing, then split by ``WORD_PATTERN``."""
    data, text_offsets = arrays.flatten_bytes(texts)
    spans = _find_added_token_spans(data, text_offsets, added_tokens)
    segment_offsets = np.union1d(text_offsets, spans)
    segments = arrays.to_string_array(arrays.to_binary_array(data, segment_offsets))
    # Lowercase each letter without context, so a word-final sigma does not take its final form.
    normalized = (unicodedata.normalize("NFC", text) for text in segments.to_pylist())
    lowercased = pa.array(
        [text.replace("Σ", "σ").lower() for text in normalized], pa.string()
    )
    data, new_offsets = arrays.flatten_bytes(
        pc.if_else(np.isin(segment_offsets[:-1], spans[0]), segments, lowercased)
    )
    text_offsets, spans = (
        new_offsets[np.searchsorted(segment_offsets, offsets)]
        for offsets in (text_offsets, spans)
    )
    return _split_by_character_class(data, text_offsets, spans, bare_words=True)


def split_before_spaces(texts: pa.Array) -> Pieces:
    """Prepend a space to each non-empty text, then split before every run of spaces."""
    data, text_offsets = arrays.flatten_bytes(
        pc.replace_substring(texts, SPACE_MARK, " ")
    )
    non_empty = np.diff(text_offsets) > 0
    data = np.insert(data, text_offsets[:-1][non_empty], ord(" "))
    text_offsets = text_offsets + arrays.lengths_to_offsets(non_empty)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_start[text_offsets] = True
    piece_offsets = np.flatnonzero(is_start)
    return arrays.to_binary_array(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the character boundaries in valid UTF-8."""
    return np.append(np.flatnonzero(data >> 6 != 0b10), len(data))


def _split_by_character_class(
    data: np.ndarray,
    text_offsets: np.ndarray,
    added_spans: np.ndarray,
    *,
    bare_words: bool,
) -> Pieces:
    """Split into runs of one character class.

    With ``bare_words``, each digit is its own piece and whitespace is dropped.
    """
    char_offsets = character_offsets(data)
    lead_bytes = data[char_offsets[:-1]]
    classes = _character_classes(data, char_offsets)
    token_starts, token_ends = np.searchsorted(char_offsets, added_spans)

    is_hard_boundary = np.zeros(len(char_offsets), bool)
    is_hard_boundary[
        np.concatenate(
            [np.searchsorted(char_offsets, text_offsets), token_starts, token_ends]
        )
    ] = True
    is_start = is_hard_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    is_whitespace = classes == _WHITE
    if bare_words:
        is_start[:-1] |= classes == _NUMBER
    else:
        # Split off the last whitespace character before other text. If it is a plain space, it
        # becomes the prefix of the next piece.
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_start[:-2] |= is_last_whitespace
        is_start[1:-1] &= ~(is_last_whitespace & (lead_bytes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((lead_bytes == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + distance]]
            matches = matches[lead_bytes[matches + distance] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    is_start[arrays.concat_ranges(token_starts + 1, token_ends - token_starts - 1)] = (
        False
    )
    piece_offsets = char_offsets[is_start]
    pieces = arrays.to_binary_array(data, piece_offsets)
    list_offsets = np.searchsorted(piece_offsets, text_offsets)
    if bare_words:
        non_whitespace = ~is_whitespace[is_start[:-1]]
        return (
            pieces.filter(non_whitespace),
            arrays.lengths_to_offsets(non_whitespace)[list_offsets],
        )
    return pieces, list_offsets


def _character_classes(data: np.ndarray, char_offsets: np.ndarray) -> np.ndarray:
    lead_bytes = data[char_offsets[:-1]]
    classes = _classify_characters(pa.array(map(chr, range(0x100)), pa.string()))[
        lead_bytes
    ]
    multibyte = np.flatnonzero(lead_bytes >= 0x80)
    classes[multibyte] = _classify_characters(
        arrays.to_string_array(
            arrays.to_binary_array(data, char_offsets).take(multibyte)
        )
    )
    return classes


def _classify_characters(characters: pa.Array) -> np.ndarray:
    class_masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _WHITE: pc.match_substring_regex(characters, r"[\t-\r\x{85}\p{Z}]"),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in class_masks.values()]
    return np.select(conditions, list(class_masks), _OTHER).astype(np.uint8)


def _find_added_token_spans(
    data: np.ndarray, text_offsets: np.ndarray, added_tokens: Iterable[str]
) -> np.ndarray:
    """Return the start and end byte offsets of added tokens as two rows. The longest match wins."""
    encoded_tokens = sorted(
        (token.encode() for token in added_tokens), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, encoded_tokens)))
    text_ranges = pairwise(text_offsets.tolist()) if encoded_tokens else ()
    spans = [
        match.span()
        for text_range in text_ranges
        for match in pattern.finditer(data.data, *text_range)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T
