"""Pre-tokenization rules and initial symbols for each BPE variant."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from overstrata.llm import arrays, pieces


@dataclass(frozen=True)
class ByteAlphabet:
    """Byte-level BPE alphabet: every byte is a symbol, so decoding is lossless."""

    byte_ids: np.ndarray

    def split(self, texts: pa.Array, added_tokens: Iterable[str]) -> pieces.Pieces:
        """Pre-tokenize texts into pieces that merge independently, with per-text offsets."""
        return pieces.split(texts, added_tokens)

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the symbol starting at each byte of the pieces, or -1 if none does."""
        return self.byte_ids[data]

    def text(self, token_bytes: bytes) -> str:
        """Decode concatenated token bytes to text."""
        return token_bytes.decode(errors="replace")


@dataclass(frozen=True)
class EndOfWordAlphabet(ByteAlphabet):
    """Lowercase word alphabet: a word's last byte has a distinct id that decodes with a space."""

    closing_ids: np.ndarray

    def split(self, texts: pa.Array, added_tokens: Iterable[str]) -> pieces.Pieces:
        return pieces.split_normalized_words(texts, added_tokens)

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        symbol_ids = self.byte_ids[data]
        last_indices = offsets[1:] - 1
        symbol_ids[last_indices] = self.closing_ids[data[last_indices]]
        return symbol_ids

    def text(self, token_bytes: bytes) -> str:
        return token_bytes.removesuffix(b" ").decode(errors="replace")


@dataclass(frozen=True)
class CharacterAlphabet(ByteAlphabet):
    """SentencePiece alphabet: adds a prefix space and uses byte fallback for unknown characters."""

    characters: pa.Array
    character_ids: pa.Array

    def split(self, texts: pa.Array, added_tokens: Iterable[str]) -> pieces.Pieces:
        return pieces.split_before_spaces(texts)

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        char_offsets = pieces.character_offsets(data)
        char_indices = pc.index_in(
            arrays.to_binary_array(data, char_offsets), self.characters
        )
        ids = self.character_ids.take(char_indices).fill_null(-1).to_numpy()
        symbol_ids = np.where(
            np.repeat(ids >= 0, np.diff(char_offsets)), -1, self.byte_ids[data]
        )
        symbol_ids[char_offsets[:-1][ids >= 0]] = ids[ids >= 0]
        return symbol_ids

    def text(self, token_bytes: bytes) -> str:
        return token_bytes.removeprefix(b" ").decode(errors="replace")
