"""Vectorized BPE merging over a batch of pieces.

The pieces are concatenated into one array of symbols, and each round merges the lowest-ranked pair
in every piece. Ranks are looked up by binary search in the sorted pair keys, and are recomputed
only for pairs that include a changed symbol.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from overstrata.llm import arrays

_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """Maps token pairs to their merged token and rank. On equal ranks, the leftmost merges first."""

    keys: np.ndarray  # left id << 32 | right id of every merge, ascending
    ranks: np.ndarray
    merged_ids: np.ndarray
    joinable: (
        np.ndarray
    )  # per byte pair, whether any merge joins two tokens at that boundary
    in_order: bool  # whether every merge creates only pairs of a higher rank

    @classmethod
    def listed(
        cls, vocab: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes, int]]
    ) -> MergeTable:
        """Build a table from a vocabulary and an explicit list of ``(left, right, rank)`` merges."""
        rows = [
            (vocab[a], vocab[b], vocab[a + b], rank, a[-1], b[0])
            for a, b, rank in merges
        ]
        left_ids, right_ids, merged_ids, ranks, *boundary_bytes = (
            np.array(rows, np.int64).reshape(-1, 6).T
        )
        joinable = np.zeros((256, 256), bool)
        joinable[*boundary_bytes] = True
        creation_rank = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(creation_rank, merged_ids, ranks)

        keys = left_ids << 32 | right_ids
        order = np.argsort(keys)
        return cls(
            # A sentinel key larger than all others keeps every search result in bounds.
            keys=np.append(keys[order], np.iinfo(np.int64).max),
            ranks=np.append(ranks[order], _NO_MERGE_RANK).astype(np.int32),
            merged_ids=merged_ids[order].astype(np.int32),
            joinable=joinable,
            in_order=bool(
                (
                    np.maximum(creation_rank[left_ids], creation_rank[right_ids])
                    < ranks
                ).all()
            ),
        )

    @classmethod
    def implied(
        cls, vocab: Mapping[bytes, int], ranks: Mapping[bytes, int]
    ) -> MergeTable:
        """Infer the merges: any two tokens that concatenate to a third merge at that token's rank."""
        merges = [
            (token[:split_at], token[split_at:], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in vocab and token[split_at:] in vocab
        ]
        return cls.listed(vocab, merges)

    def apply(
        self, data: np.ndarray, offsets: np.ndarray, initial_ids: np.ndarray
    ) -> np.ndarray:
        """Merge the pieces and return, for each byte, the id of the token starting there, or -1.

        ``initial_ids`` holds the symbols before merging, in the same format.
        """
        tokens = np.full(len(data), -1, np.int32)
        positions = np.flatnonzero(initial_ids >= 0).astype(np.int32)
        symbols = initial_ids[positions]
        # Also split at boundaries that no token can span, which saves most rounds on long pieces.
        is_start = np.ones(len(data), bool)
        is_start[1:] = ~self.joinable[data[:-1], data[1:]]
        is_start[offsets[:-1]] = True
        is_end = np.roll(is_start[positions], -1)
        ranks, changed = np.empty(len(positions), np.int32), np.ones(
            len(positions), bool
        )

        while len(symbols):
            changed[:-1] |= changed[1:]
            ranks[changed] = _NO_MERGE_RANK
            pairs = np.flatnonzero(changed & ~is_end)
            ranks[pairs] = self._rank_of(symbols[pairs], symbols[pairs + 1])

            piece_offsets = np.append(0, np.flatnonzero(is_end) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, piece_offsets[:-1]), np.diff(piece_offsets)
            )
            active = min_ranks != _NO_MERGE_RANK
            tokens[positions[~active]] = symbols[~active]

            to_merge = _drop_overlapping_pairs(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            key_indices = np.searchsorted(
                self.keys, _pack_pair_keys(symbols[to_merge], symbols[to_merge + 1])
            )
            merged_ids = self.merged_ids[key_indices]
            if not self.in_order:
                # If a merge creates a pair of equal or lower rank, defer the merges to its right.
                preempts = (
                    self._opened_ranks(symbols, to_merge, merged_ids) <= ranks[to_merge]
                )
                ready = _mask_through_first_flag(
                    preempts, np.searchsorted(piece_offsets, to_merge, "right")
                )
                to_merge = to_merge[ready]
                merged_ids = merged_ids[ready]
            symbols[to_merge] = merged_ids
            is_end[to_merge] = is_end[to_merge + 1]
            active[to_merge + 1] = False
            changed[:] = False
            changed[to_merge] = True
            remaining = np.flatnonzero(active)
            symbols, positions, is_end, ranks, changed = (
                values[remaining]
                for values in (symbols, positions, is_end, ranks, changed)
            )
        return tokens

    def _rank_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left_ids, right_ids)
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], _NO_MERGE_RANK)

    def _opened_ranks(
        self, symbols: np.ndarray, indices: np.ndarray, merged_ids: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the ranks of the pairs each merge creates, merging left to right."""
        prev_ids = np.where(
            indices - np.roll(indices, 1) == 2,
            np.roll(merged_ids, 1),
            symbols[indices - 1],
        )
        next_ids = symbols.take(indices + 2, mode="clip")
        return np.minimum(
            self._rank_of(prev_ids, merged_ids), self._rank_of(merged_ids, next_ids)
        )


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    runs = arrays.run_offsets(pairs - np.arange(len(pairs)))
    return pairs[(pairs - np.repeat(pairs[runs[:-1]], np.diff(runs))) % 2 == 0]


def _mask_through_first_flag(flags: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the items up to and including the first flagged item in each piece."""
    runs = arrays.run_offsets(piece_ids)
    flags_before = np.cumsum(flags) - flags
    return flags_before == np.repeat(flags_before[runs[:-1]], np.diff(runs))
