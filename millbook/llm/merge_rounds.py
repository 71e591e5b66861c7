"""Vectorized byte-pair encoding (BPE) merges over many words stored in one flat array of symbols."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

from millbook.llm.arrays import lengths_to_offsets

# Each merge takes one round and each round scans the whole word, so time is quadratic in the word length.
MAX_LENGTH_FOR_ROUNDS = 1024
_NO_MERGE = -1


class MergeTable:
    """Maps pairs of adjacent pieces to their merged piece and its rank. Symbols without a merge are left unchanged."""

    def __init__(self, merges: dict[tuple[int, int], int], ranks: np.ndarray) -> None:
        self._merges = merges
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        # A failed pair lookup returns index -1, which selects the sentinels appended here.
        self._results = np.array([*merges.values(), _NO_MERGE])
        self._ranks = np.append(ranks, len(ranks)).astype(np.int64)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._results[self._pairs.get_indexer(left << 32 | right)]

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the non-empty words concatenated in `symbols`. Return their pieces and the word offsets."""
        offsets = lengths_to_offsets(lengths)
        # Each final piece is stored at the position of its first symbol.
        pieces = np.full(len(symbols), _NO_MERGE, np.int64)
        is_short = lengths <= MAX_LENGTH_FOR_ROUNDS
        positions = np.flatnonzero(np.repeat(is_short, lengths))
        self._merge_in_rounds(
            symbols[positions].astype(np.int64), lengths[is_short], positions, pieces
        )
        for word_index in np.flatnonzero(~is_short):
            word_slice = slice(offsets[word_index], offsets[word_index + 1])
            pieces[word_slice] = self._merge_by_queue(symbols[word_slice].tolist())
        piece_positions = np.flatnonzero(pieces != _NO_MERGE)
        return pieces[piece_positions], np.searchsorted(piece_positions, offsets)

    def _merge_in_rounds(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        positions: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Merge each word's leftmost lowest-ranked pair per round. Words with no merges left are moved to `out`."""
        # candidates[i] is the piece formed by merging symbol i with the next symbol in its word.
        candidates = self._merged(symbols, np.roll(symbols, -1))
        candidates[np.cumsum(lengths) - 1] = _NO_MERGE
        while len(symbols):
            best = np.minimum.reduceat(
                self._ranks[candidates] << 32 | np.arange(len(candidates)),
                lengths_to_offsets(lengths)[:-1],
            )
            best &= 0xFFFFFFFF
            has_merge = candidates[best] != _NO_MERGE
            best = best[has_merge]
            symbols[best] = candidates[best]

            active = np.repeat(has_merge, lengths)
            finished = np.flatnonzero(~active)
            out[positions[finished]] = symbols[finished]
            active[best + 1] = False
            index_in_word = best - lengths_to_offsets(lengths)[:-1][has_merge]
            active = np.flatnonzero(active)
            symbols = symbols[active]
            candidates = candidates[active]
            positions = positions[active]
            lengths = lengths[has_merge] - 1

            # Only the pairs on either side of a merged piece have changed.
            merged_indices = lengths_to_offsets(lengths)[:-1] + index_in_word
            candidates[merged_indices] = _NO_MERGE
            changed = np.concatenate(
                (
                    merged_indices[index_in_word > 0] - 1,
                    merged_indices[index_in_word < lengths - 1],
                )
            )
            candidates[changed] = self._merged(symbols[changed], symbols[changed + 1])

    def _merge_by_queue(self, symbols: list[int]) -> list[int]:
        """Merge one very long word using a min-heap, with the same merges and order as `_merge_in_rounds`."""
        end = len(symbols)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap: list[tuple[int, int, int]] = []

        def get_candidate(left: int) -> int | None:
            return (
                self._merges.get((symbols[left], symbols[next_index[left]]))
                if left >= 0 and next_index[left] < end
                else None
            )

        def push_candidate(left: int) -> None:
            if (piece := get_candidate(left)) is not None:
                heapq.heappush(heap, (int(self._ranks[piece]), left, piece))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if get_candidate(left) == piece:
                symbols[left], symbols[next_index[left]] = piece, _NO_MERGE
                next_index[left] = next_index[next_index[left]]
                prev_index[next_index[left]] = left
                push_candidate(prev_index[left])
                push_candidate(left)
        return symbols
