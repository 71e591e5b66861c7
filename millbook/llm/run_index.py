"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics.

Implements the r-index of Gagie, Navarro and Prezza (2018) with the thresholds of Bannai, Gagie and I (2020).
It stores one entry per BWT run and samples the suffix array only at run boundaries. One set of arrays holds
many independent collections of texts, and all patterns are processed in lockstep to amortize the overhead
of each numpy call.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from millbook.llm.arrays import (
    changes,
    sliding_uint64_words,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    segment_ids,
)

# A symbol is a byte value plus 1, or 0 for the end-of-text terminator.
_SYMBOL_BITS = 9
# Patterns are processed in chunks of this many bytes, which bounds the number of steps.
_STRIP_BYTES = 256


class RunLengthIndex:
    """An index over the texts concatenated in `data`. `collections` holds their collection ids in ascending order.

    Matches never cross a text or collection boundary, and their lengths are capped at `depth` bytes.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, collections: np.ndarray, depth: int
    ) -> None:
        self.depth = depth
        lengths = np.diff(offsets) + 1
        self._text = _TextBuffer(
            np.insert(data, offsets[1:], 0), _compute_remaining_bytes(lengths) - 1
        )
        symbols = np.where(self._text.left > 0, self._text.data.astype(np.int64) + 1, 0)
        collection_ids = np.repeat(collections, lengths)
        suffix_array = _build_suffix_array(symbols, self._text.left, collection_ids)

        # Suffixes sort by collection first, so `collection_ids` applies to BWT rows as well as text positions.
        bwt = collection_ids << _SYMBOL_BITS | symbols[suffix_array - 1]
        run_starts, run_lengths = find_runs(bwt)
        symbol_order = np.argsort(bwt[run_starts], kind="stable")
        first_row = run_starts[symbol_order]
        run_lengths = run_lengths[symbol_order]
        last_row = first_row + run_lengths - 1
        head = bwt[first_row]
        # The last-to-first (LF) mapping shifts all rows of a run by the same offset.
        shift = lengths_to_offsets(run_lengths)[:-1] - first_row
        # Store each run's fields contiguously so that a step reads them in one memory access.
        samples = suffix_array[first_row], suffix_array[last_row]
        self._runs = np.stack(
            (head, first_row, last_row, *samples, shift), axis=1, dtype=np.int32
        )

        # The threshold between two runs of a symbol is the row with the minimum longest common prefix (LCP).
        # For any row between them, the run on the same side of the threshold gives the longer match.
        previous_suffix = np.zeros_like(suffix_array)
        previous_suffix[suffix_array[1:]] = suffix_array[:-1]
        lcp = self._text.common_prefixes(self._text, previous_suffix, depth)[
            suffix_array
        ]
        non_first_runs = np.flatnonzero(~changes(head))
        thresholds = np.zeros(len(head), np.int64)
        thresholds[non_first_runs] = _range_argmin(
            lcp, last_row[non_first_runs - 1] + 1, first_row[non_first_runs]
        )
        self._serves_from = head << 32 | thresholds

        self._entry_row = find_runs(collection_ids)[0]
        self._entry_sample, self._collections = (
            suffix_array[self._entry_row],
            collection_ids[self._entry_row],
        )

    @property
    def run_count(self) -> int:
        return len(self._runs)

    def matching_statistics(
        self, data: np.ndarray, offsets: np.ndarray, collections: np.ndarray
    ) -> np.ndarray:
        """For each pattern position, return the length of the longest match from there in the pattern's collection."""
        chunk_counts = -(-np.diff(offsets) // _STRIP_BYTES)
        pattern_ids = segment_ids(chunk_counts)
        starts = (
            offsets[pattern_ids]
            + concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * _STRIP_BYTES
        )
        sizes = np.minimum(offsets[pattern_ids + 1] - starts, _STRIP_BYTES + self.depth)
        size_order = np.argsort(-sizes, kind="stable")
        starts = starts[size_order]
        sizes = sizes[size_order]
        collection_ids = collections[pattern_ids[size_order]]

        entry_idx = np.searchsorted(self._collections, collection_ids)
        row = self._entry_row[entry_idx]
        position = self._entry_sample[entry_idx]
        pointers = np.zeros(len(data), np.int64)
        symbol_base = (collection_ids << _SYMBOL_BITS) + 1
        active_counts = np.searchsorted(
            -sizes, -np.arange(sizes.max(initial=0))
        ).tolist()
        for step in reversed(range(len(active_counts))):
            active = slice(active_counts[step])
            byte_idx = starts[active] + step
            symbol = symbol_base[active] + data[byte_idx]
            row[active], position[active] = self._prepend(
                symbol, row[active], position[active]
            )
            # The overlap with the next chunk only warms up the search state, so its results are discarded.
            if step < _STRIP_BYTES:
                pointers[byte_idx] = position[active]
        patterns = _TextBuffer(data, _compute_remaining_bytes(np.diff(offsets)))
        return patterns.common_prefixes(self._text, pointers, self.depth)

    def _prepend(
        self, symbol: np.ndarray, row: np.ndarray, position: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the BWT row and text position of a longest match after prepending `symbol` to the current one.

        A row outside that symbol's runs first jumps to the run boundary chosen by the thresholds, which is sampled.
        """
        run = self._serves_from.searchsorted(symbol << 32 | row, "right") - 1
        head, first_row, last_row, first_sample, last_sample, shift = self._runs.take(
            run, axis=0
        ).T
        nearest_row = np.minimum(np.maximum(row, first_row), last_row)
        sample = np.where(
            row < first_row,
            first_sample,
            np.where(row > last_row, last_sample, position),
        )
        symbol_found = head == symbol
        return np.where(symbol_found, nearest_row + shift, row), np.where(
            symbol_found, sample - 1, position
        )


class _TextBuffer:
    """Concatenated text bytes. For each position, `left` holds the number of bytes remaining in its text."""

    def __init__(self, data: np.ndarray, left: np.ndarray) -> None:
        self.data, self.left = data, left

    @cached_property
    def words(self) -> np.ndarray:
        return sliding_uint64_words(self.data)

    def common_prefixes(
        self, other: _TextBuffer, pointers: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the common prefix length of each position and its pointer into `other`, capped at `depth`.

        Where consecutive pointers cover matching bytes, each length is the next one plus 1, so only the last
        position of such a run needs a full comparison.
        """
        extends_next = (
            (self.data == other.data[pointers])
            & (self.left > 1)
            & (other.left[pointers] > 0)
        )
        extends_next[:-1] &= pointers[1:] == pointers[:-1] + 1
        ends = np.flatnonzero(~extends_next)
        match_ends = np.repeat(
            ends + self._measure(ends, other, pointers[ends], depth),
            np.diff(ends, prepend=-1),
        )
        return np.minimum(match_ends - np.arange(len(pointers)), depth)

    def _measure(
        self,
        self_pos: np.ndarray,
        other: _TextBuffer,
        other_pos: np.ndarray,
        depth: int,
    ) -> np.ndarray:
        lcp = np.minimum(np.minimum(self.left[self_pos], other.left[other_pos]), depth)
        pending = np.arange(len(self_pos))
        for offset in range(0, depth, 8):
            xor = self.words[self_pos + offset] ^ other.words[other_pos + offset]
            mismatches = np.flatnonzero(xor)
            bits = xor[mismatches]
            resolved = pending[mismatches]
            equal_bytes = np.bitwise_count(~bits & (bits - 1)).astype(int) // 8
            lcp[resolved] = np.minimum(lcp[resolved], offset + equal_bytes)
            still_matching = np.flatnonzero((xor == 0) & (lcp[pending] > offset + 8))
            pending = pending[still_matching]
            self_pos = self_pos[still_matching]
            other_pos = other_pos[still_matching]
        return lcp


def _compute_remaining_bytes(lengths: np.ndarray) -> np.ndarray:
    return (-concat_ranges(-lengths, lengths)).astype(np.int32)


def _build_suffix_array(
    symbols: np.ndarray, left: np.ndarray, collection_ids: np.ndarray
) -> np.ndarray:
    """Sort suffixes by collection, then content, using prefix doubling. Break ties by position."""
    width = (63 - int(collection_ids[-1]).bit_length()) // _SYMBOL_BITS
    keys = collection_ids
    padded = np.append(symbols, np.zeros(width, np.int64))
    for offset in range(width):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + len(symbols)] * (
            left > offset
        )

    suffix_array = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int64)
    tied_rows = tied_suffixes = np.arange(len(symbols))
    while len(tied_suffixes):
        order = np.argsort(keys, kind="stable")
        tied_suffixes = suffix_array[tied_rows] = tied_suffixes[order]
        is_group_start = changes(keys[order]) | (left[tied_suffixes] < width)
        rank[tied_suffixes] = np.maximum.accumulate(tied_rows * is_group_start)
        still_tied = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied_rows = tied_rows[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = rank[tied_suffixes] * len(symbols) + rank[tied_suffixes + width]
        width *= 2
    return suffix_array


def _range_argmin(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the argmin of each inclusive range. As in a sparse table, two power-of-two windows cover each range."""
    levels = np.frexp(ends - starts + 1)[1] - 1
    minima = values.astype(np.int64) << 32 | np.arange(len(values))
    argmins = np.zeros(len(starts), np.int64)
    for level in range(levels.max(initial=-1) + 1):
        queries = np.flatnonzero(levels == level)
        width = 1 << level
        argmins[queries] = (
            np.minimum(minima[starts[queries]], minima[ends[queries] - width + 1])
            & 0xFFFFFFFF
        )
        minima = np.minimum(minima[:-width], minima[width:])
    return argmins
