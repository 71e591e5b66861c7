"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all columns are constant."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Compute a bijective 64-bit hash. The constants come from the SplitMix64 generator's output function."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset from 0 through `len(data)`, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()
