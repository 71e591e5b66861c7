"""Extract word stems as text features.

A stem is a short word prefix, which groups inflected forms without language-specific rules. A short word also
yields a stem with an end-of-word marker, which distinguishes it from longer words with the same prefix.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from millbook.llm.arrays import lengths_to_offsets
from millbook.llm.tasks import to_code_points

SHORTEST, LONGEST = 4, 8
# The relative term frequency at which a stem reaches half its maximum strength.
HALF_STRENGTH_SHARE = 0.05
# Smoothing term added to every text's word count, so that one chance occurrence doesn't dominate a short text.
PADDING_WORDS = 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_GAP, _LETTER, _IDEOGRAPH = range(3)


class StemStrengths(NamedTuple):
    """Sparse features with one entry per (text, stem) pair, ordered by text index."""

    text: np.ndarray
    stem: np.ndarray
    strength: np.ndarray


@cache
def _build_char_classes() -> np.ndarray:
    """Classify every code point for tokenization. Wide-character scripts have no spaces, so each letter is a word."""

    def classify(character: str) -> int:
        if unicodedata.category(character)[0] not in "LMN":
            return _GAP
        return _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER

    return np.fromiter(map(classify, map(chr, range(sys.maxunicode + 1))), np.uint8)


def find_word_bounds(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every word. `code_points` must begin and end with a space."""
    char_classes = _build_char_classes()[code_points]
    is_boundary = (char_classes[1:] != _LETTER) | (char_classes[:-1] != _LETTER)
    starts = np.flatnonzero(is_boundary & (char_classes[1:] != _GAP)) + 1
    return (
        starts,
        np.flatnonzero(is_boundary & (char_classes[:-1] != _GAP)) + 1 - starts,
    )


def _extract_stem_occurrences(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every stem occurrence, and the word count of each text."""
    lowercased = pc.utf8_lower(texts)
    code_points = to_code_points(" ".join(["", *lowercased.to_pylist(), ""]))
    starts, lengths = find_word_bounds(code_points)
    n_words = np.diff(
        np.searchsorted(
            starts, lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
        )
    )

    text_idx, hashes, occurrences = (
        np.repeat(np.arange(len(texts)), n_words),
        np.zeros(len(starts), np.uint64),
        [],
    )
    for offset in range(LONGEST):
        in_word = lengths > offset
        hashes = hashes * _BASE + code_points[starts + offset] * in_word
        occurrences.append(
            (text_idx, hashes)
            if offset + 1 >= SHORTEST
            else (text_idx[~in_word], hashes[~in_word])
        )
        text_idx, hashes, starts, lengths = (
            column[in_word] for column in (text_idx, hashes, starts, lengths)
        )
    text_idx, hashes = map(np.concatenate, zip(*occurrences, strict=True))
    return text_idx, hashes.view(np.int64), n_words


def _compute_strengths(
    text_idx: np.ndarray, stem_ids: np.ndarray, n_words: np.ndarray
) -> StemStrengths:
    keys, counts = np.unique(text_idx << 32 | stem_ids, return_counts=True)
    term_freq = counts / (n_words[keys >> 32] + PADDING_WORDS)
    return StemStrengths(
        keys >> 32, keys & 0xFFFFFFFF, term_freq / (term_freq + HALF_STRENGTH_SHARE)
    )


def extract_all_stems(texts: pa.Array) -> StemStrengths:
    """Return the strength, from 0 to 1, of every stem in the non-null texts. Stems are identified by hash."""
    text_idx, hashes, n_words = _extract_stem_occurrences(texts)
    stem_ids, distinct_hashes = pd.factorize(hashes)
    strengths = _compute_strengths(text_idx, stem_ids, n_words)
    return strengths._replace(stem=distinct_hashes[strengths.stem])


def extract_vocabulary_stems(texts: pa.Array, vocabulary: pd.Index) -> StemStrengths:
    """Like `extract_all_stems`, but limited to hashes in `vocabulary`. Stems are identified by vocabulary index."""
    text_idx, hashes, n_words = _extract_stem_occurrences(texts)
    vocab_idx = vocabulary.get_indexer(hashes)
    return _compute_strengths(
        text_idx[vocab_idx >= 0], vocab_idx[vocab_idx >= 0], n_words
    )
