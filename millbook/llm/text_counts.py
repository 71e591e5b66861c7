"""Per-text counts used by the quality rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from millbook.llm.arrays import changes, lengths_to_offsets, segment_ids
from millbook.llm.corpus import sanitized_text
from millbook.llm.tasks import to_binary_array, flat_bytes, make_text_udf

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_echoes", "n_capitals", "n_digits")
REPEAT_WINDOW = 8


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACE = _build_byte_mask(b" \t\n\v\f\r")
_SYMBOL = _build_byte_mask(b"#*$%&|<>")
_CAPITAL = _build_byte_mask(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _build_byte_mask(b"0123456789")
_CONTINUATION = _build_byte_mask(bytes(range(0x80, 0xC0)))


def text_counts(spark: SparkSession) -> Column:
    """Return a struct of counts over the full `text`, all 0 if it is null. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`: the number of words and their total length in code points
    - `n_symbols`, `n_capitals`, `n_digits`: characters in `#*$%&|<>`, A-Z and 0-9, respectively
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text
    - `n_echoes`: words identical to the preceding word
    """
    return make_text_udf(
        spark, _compute_counts, ", ".join(f"{name} long" for name in COUNTS)
    )(sanitized_text())


def _compute_counts(texts: pa.Array) -> pa.StructArray:
    data, offsets = flat_bytes(texts)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    def count_matching_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return count_per_text(np.flatnonzero(byte_mask[data]))

    in_word = ~_SPACE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    n_words = count_per_text(starts)
    word_offsets = lengths_to_offsets(ends - starts)
    word_ids = (
        to_binary_array(data[in_word], word_offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )

    lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    counts = {
        "n_words": n_words,
        "word_chars": np.diff(word_offsets[lengths_to_offsets(n_words)])
        - count_matching_bytes(_CONTINUATION),
        "n_symbols": count_matching_bytes(_SYMBOL),
        "n_dup_lines": [len(text_lines) - len(set(text_lines)) for text_lines in lines],
        "n_repeat_words": _count_repeated_words(word_ids, n_words),
        "n_lines": [len(text_lines) for text_lines in lines],
        "n_echoes": count_per_text(starts[~changes(word_ids, segment_ids(n_words))]),
        "n_capitals": count_matching_bytes(_CAPITAL),
        "n_digits": count_matching_bytes(_DIGIT),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNTS], COUNTS
    )


def _count_repeated_words(word_ids: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by a repeated 8-gram.

    Prefix doubling assigns exact IDs to the 1-, 2-, 4- and 8-grams, so hash collisions cannot affect the counts.
    """
    text_ids = segment_ids(n_words)
    ngram_ids = pd.factorize(text_ids * len(word_ids) + word_ids)[0]
    width = 1
    while width < REPEAT_WINDOW:
        ngram_ids = pd.factorize(
            ngram_ids[:-width] * len(word_ids) + ngram_ids[width:]
        )[0]
        width *= 2
    # IDs are not shared between texts, so an n-gram that crosses a text boundary is never repeated.
    repeat_starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return np.bincount(text_ids[covered], minlength=len(n_words))
