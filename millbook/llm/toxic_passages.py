"""Locate toxic passages within a text.

The toxicity model scores the proportion of cues among a text's words, so a single abusive passage is diluted in a
long text. This module applies the same model to sliding word windows with 50% overlap and merges overlapping windows
that meet a threshold into passages. Every word, and every span of up to half a window, is fully inside some window.

Edge cases: a text that is null, empty or has no words yields no passages. A text shorter than a window is scored as
one window. IDs may be null or duplicated, and duplicate rows each produce their own passages. Texts are never
truncated, empty input returns an empty result, and other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from millbook.llm.arrays import lengths_to_offsets, concat_ranges, segment_ids
from millbook.llm.corpus import sanitized_text
from millbook.llm.stems import find_word_bounds
from millbook.llm.tasks import to_code_points, make_text_udf, iter_text_slices
from millbook.llm.toxicity import ToxicityModel

_PASSAGES = "array<struct<start: long, end: long, score: double>>"


def find_toxic_passages(
    docs: DataFrame,
    model: ToxicityModel,
    window_words: int = 128,
    threshold: float = 0.9,
) -> DataFrame:
    """Return one row per toxic passage in (doc_id, text) rows: doc_id, `start`, `end` and the highest window `score`.

    Offsets are zero-based code point positions, and `end` is exclusive. The threshold is stricter than for whole
    texts because a long text has many windows, each of which could be a false positive.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words")

    def extract_passages(texts: pa.Array) -> pa.Array:
        joined_text = " ".join(["", *texts.to_pylist(), ""])
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        starts, ends = _compute_window_bounds(joined_text, text_offsets, window_words)
        windows = pa.array(
            [joined_text[start:end] for start, end in zip(starts, ends, strict=True)],
            pa.large_string(),
        )
        scores = np.concatenate(
            [
                [],
                *(
                    model.scores(windows[text_slice])
                    for text_slice in iter_text_slices(windows)
                ),
            ]
        )
        return _merged(
            *(column[scores >= threshold] for column in (starts, ends, scores)),
            text_offsets,
        )

    passages_df = docs.select(
        "doc_id",
        make_text_udf(docs.sparkSession, extract_passages, _PASSAGES)(
            sanitized_text()
        ).alias("found"),
    )
    return passages_df.select("doc_id", inline("found"))


def _compute_window_bounds(
    joined_text: str, text_offsets: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window starts and ends for the texts at `text_offsets`. A text's last window shifts back to stay full."""
    starts, lengths = find_word_bounds(to_code_points(joined_text))
    first_word_indices = np.searchsorted(starts, text_offsets)
    stride = window_words // 2
    n_words = np.diff(first_word_indices)
    max_start = np.maximum(n_words - window_words, 0)
    n_windows = (n_words > 0) + (max_start + stride - 1) // stride
    text_ids = segment_ids(n_windows)
    first = first_word_indices[text_ids] + np.minimum(
        concat_ranges(np.zeros_like(n_windows), n_windows) * stride, max_start[text_ids]
    )
    last = np.minimum(first + window_words, first_word_indices[text_ids + 1]) - 1
    return starts[first], starts[last] + lengths[last]


def _merged(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, text_offsets: np.ndarray
) -> pa.Array:
    """Merge overlapping windows and return a list of passages for each text."""
    run_starts = np.flatnonzero(starts >= np.concatenate(([0], ends))[:-1])
    starts = starts[run_starts]
    ends = np.maximum.reduceat(ends, run_starts)
    scores = np.maximum.reduceat(scores, run_starts)
    list_offsets = np.searchsorted(starts, text_offsets).astype(np.int32)
    text_starts = np.repeat(text_offsets[:-1], np.diff(list_offsets))
    passages = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts, scores], ["start", "end", "score"]
    )
    return pa.ListArray.from_arrays(list_offsets, passages)
