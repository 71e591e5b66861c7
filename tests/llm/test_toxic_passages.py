"""Tests for toxic passage detection. All texts, including the insults, are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from millbook.llm.stems import extract_all_stems
from millbook.llm.toxic_passages import find_toxic_passages
from millbook.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

MODEL = ToxicityModel(
    extract_all_stems(pa.array(["grubnak"])).stem[:1], np.array([16.0, -4.0])
)


def reference_passages(text, window_size, threshold):
    word_spans = [word.span() for word in re.finditer(r"\w+", text or "")]
    passages = []
    last_window_start = max(len(word_spans) - window_size, 0)
    for window_start in (
        [*range(0, last_window_start, window_size // 2), last_window_start]
        if word_spans
        else []
    ):
        start = word_spans[window_start][0]
        end = word_spans[window_start : window_start + window_size][-1][1]
        if (score := MODEL.scores(pa.array([text[start:end]]))[0].as_py()) >= threshold:
            if passages and start < passages[-1][1]:
                start, _, previous_score = passages.pop()
                score = max(score, previous_score)
            passages.append((start, end, score))
    return passages


@pytest.mark.parametrize("size", [2, 7, 16])
def test_passages_match_brute_force_including_edge_cases(spark, size):
    rng = random.Random(size)
    words = ["Grubnak!", *["🙂 né", "ka,", "lo\n"] * 6]
    texts = [
        *EDGE_CASE_TEXTS,
        "grubnak",
        *(" ".join(rng.choices(words, k=count)) for count in range(0, 120, 3)),
    ]
    rows = [*enumerate(texts), (None, "a grubnak"), (1, texts[-1]), (1, texts[-1])]
    actual = find_toxic_passages(
        with_conflicting_columns(documents(spark, rows)), MODEL, size, 0.5
    ).collect()
    expected = [
        (id_, *passage)
        for id_, text in rows
        for passage in reference_passages(text, size, 0.5)
    ]
    assert sort_rows(actual) == sort_rows(expected) and len(expected) > 30


def test_detects_toxic_passage_in_long_document_with_low_overall_score(spark):
    rng = random.Random(1)
    clean_text = random_text(rng, 50_000)
    toxic_text = " ".join(f"{random_text(rng, 3)} grubnak" for _ in range(12))
    df = documents(spark, [f"{clean_text} {toxic_text} {clean_text}", clean_text, None])
    assert all(row.score < 0.1 for row in score_toxicity(df, MODEL).collect())
    [(doc_id, start, end, _)] = find_toxic_passages(df, MODEL).collect()
    assert (
        doc_id == 0
        and start
        <= len(clean_text)
        < len(clean_text) + len(toxic_text)
        < end
        < start + 2500
    )
    assert find_toxic_passages(df.limit(0), MODEL).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        find_toxic_passages(df, MODEL, window_words=1)
