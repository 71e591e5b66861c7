import re
import tracemalloc
import zlib

import numpy as np

from millbook.llm.language import ProfileSpace, identify_language, learn_prototypes
from millbook.llm.queries import document_languages
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_profile(space, text):
    normalized = re.sub(
        " +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
    )
    vectors = space.letter_vectors(np.array([ord(c) for c in normalized]))
    profile = np.zeros(space.dimensions)
    for first, second, third in zip(vectors, vectors[1:], vectors[2:], strict=False):
        profile += np.roll(first, 2) * np.roll(second, 1) * third
    return profile


def test_profiles_match_reference_trigram_encoding():
    space = ProfileSpace(dimensions=200)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["Abab abab, baba!"] * 130
    assert np.array_equal(
        np.vstack(list(space.profiles(texts))),
        [reference_profile(space, t) for t in texts],
    )


def test_peak_memory_is_bounded_for_large_alphabets():
    # Random CJK text, in which almost every trigram is unique.
    code_points = np.random.default_rng(1).integers(0x4E00, 0x4E00 + 3000, (128, 2000))
    space = ProfileSpace(dimensions=64)
    texts = ["".join(map(chr, row)) for row in code_points]
    tracemalloc.start()
    try:
        (profiles,) = space.profiles(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 200 * code_points.size
    assert np.array_equal(
        profiles[::127], [reference_profile(space, text) for text in texts[::127]]
    )


def test_letter_vectors_are_nearly_orthogonal():
    vectors = ProfileSpace().letter_vectors(np.arange(97, 123)).astype(float)
    assert np.abs(vectors @ vectors.T / 2048 - np.eye(26)).max() < 0.1


def test_handles_edge_case_rows_and_ties(spark):
    # Synthetic languages: two have identical training text, and one has no letters.
    training_rows = [
        ("kala mila", "zz"),
        ("kala mila", "aa"),
        ("vrog drov", "mm"),
        ("123", "00"),
    ]
    training_rows += [("vrog", None), (None, "nn")]
    prototypes = learn_prototypes(
        spark.createDataFrame(training_rows, "text string, lang string")
    )
    assert prototypes.languages == ("aa", "mm", "zz")
    rows = [
        (1, "KALA mila"),
        (1, "KALA mila"),
        (None, "drov"),
        (2, None),
        (3, "4 %"),
        (4, "mila " + "vrog " * 600_000),
    ]
    actual = identify_language(
        with_conflicting_columns(documents(spark, rows)), prototypes
    ).collect()
    expected = [(1, "aa"), (1, "aa"), (None, "mm"), (2, "und"), (3, "und"), (4, "mm")]
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)
    assert {row.score for row in actual if row.doc_id in (1, 2, 3)} == {0.0, 1.0}


def test_handles_empty_inputs(spark):
    empty_prototypes = learn_prototypes(
        spark.createDataFrame([], "text string, lang string")
    )
    assert identify_language(
        documents(spark, ["words"]), empty_prototypes
    ).collect() == [(0, "und", 0.0)]
    assert identify_language(documents(spark, []), empty_prototypes).isEmpty()


def test_accuracy_on_held_out_documents(spark, small_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(small_dir)}
    predictions = document_languages(spark, small_dir).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.95
    )


def test_predictions_and_scores_match_reference(spark, tiny_dir):
    docs = read_sample_rows(tiny_dir)
    space = ProfileSpace()
    prototypes = {}
    profiles = {doc["doc_id"]: reference_profile(space, doc["text"]) for doc in docs}
    for doc in docs:
        if zlib.crc32(str(doc["doc_id"]).encode()) % 4 != 2:
            prototypes[doc["lang"]] = (
                prototypes.get(doc["lang"], 0) + profiles[doc["doc_id"]]
            )
    for row in document_languages(spark, tiny_dir).collect():
        profile = profiles.pop(row.doc_id)
        norm = np.linalg.norm(profile)
        similarities = {
            lang: profile @ prototype / norm / np.linalg.norm(prototype)
            for lang, prototype in prototypes.items()
            if norm
        }
        assert row.lang_pred == max(similarities, key=similarities.get, default="und")
        assert abs(row.score - max([0, *similarities.values()])) < 1e-9
    assert not profiles
