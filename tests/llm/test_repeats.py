import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millbook.llm.queries import repeated_substrings
from millbook.llm.repeats import HOT_PARTITION_THRESHOLD, remove_repeats
from millbook.llm.run_index import RunLengthIndex
from millbook.llm.tasks import flat_bytes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def reference_remove_repeats(rows, window_size):
    texts = [(id_, (text or "").encode()) for id_, text in rows]
    first_id_by_window = {}
    for id_, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - window_size + 1):
            first_id_by_window.setdefault(text[offset : offset + window_size], id_)
    for id_, text in texts:
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - window_size + 1):
            if (
                id_ is not None
                and first_id_by_window[text[offset : offset + window_size]] < id_
            ):
                removal_mask[offset : offset + window_size] = b"x" * window_size
        retained = bytes(
            byte
            for byte, removed in zip(text, removal_mask, strict=True)
            if not removed
        )
        yield id_, len(text), [
            run.span() for run in re.finditer(b"x+", removal_mask)
        ], retained


def assert_matches_reference(df, rows, window_size):
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), r.kept)
        for r in remove_repeats(df, window_size).collect()
    ]
    assert sort_rows(actual) == sort_rows(reference_remove_repeats(rows, window_size))


def flat(texts):
    return flat_bytes(pa.array(texts, pa.binary()))


small_alphabet_bytes = st.lists(
    st.sampled_from([b"\x00", b"a", b"ab", b"\xff", b"aaaaaaaaa"]), min_size=1
).map(b"".join)


@given(
    st.lists(
        st.tuples(st.lists(small_alphabet_bytes, min_size=1), small_alphabet_bytes),
        min_size=1,
    ),
    st.integers(1, 30),
)
@settings(max_examples=300, deadline=None, database=None)
def test_matching_statistics_equal_longest_match_lengths(collections, depth):
    collection_ids = np.array(
        [3 * i for i, (texts, _) in enumerate(collections) for _ in texts]
    )
    index = RunLengthIndex(
        *flat([text for texts, _ in collections for text in texts]),
        collection_ids,
        depth,
    )
    actual = index.matching_statistics(
        *flat([pattern for _, pattern in collections]), np.unique(collection_ids)
    )
    assert actual.tolist() == [
        max(
            n
            for n in range(min(depth, len(pattern) - i) + 1)
            if any(pattern[i : i + n] in text for text in texts)
        )
        for texts, pattern in collections
        for i in range(len(pattern))
    ]


def test_duplicate_texts_do_not_increase_run_count():
    text = random_text(random.Random(1), 300).encode()
    single_index, duplicated_index = (
        RunLengthIndex(*flat([text] * copies), np.zeros(copies, int), 50)
        for copies in (1, 40)
    )
    assert duplicated_index.run_count == single_index.run_count < len(text)


def test_removes_50_byte_repeats_but_not_49_byte_repeats(spark):
    text = "".join(map(chr, range(65, 125)))
    result_df = remove_repeats(
        documents(spark, [text + text, f"1{text[:50]}2", f"3{text[5:54]}4"])
    ).orderBy("doc_id")
    assert [row.kept.decode() for row in result_df.collect()] == [
        text + text,
        "12",
        f"3{text[5:54]}4",
    ]


@pytest.mark.parametrize("size", [6, 50])
def test_handles_near_duplicates_hot_partitions_and_edge_cases(spark, size):
    rng = random.Random(size)
    boilerplate = random_text(rng, 25)
    base_words = random_text(rng, 300).split()
    texts = [
        f"{random_text(rng, 6)} {boilerplate} {random_text(rng, 6)}"
        for _ in range(3 * HOT_PARTITION_THRESHOLD)
    ]
    texts += [
        " ".join(
            word if rng.random() > 0.03 else random_text(rng, 1) for word in base_words
        )
        for _ in range(30)
    ]
    texts += [boilerplate] * 100 + [
        "a" * 5000,
        "a" * 70,
        "ab" * 900,
        "ba" * 40,
        *EDGE_CASE_TEXTS * 2,
    ]
    long_text = random_text(rng, 30_000)
    texts += [long_text, long_text[1000:150_000] + " end"]
    rng.shuffle(texts)
    duplicate = random_text(rng, 40)
    rows = [
        *enumerate(texts),
        (None, boilerplate),
        (-5, duplicate),
        (-5, duplicate),
        (-5, duplicate + "!"),
        (2**62, duplicate),
    ]
    rows += [(7, duplicate)] * 2
    assert_matches_reference(
        with_conflicting_columns(documents(spark, rows)), rows, size
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")], [(1, "x" * 60), (2, "y" * 60)]]
)
def test_input_without_repeats_matches_reference(spark, rows):
    assert_matches_reference(documents(spark, rows), rows, 50)


def test_query_matches_reference_on_sample_corpus(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows(small_dir)]
    expected = [
        (
            id_,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for id_, n_bytes, spans, retained in reference_remove_repeats(rows, 50)
    ]
    assert sort_rows(repeated_substrings(spark, small_dir).collect()) == sort_rows(
        expected
    )
