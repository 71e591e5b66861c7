import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millbook.llm import packing
from millbook.llm.packing import (
    assemble_sequences,
    fullest_combination,
    pack_pieces,
    place,
)
from millbook.llm.queries import (
    BYTE_LEVEL_TOKENIZER,
    packed_documents,
    resolve_tokenizer_path,
)
from millbook.llm.token_pieces import (
    WordwiseTokenizer,
    tokenize_into_pieces,
    read_byte_level_tokenizer,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    has_conflicting_columns,
    sort_rows,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

FRAGMENTS = [*" \n\t.,'sa1é!  　\u0085  \x1c", "  ", "the", "<|endoftext|>", "'ll"]
FRAGMENTS += ["Straße", "λόγος", "мир", "×", "\xad", "aaaaa" * 250]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def wordwise(path):
    return WordwiseTokenizer(read_byte_level_tokenizer(path))


def reference_pieces(doc_id, token_ids, capacity):
    ends = range(len(token_ids), 0, -capacity)[::-1]
    spans = [(max(end - capacity, 0), end) for end in ends]
    return [
        (doc_id, i, start, end - start, np.array(token_ids[start:end], "<u4").tobytes())
        for i, (start, end) in enumerate(spans)
    ]


def count_gapless_sequences(rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(batch=st.lists(texts, min_size=1, max_size=6))
@settings(max_examples=500, deadline=None, database=None)
def test_wordwise_tokenization_matches_full_text_tokenization(wordwise, ids_of, batch):
    encoded = wordwise.encode([pa.array(batch[:1]), pa.array([""]), pa.array(batch)])
    actual = [
        part.tolist()
        for token_ids, offsets in encoded
        for part in np.split(token_ids, offsets[1:-1])
    ]
    assert actual == [ids_of(text) for text in (batch[0], "", *batch)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_level_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


@given(st.lists(st.integers(1, 40), min_size=1, max_size=9))
@settings(database=None, deadline=None)
def test_fullest_combination_matches_brute_force_subset_sum(lengths):
    selected = fullest_combination(Counter(sorted(lengths, reverse=True)), 40)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert sum(selected) == max(total for total in subset_sums if total <= 40)
    assert not Counter(selected) - Counter(lengths)


def test_packing_uses_fewer_sequences_than_first_fit_decreasing():
    sequence_ids, _ = place(np.array([5, 4, 4, 3, 2, 2]), 10)
    assert sequence_ids.max() == 1


def test_packs_scarce_short_pieces_with_long_pieces():
    sequence_ids, _ = place(np.array([7, 7, 7, 4, 4, 4]), 12)
    assert sequence_ids.max() == 2


def test_packs_edge_case_documents_into_gapless_sequences(spark, path, ids_of):
    rng = random.Random(1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "a"),
        (20, " a" * 63),
        (21, " a" * 64),
        (22, random_text(rng, 9000)),
    ]
    rows += [(30 + i, random_text(rng, rng.randrange(40))) for i in range(100)]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)), path, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, shard_pieces=100)
    actual = packed_df.collect()
    expected = [
        piece
        for doc_id, text in rows
        for piece in reference_pieces(doc_id, [*ids_of(text), 0], 64)
    ]
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)

    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_gapless_sequences(actual, 64)
    actual.sort(key=lambda row: row.offset)
    assert all(
        s.ids == b"".join(row.ids for row in actual if row.sequence_id == s.sequence_id)
        for s in sequences
    )
    assert pack_pieces(tokenize_into_pieces(documents(spark, []), path)).isEmpty()


def make_pieces_df(spark, lengths):
    return spark.createDataFrame(
        [(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length int"
    )


def test_repacks_leftovers_across_shards(spark):
    actual = pack_pieces(
        make_pieces_df(spark, [16] * 1200 + [None, 0, 65]), capacity=64, shard_pieces=60
    ).collect()
    assigned = [row for row in actual if row.sequence_id is not None]
    assert (len(actual), len(assigned), count_gapless_sequences(assigned, 64)) == (
        1203,
        1200,
        300,
    )


def test_repacking_reduces_sequence_count_when_leftovers_exceed_one_task(
    spark, monkeypatch
):
    pieces_df = make_pieces_df(spark, random.Random(2).choices(range(15, 50), k=2000))
    repacked = pack_pieces(pieces_df, capacity=64, shard_pieces=40).collect()
    monkeypatch.setattr(
        packing, "_with_leftovers_combined", lambda packed_df, *sizes: packed_df
    )
    baseline = pack_pieces(pieces_df, capacity=64, shard_pieces=40).collect()
    assert sorted(row.doc_id for row in repacked) == list(range(2000))
    assert count_gapless_sequences(repacked, 64) < count_gapless_sequences(baseline, 64)


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, None, 10)]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, piece int, length int")
    )
    actual = (
        pack_pieces(df.withColumn("offset", df.piece), capacity=10)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.sequence_id, row.offset) for row in actual] == [(None, None)] * 3 + [
        (0, 0)
    ]
    assert has_conflicting_columns(actual)


def test_packed_documents_sequence_count_is_near_optimal(spark, small_dir, ids_of):
    actual = packed_documents(spark, small_dir).collect()
    docs = read_sample_rows(small_dir)
    pieces = [
        piece
        for doc in docs
        for piece in reference_pieces(doc["doc_id"], [*ids_of(doc["text"]), 0], 2048)
    ]
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    assert (
        count_gapless_sequences(actual, 2048)
        <= 1.01 * sum(row.length for row in actual) / 2048
    )
