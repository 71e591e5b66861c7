import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from millbook.llm.piece_model import read_sentencepiece_model
from millbook.llm.queries import (
    PIECE_MODEL,
    sentence_piece_round_trip,
    resolve_tokenizer_path,
)
from millbook.llm.sentence_pieces import PieceCodec, decode_ids, encode_texts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 9,
    "▁",
    "a",
    "aa",
    "the",
    "in",
    "g",
    "=",
    "--",
    "\n",
    "\r",
    ";",
    "é",
    "漢",
    "🧬",
    "0",
]
texts = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(read_sentencepiece_model(model_path))


@given(
    batch=st.lists(texts, min_size=1, max_size=8),
    begin=st.booleans(),
    end=st.booleans(),
)
@settings(max_examples=300, deadline=None, database=None)
def test_encode_matches_sentencepiece(codec, library, batch, begin, end):
    assert codec.encode(pa.array(batch), begin, end).to_pylist() == library.encode(
        batch, add_bos=begin, add_eos=end
    )


@given(
    batch=st.lists(
        st.lists(st.integers(0, 280) | st.sampled_from([1, 2, 198, 172, 28705])),
        min_size=1,
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, library, batch):
    assert codec.decode(pa.array(batch, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in batch
    ]


def test_encodes_very_long_words(codec, library):
    rng = random.Random(1)
    batch = [
        "a" * 30_001,
        " " * 5003 + "x",
        "=" * 1023,
        "=" * 1025,
        "".join(rng.choices("etaoin", k=40_000)),
    ]
    assert codec.encode(pa.array(batch), False, False).to_pylist() == library.encode(
        batch
    )


def test_round_trip_handles_edge_case_rows(spark, model_path, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "a"),
        (99, random_text(random.Random(2), 400_000)),
    ]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, rows)), model_path
    )
    expected = [(id_, library.encode(text or "", add_eos=True)) for id_, text in rows]
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)
    decoded = decode_ids(encoded_df, model_path).collect()
    assert sort_rows(decoded) == sort_rows(
        (id_, library.decode(ids)) for id_, ids in expected
    )
    assert encode_texts(documents(spark, []), model_path).isEmpty()


def test_decodes_null_and_out_of_vocabulary_ids(spark, model_path, library):
    df = spark.createDataFrame(
        [(1, None), (2, [None, -1, 32_000])], "doc_id long, ids array<long>"
    )
    assert sorted(decode_ids(df, model_path).collect()) == [
        (1, ""),
        (2, library.decode([0, 0, 0])),
    ]


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="other than BPE"):
        read_sentencepiece_model(str(tmp_path / "empty.model"))


def test_query_matches_sentencepiece_on_sample_corpus(spark, small_dir, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (row["doc_id"], library.encode(row["text"], add_eos=True))
        for row in read_sample_rows(small_dir)
    ]
    expected = [
        (id_, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids)))
        for id_, ids in encoded
    ]
    assert sort_rows(
        sentence_piece_round_trip(spark, small_dir).collect()
    ) == sort_rows(expected)
