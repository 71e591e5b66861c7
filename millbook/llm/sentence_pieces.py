"""SentencePiece BPE encoding and decoding in numpy, matching the output of the sentencepiece library.

Texts are split between any two characters that are never adjacent in a piece, since no merge can cross that
boundary. The distinct words in each batch of texts then go through `merge_rounds` together. No shuffle is needed.

Edge cases: a null text is encoded like an empty one, giving only the requested BOS and EOS ids. A null list of
ids decodes to an empty string, and a null or out-of-vocabulary id decodes as the unknown piece. Ties in merge
rank go to the leftmost merge. Each row is processed independently and in full, so duplicate rows and null doc
ids are preserved. Empty input gives an empty result, and extra columns are ignored.
"""

from __future__ import annotations

import itertools
import re
import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from millbook.llm.arrays import lengths_to_offsets, slice_by_size, concat_ranges
from millbook.llm.corpus import sanitized_text
from millbook.llm.merge_rounds import MergeTable
from millbook.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    SentencePieceModel,
    read_sentencepiece_model,
)
from millbook.llm.tasks import (
    SLICE_BYTES,
    to_code_points,
    to_binary_array,
    flat_bytes,
    prepare_cluster,
    make_text_udf,
)


class PieceCodec:
    """Converts between Arrow arrays of texts and of token id lists. Lookup tables are built lazily on first use."""

    def __init__(self, model: SentencePieceModel) -> None:
        self.model = model

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            piece: id_
            for id_, piece in enumerate(self.model.pieces)
            if self.model.kinds[id_] == NORMAL
        }

    @cached_property
    def _symbols(self) -> np.ndarray:
        """Piece ids indexed by code point. Out-of-vocabulary characters map to vocabulary size plus code point."""
        symbols = np.arange(sys.maxunicode + 1, dtype=np.int32) + len(self.model.pieces)
        for piece, id_ in self._ids.items():
            if len(piece) == 1:
                symbols[ord(piece)] = id_
        symbols[ord(" ")] = symbols[ord(SPACE_MARK)]
        return symbols

    @cached_property
    def _neighbours(self) -> pd.Index:
        ids = self._ids
        return pd.Index(
            sorted(
                {
                    ids[a] << 32 | ids[b]
                    for piece in ids
                    for a, b in itertools.pairwise(piece)
                }
            )
        )

    @cached_property
    def _merges(self) -> MergeTable:
        ids = self._ids
        splits = ((piece[:i], piece[i:]) for piece in ids for i in range(1, len(piece)))
        merges = {
            (ids[left], ids[right]): ids[left + right]
            for left, right in splits
            if left in ids and right in ids
        }
        return MergeTable(merges, self.model.ranks)

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            [self.model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes of every piece, followed by the variants used at the start of a text."""

        def to_bytes(piece: str, kind: int, is_first: bool) -> bytes:
            if kind == NORMAL:
                piece = (
                    piece.removeprefix(SPACE_MARK)
                    if is_first and self.model.dummy_prefix
                    else piece
                )
                return piece.replace(SPACE_MARK, " ").encode()
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            return self.model.unknown_surface.encode() if kind == UNKNOWN else b""

        entries = list(zip(self.model.pieces, self.model.kinds.tolist(), strict=True))
        return pa.array(
            [
                to_bytes(*entry, is_first)
                for is_first in (False, True)
                for entry in entries
            ],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array, add_begin: bool, add_end: bool) -> pa.ListArray:
        prefix = " " * self.model.dummy_prefix
        prefixed = [text and prefix + text for text in texts.to_pylist()]
        text_offsets = lengths_to_offsets(np.array([len(text) for text in prefixed]))
        symbols = self._symbols[to_code_points("".join(prefixed))]

        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._neighbours.get_indexer(
                symbols[:-1].astype(np.int64) << 32 | symbols[1:]
            )
            < 0
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(
            symbols.view(np.uint8), word_offsets * symbols.itemsize
        ).dictionary_encode()
        distinct_words, bounds = flat_bytes(words.dictionary)
        merged = self._merges.apply(
            distinct_words.view(symbols.dtype), np.diff(bounds) // symbols.itemsize
        )
        pieces, bounds = self._fall_back_to_bytes(*merged)

        word_idx = words.indices.to_numpy()
        lengths = np.diff(bounds)[word_idx]
        ids = pieces.astype(np.int32)[concat_ranges(bounds[word_idx], lengths)]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if add_end:
            ids = np.insert(ids, offsets[1:], self.model.end_id)
            offsets = offsets + np.arange(len(offsets))
        if add_begin:
            ids = np.insert(ids, offsets[:-1], self.model.begin_id)
            offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _fall_back_to_bytes(
        self, pieces: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each out-of-vocabulary character with the pieces for its UTF-8 bytes."""
        is_oov = pieces >= len(self.model.pieces)
        code_points = (pieces[is_oov] - len(self.model.pieces)).astype("<u4")
        widths = np.ones(len(pieces), np.int64)
        widths[is_oov] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points, "right"
        )
        expanded = np.repeat(pieces, widths)
        utf8 = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        expanded[np.repeat(is_oov, widths)] = self._byte_ids[utf8]
        return expanded, lengths_to_offsets(widths)[bounds]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self.model.pieces)
        unknown_id = np.argmax(self.model.kinds == UNKNOWN)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unknown_id)
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())

        non_control_idx = np.append(
            np.flatnonzero(self.model.kinds[ids] != CONTROL), len(ids)
        )
        first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        control_idx = np.flatnonzero(self.model.kinds[ids] == CONTROL)
        ids[first_idx[first_idx < offsets[1:]]] += vocab_size
        data, bounds = flat_bytes(self._surfaces.take(ids))

        # A control piece produces no output, but byte pieces on either side must not combine into one character.
        splits = np.union1d(offsets, control_idx)
        content = data.tobytes()
        parts = [
            _decode_utf8(content[start:end])
            for start, end in itertools.pairwise(bounds[splits].tolist())
        ]
        part_ranges = itertools.pairwise(np.searchsorted(splits, offsets).tolist())
        return pa.array(
            ["".join(parts[start:end]) for start, end in part_ranges], pa.string()
        )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def encode_texts(
    docs: DataFrame,
    model_path: str,
    add_begin: bool = False,
    add_end: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each (doc_id, text) row into (doc_id, ids).

    `with_decoded` adds a `decoded` column with the ids decoded back to text, avoiding a second transfer to Python.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        PieceCodec(read_sentencepiece_model(model_path))
    )

    def encode(texts: pa.Array) -> pa.StructArray:
        columns = {"ids": codec.value.encode(texts, add_begin, add_end)}
        if with_decoded:
            columns["decoded"] = codec.value.decode(columns["ids"])
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    encode_udf = make_text_udf(
        docs.sparkSession, encode, "ids array<int>" + ", decoded string" * with_decoded
    )
    return docs.select("doc_id", encode_udf(sanitized_text()).alias("encoded")).select(
        "doc_id", "encoded.*"
    )


def decode_ids(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each (doc_id, ids) row into (doc_id, text)."""
    prepare_cluster(df.sparkSession)
    codec = df.sparkSession.sparkContext.broadcast(
        PieceCodec(read_sentencepiece_model(model_path))
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slice_by_size(
                pc.list_value_length(id_lists).to_numpy(), SLICE_BYTES
            ):
                yield codec.value.decode(id_lists[chunk])

    return df.select(
        "doc_id",
        decode(coalesce(col("ids").try_cast("array<int>"), array())).alias("text"),
    )
