"""Tokenize documents with a byte-level BPE tokenizer and split them into pieces that fit the sequence length."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from millbook.llm.arrays import lengths_to_offsets, concat_ranges, segment_ids
from millbook.llm.corpus import sanitized_text
from millbook.llm.merge_rounds import MergeTable
from millbook.llm.tasks import (
    to_binary_array,
    flat_bytes,
    prepare_cluster,
    iter_text_slices,
)

ID_TYPE = np.dtype("<u4")
# Bytes of text that share one dictionary of distinct words. Larger values mean fewer words to tokenize.
VOCABULARY_BYTES = 18 << 20

_WORDS_PER_CALL = 256
_MERGE_BATCH_SIZE = 1 << 16
# Latin, Greek and Cyrillic characters that every Unicode version classifies as letters.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_PRECEDE_SPACE_END = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


class WordwiseTokenizer:
    """Encodes each distinct word only once, producing the same token IDs as tokenizing the full texts.

    A byte-level tokenizer pre-tokenizes with a regex before applying merges. This class splits only where that
    regex is guaranteed to split: at the start of whitespace, and at a comma or period following a letter.
    The regex never splits a plain (letters-only) word, so BPE merges are applied to those words in bulk.
    All other words fall back to the underlying tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        pairs = _parse_merge_pairs(json.loads(tokenizer_json)["model"])
        merges = {
            (vocabulary[left], vocabulary[right]): vocabulary[left + right]
            for left, right in pairs
        }
        ranks = np.zeros_like(self._token_bytes)
        ranks[list(merges.values())] = np.arange(len(merges))
        self._merges = MergeTable(merges, ranks)
        self._byte_ids = np.array([vocabulary[char] for char in _build_byte_alphabet()])

    def encode(self, slices: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token IDs and text boundary offsets for each slice of texts."""
        words, first_word_indices = [], []
        for data, text_offsets in map(flat_bytes, slices):
            word_offsets = _find_word_offsets(data, text_offsets)
            # Append an empty sentinel word so that a slice containing only empty texts is not dropped.
            words.append(to_binary_array(data, np.append(word_offsets, len(data))))
            first_word_indices.append(np.searchsorted(word_offsets, text_offsets))
        words = pa.chunked_array(words).dictionary_encode().chunks
        distinct = words[-1].dictionary
        is_plain = pc.match_substring_regex(
            distinct.cast(pa.large_string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        encoded = pa.concat_arrays(
            [
                self._tokenize(distinct.filter(~is_plain)),
                *self._merged(distinct.filter(is_plain)),
            ]
        )
        encoded = encoded.take(
            np.where(
                is_plain, np.cumsum(is_plain) + np.sum(~is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        for word_chunk, text_starts in zip(words, first_word_indices, strict=True):
            ids, bounds = flat_bytes(encoded.take(word_chunk.indices))
            yield ids.view(ID_TYPE), bounds[text_starts] // ID_TYPE.itemsize

    def _merged(self, words: pa.Array) -> Iterator[pa.Array]:
        for word_slice in iter_text_slices(words, _MERGE_BATCH_SIZE):
            data, offsets = flat_bytes(words[word_slice])
            ids, bounds = self._merges.apply(self._byte_ids[data], np.diff(offsets))
            yield to_binary_array(
                ids.astype(ID_TYPE).view(np.uint8), bounds * ID_TYPE.itemsize
            )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word.

        Each character of a token represents one byte, so word boundaries can be recovered from token lengths.
        """
        texts = words.cast(pa.large_string())
        id_chunks = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate(id_chunks)
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flat_bytes(words)[1]
        )
        return to_binary_array(ids.view(np.uint8), bounds * ID_TYPE.itemsize)


def _build_byte_alphabet() -> list[str]:
    """Map printable bytes to their Latin-1 characters, and the rest to consecutive characters from U+0100."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _parse_merge_pairs(model: dict) -> list[list[str]]:
    return [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in model.get("merges", [])
    ]


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte = data[np.maximum(spaces - 1, 0)]
    second_prev_byte = data[np.maximum(spaces - 2, 0)]
    is_boundary[spaces] = np.where(
        prev_byte < 0x80,
        prev_byte > ord(" "),
        ~_MAY_PRECEDE_SPACE_END[second_prev_byte],
    )
    punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def read_byte_level_tokenizer(path: str) -> str:
    """Return a tokenizer file's JSON. Raise ValueError if the tokenizer cannot be applied word by word."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added = config.get("added_tokens", [])
    added_text = "".join(token["content"] for token in added)
    merged = list(map("".join, _parse_merge_pairs(model)))
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or any(
            model.get(x)
            for x in (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        )
        or not 0 < len(merged) == len(set(merged))
        or any(
            token["lstrip"] or token["rstrip"] or token["content"].isalpha()
            for token in added
        )
        or not added_text.isascii()
        or set(added_text) & set(" \n,.")
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return tokenizer_json


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize (doc_id, text) rows into pieces of at most `capacity` tokens: doc_id, piece, start, length and ids.

    `eos_token_id` is appended to every document, so a null or empty text yields a single-token piece. Only
    documents longer than `capacity` are split, and every piece after the first is full. `ids` contains
    little-endian 32-bit integers. Each row is processed in full and independently, so duplicate rows and null
    IDs are preserved. Empty input returns an empty result, and other columns are ignored.
    """
    prepare_cluster(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_byte_level_tokenizer(tokenizer_path)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or WordwiseTokenizer(tokenizer_broadcast.value)
            for rows in (
                batch[text_slice]
                for text_slice in iter_text_slices(batch["text"], VOCABULARY_BYTES)
            ):
                chunks = [
                    rows[text_slice] for text_slice in iter_text_slices(rows["text"])
                ]
                for chunk, (ids, offsets) in zip(
                    chunks,
                    tokenizer.encode([chunk["text"] for chunk in chunks]),
                    strict=True,
                ):
                    yield _pieces(
                        chunk["doc_id"],
                        np.insert(ids, offsets[1:], eos_token_id),
                        np.diff(offsets) + 1,
                        capacity,
                    )

    texts_df = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts_df.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // capacity)
    doc_index = segment_ids(n_pieces)
    piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    end = n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    length = np.minimum(end, capacity)
    packed_ids = to_binary_array(
        ids.view(np.uint8), lengths_to_offsets(length) * ID_TYPE.itemsize
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        end - length,
        length,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
