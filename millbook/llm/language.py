"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. An n-gram binds its letters: their vectors are rotated
by position, then multiplied element-wise. A text's profile bundles (sums) its n-gram vectors, and a language's
prototype bundles the profiles of its texts. Texts are classified by the nearest prototype by cosine similarity.

Edge cases: text that is null or has no letters is labelled `und` with score 0, as is every text if there are no
prototypes. Training ignores rows with no language or no letters, and duplicate rows are each counted. Ties go
to the language that sorts first. Texts are not truncated, ids are passed through unchanged, empty input produces
empty output, and other columns are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    posexplode,
    sort_array,
    struct,
)

from millbook.llm.arrays import splitmix64
from millbook.llm.corpus import sanitized_text
from millbook.llm.tasks import (
    to_code_points,
    prepare_cluster,
    make_text_udf,
    iter_text_slices,
)

UNDETERMINED = "und"
# Prototypes are collected to the driver and broadcast to every executor, so their number is limited.
MAX_LANGUAGES = 2_000

_SEPARATOR_CODE_POINT = ord(" ")
_TEXT_BATCH_SIZE = 128
_NGRAM_BATCH_SIZE = 512


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


@dataclass(frozen=True)
class ProfileSpace:
    """Case-insensitive text-to-vector encoder. Each run of non-letters collapses to a single separator."""

    dimensions: int = 2048
    gram_size: int = 3
    seed: int = 1

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Derive each code point's random vector from the seed, so no alphabet has to be stored or broadcast."""
        letter_seeds = splitmix64(code_points.astype(np.uint64) + (self.seed << 32))
        packed_bits = splitmix64(
            letter_seeds[:, None]
            + np.arange(-(-self.dimensions // 64), dtype=np.uint64)
        )
        return (
            np.unpackbits(
                packed_bits.view(np.uint8), axis=1, count=self.dimensions
            ).view(np.int8)
            * 2
            - 1
        )

    def bundle(self, texts: list[str], group_ids: np.ndarray) -> np.ndarray:
        """Return a matrix whose row i is the sum of the n-gram vectors of all texts in group i."""
        symbols, text_indices = _symbols(texts)
        ngram_starts = np.flatnonzero(
            text_indices[self.gram_size - 1 :]
            == text_indices[: max(len(text_indices) - self.gram_size + 1, 0)]
        )
        symbol_ids, alphabet = pd.factorize(symbols)
        ngram_ids = symbol_ids[ngram_starts]
        for offset in range(1, self.gram_size):
            ngram_ids = pd.factorize(
                ngram_ids * len(alphabet) + symbol_ids[ngram_starts + offset]
            )[0]

        # Bind each distinct n-gram once, then compute the frequency-weighted sum with a matrix product.
        num_ngrams = ngram_ids.max(initial=-1) + 1
        num_groups = group_ids.max() + 1
        start_by_ngram = np.zeros(num_ngrams, np.int64)
        start_by_ngram[ngram_ids] = ngram_starts
        occurrence_keys = np.sort(
            ngram_ids * num_groups + group_ids[text_indices[ngram_starts]]
        )
        vectors = self.letter_vectors(alphabet)
        rotated = [
            np.roll(vectors, self.gram_size - 1 - offset, axis=1)
            for offset in range(self.gram_size)
        ]
        sums = np.zeros((num_groups, self.dimensions))
        for start in range(0, num_ngrams, _NGRAM_BATCH_SIZE):
            positions = start_by_ngram[start : start + _NGRAM_BATCH_SIZE]
            ngram_vectors = rotated[0][symbol_ids[positions]]
            for offset in range(1, self.gram_size):
                ngram_vectors *= rotated[offset][symbol_ids[positions + offset]]
            counts = _count_in_range(
                occurrence_keys,
                start * num_groups,
                (start + len(positions)) * num_groups,
            )
            sums += counts.reshape(-1, num_groups).T.astype(
                np.float32
            ) @ ngram_vectors.astype(np.float32)
        return sums

    def profiles(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield profile matrices in small batches, with one row per text in input order."""
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE]
            yield self.bundle(batch, np.arange(len(batch)))


def _count_in_range(sorted_values: np.ndarray, low: int, high: int) -> np.ndarray:
    """Count occurrences of each integer in [low, high). Large alphabets have too many n-grams for one count table."""
    start, stop = np.searchsorted(sorted_values, [low, high])
    return np.bincount(sorted_values[start:stop] - low, minlength=high - low)


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points with one separator around each word, and each symbol's text index."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = to_code_points("".join(padded))
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
    )
    is_letter = _build_letter_mask()[code_points]
    keep_mask = np.ones(len(code_points), bool)
    keep_mask[1:] = (
        is_letter[1:] | is_letter[:-1] | (text_indices[1:] != text_indices[:-1])
    )
    return (
        np.where(is_letter, code_points, _SEPARATOR_CODE_POINT)[keep_mask],
        text_indices[keep_mask],
    )


@dataclass(frozen=True)
class LanguagePrototypes:
    """The learned languages in sorted order, each with a unit-length prototype vector."""

    space: ProfileSpace
    languages: tuple[str, ...]
    vectors: np.ndarray

    def nearest(self, texts: pa.Array) -> pa.StructArray:
        labels, scores = [], []
        for profiles in self.space.profiles(texts.to_pylist()):
            for norm, products in zip(
                np.linalg.norm(profiles, axis=1), profiles @ self.vectors.T, strict=True
            ):
                can_classify = norm > 0 and len(self.languages) > 0
                # Round so that floating-point error, which varies with the matrix shape, does not break ties.
                cosines = np.round(products / norm, 12) if can_classify else None
                labels.append(
                    self.languages[cosines.argmax()] if can_classify else UNDETERMINED
                )
                scores.append(
                    min(max(cosines.max(), 0.0), 1.0) if can_classify else 0.0
                )
        return pa.StructArray.from_arrays(
            [pa.array(labels), pa.array(scores, pa.float64())], ["lang_pred", "score"]
        )


def learn_prototypes(
    docs: DataFrame, space: ProfileSpace = ProfileSpace()
) -> LanguagePrototypes:
    """Aggregate (text, lang) rows into one prototype per language. Each task emits one partial sum per language."""
    prepare_cluster(docs.sparkSession)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                labels = batch["lang"][row_slice].dictionary_encode()
                sums = space.bundle(
                    batch["text"][row_slice].to_pylist(), labels.indices.to_numpy()
                )
                for language, vector in zip(
                    labels.dictionary.to_pylist(), sums.astype(np.int64), strict=True
                ):
                    totals[language] = totals.get(language, 0) + vector
        if totals:
            yield pa.record_batch(
                {"lang": list(totals), "vector": list(totals.values())}
            )

    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    lang_rows = (
        labelled.mapInArrow(compute_partial_sums, "lang string, vector array<long>")
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .where(exists("vector", lambda value: value != 0))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors = np.array([row.vector for row in lang_rows], np.float64).reshape(
        -1, space.dimensions
    )
    return LanguagePrototypes(
        space,
        tuple(row.lang for row in lang_rows),
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
    )


def identify_language(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Return (doc_id, lang_pred, score) per (doc_id, text) row. `score` is the cosine similarity, clipped to [0, 1]."""
    spark = docs.sparkSession
    prototypes_bc = spark.sparkContext.broadcast(prototypes)
    predict_udf = make_text_udf(
        spark,
        lambda texts: prototypes_bc.value.nearest(texts),
        "lang_pred string, score double",
    )
    return docs.select("doc_id", predict_udf(sanitized_text()).alias("nearest")).select(
        "doc_id", "nearest.*"
    )
