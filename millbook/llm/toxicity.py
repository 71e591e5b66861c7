"""Toxicity scoring with positive-unlabelled (PU) learning. Training needs confirmed toxic texts but no clean labels.

The features, called cues, are word stems that are significantly stronger in the positive texts than in the corpus.
A logistic regression on their strengths is fitted by minimizing the non-negative risk from `pu_risk`. Every step uses
all rows. Tasks aggregate statistics and derivatives locally, and only these sums, whose size is fixed by the config,
are collected.

Edge cases: a null text is treated as empty and scores the same as any text without cues. Duplicate rows each count
and get the same score; only feature selection deduplicates near-identical texts. Ties between stems are broken by the
smaller hash. If either training set is empty, every score equals the prior. IDs may be null or duplicated, texts are
never truncated, empty input returns an empty result, and extra columns may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, split

from millbook.llm.arrays import lengths_to_offsets
from millbook.llm.corpus import sanitized_text
from millbook.llm.pu_risk import (
    NonNegativeRisk,
    Risk,
    compute_negative_class_loss,
    sigmoid,
)
from millbook.llm.stems import extract_all_stems, extract_vocabulary_stems
from millbook.llm.tasks import (
    prepare_cluster,
    sum_over_batches,
    make_text_udf,
    iter_text_slices,
)
from millbook.plans.scratch import materialize

_SHINGLE_WORDS = 5
_DENSE_ROWS = 2048
_MIN_PRIOR = 1e-6


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for feature selection and training.

    The top `candidates` stems by document frequency in the positive texts, each occurring in at least `least_texts`,
    are compared against the full corpus. Up to `cues` of them become features, provided the log-likelihood ratio of
    their overrepresentation exceeds `least_evidence`. The regularization `penalty` is divided by the square root of
    the number of positive texts, so it shrinks along with the sampling noise.
    """

    candidates: int = 200_000
    least_texts: int = 3
    cues: int = 512
    least_evidence: float = 3.0
    penalty: float = 0.005
    passes: int = 25


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model. `cues` holds stem hashes; `weights` holds one weight per cue, then the bias."""

    cues: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        matches = extract_vocabulary_stems(texts, pd.Index(self.cues))
        margins = np.bincount(
            matches.text, self.weights[matches.stem] * matches.strength, len(texts)
        )
        return pa.array(sigmoid(margins + self.weights[-1]))


def train_toxicity_model(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the `text` column of both DataFrames. `prior` is the fraction of unlabelled texts that are toxic.

    The positive texts should be representative of all toxic texts, and may also appear in the unlabelled set.
    """
    prepare_cluster(unlabelled_df.sparkSession)
    prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
    positive_df = materialize(positive_df.select(sanitized_text().alias("text")))
    unlabelled_df = unlabelled_df.select(sanitized_text().alias("text"))
    n_positive = positive_df.count()
    n_unlabelled = unlabelled_df.count()
    cues = (
        _select_features(positive_df, unlabelled_df, n_unlabelled, config)
        if n_positive and n_unlabelled
        else np.zeros(0, int)
    )
    if not len(cues):
        return ToxicityModel(cues, np.array([math.log(prior / (1 - prior))]))

    n_features = len(cues) + 1
    examples_df = _build_examples(positive_df, n_positive, cues).withColumn(
        "positive", lit(True)
    )
    examples_df = examples_df.unionByName(
        _build_examples(unlabelled_df, n_unlabelled, cues).withColumn(
            "positive", lit(False)
        )
    )
    examples_df = materialize(examples_df.hint("rebalance"))

    def compute_losses(weights: np.ndarray) -> tuple[Risk, Risk]:
        def compute_batch_losses(batch: pa.RecordBatch) -> np.ndarray:
            subsets = batch.filter(batch["positive"]), batch.filter(
                pc.invert(batch["positive"])
            )
            sums = (
                sum(
                    compute_negative_class_loss(*chunk, weights).flat()
                    for chunk in _iter_dense_batches(subset, n_features)
                )
                for subset in subsets
            )
            return np.concatenate(list(sums))

        positive_loss, unlabelled_loss = np.split(
            sum_over_batches(examples_df, compute_batch_losses), 2
        )
        return Risk.from_flat(positive_loss, n_features), Risk.from_flat(
            unlabelled_loss, n_features
        )

    def sum_weighted_features(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            sample_weights @ features
            for features, sample_weights in _iter_dense_batches(batch, n_features)
        )

    penalty = config.penalty * prior / math.sqrt(n_positive)
    risk = NonNegativeRisk(
        compute_losses,
        sum_over_batches(examples_df.where("positive"), sum_weighted_features),
        prior,
        penalty,
    )
    return ToxicityModel(cues, risk.minimum(config.passes))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and `score`, the estimated probability that the text is toxic, for each (doc_id, text) row."""
    return docs.select(
        "doc_id",
        make_text_udf(docs.sparkSession, model.scores, "double")(
            sanitized_text()
        ).alias("score"),
    )


def _deduplicate_by_minhash(df: DataFrame) -> DataFrame:
    """Keep one text per minimum shingle hash, so that words from a heavily duplicated text don't become features."""
    shingles = f"transform(words, (word, place) -> xxhash64(slice(words, place + 1, {_SHINGLE_WORDS})))"
    full_shingles = (
        f"slice({shingles}, 1, greatest(size(words) - {_SHINGLE_WORDS - 1}, 1))"
    )
    minhash_groups = df.withColumn("words", split("text", r"\s+")).groupBy(
        expr(f"array_min({full_shingles})")
    )
    return minhash_groups.agg(F.min("text").alias("text")).select("text")


def _select_features(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    n_unlabelled: int,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Return the hashes of the stems most significantly overrepresented in the positive texts."""

    def aggregate_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        ):
            extracted = extract_all_stems(texts)
            codes, stems = pd.factorize(extracted.stem)
            totals = np.bincount(codes), np.bincount(codes, extracted.strength).astype(
                np.float64
            )
            yield pa.record_batch([stems, *totals], ["stem", "texts", "strength"])

    deduplicated_df = materialize(_deduplicate_by_minhash(positive_df))
    candidates = (
        deduplicated_df.mapInArrow(
            aggregate_stems, "stem long, texts long, strength double"
        )
        .groupBy("stem")
        .agg(F.sum("texts").alias("texts"), F.sum("strength").alias("strength"))
        .where(col("texts") >= config.least_texts)
        .orderBy(desc("texts"), "stem")
        .limit(config.candidates)
        .toArrow()
    )
    stems = candidates["stem"].to_numpy()
    observed = candidates["strength"].to_numpy()
    if not len(stems):
        return stems
    vocabulary = unlabelled_df.sparkSession.sparkContext.broadcast(pd.Index(stems))

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        matches = (
            extract_vocabulary_stems(batch["text"][text_slice], vocabulary.value)
            for text_slice in iter_text_slices(batch["text"])
        )
        size = len(vocabulary.value)
        return sum(
            np.concatenate(
                [np.bincount(m.stem, m.strength**power, size) for power in (1, 2)]
            )
            for m in matches
        )

    # Smoothing: a stem missing from the corpus is treated as occurring once, at its mean positive-text strength.
    mean_strength = observed / candidates["texts"].to_numpy()
    total, sum_squares = np.split(sum_over_batches(unlabelled_df, compute_moments), 2)
    total, sum_squares = np.where(total > 0, total, mean_strength), np.where(
        total > 0, sum_squares, mean_strength**2
    )
    expected = total * deduplicated_df.count() / n_unlabelled
    # Poisson log-likelihood ratio (LLR), in units of the stem's typical strength.
    llr = (
        (observed * np.log(observed / expected) - observed + expected)
        * total
        / sum_squares
        * (observed > expected)
    )
    top_indices = np.lexsort((stems, -llr.round(6)))[: config.cues]
    return stems[top_indices[llr[top_indices] > config.least_evidence]]


def _build_examples(df: DataFrame, n_texts: int, cues: np.ndarray) -> DataFrame:
    """Return the distinct sparse (cue, strength) feature vectors, each with its fraction of the texts as `share`."""

    def extract_features(texts: pa.Array) -> pa.Array:
        matches = extract_vocabulary_stems(texts, pd.Index(cues))
        columns = [matches.stem.astype(np.int32), matches.strength.astype(np.float32)]
        offsets = lengths_to_offsets(
            np.bincount(matches.text, minlength=len(texts))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, ["cue", "strength"])
        )

    features = make_text_udf(
        df.sparkSession, extract_features, "array<struct<cue: int, strength: float>>"
    )(col("text"))
    return (
        df.select(features.alias("features"))
        .groupBy("features")
        .agg((count("*") / n_texts).alias("share"))
    )


def _iter_dense_batches(
    examples: pa.RecordBatch, n_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield size-bounded dense feature matrices with their sample weights.

    The last column is all ones, for the bias. At least one matrix is yielded, even for empty input.
    """
    for start in range(0, max(len(examples), 1), _DENSE_ROWS):
        batch = examples.slice(start, _DENSE_ROWS)
        cues, strengths = (
            column.to_numpy() for column in batch["features"].flatten().flatten()
        )
        features = np.zeros((len(batch), n_features))
        features[pc.list_parent_indices(batch["features"]).to_numpy(), cues] = strengths
        features[:, -1] = 1
        yield features, batch["share"].to_numpy()
