"""Estimate the fraction of toxic texts in a corpus (the class prior) from positive and unlabelled data.

`train_toxicity_model` requires this prior. For any score threshold, the fraction of all texts above it is at least the
prior times the fraction of toxic texts above it, with equality if no clean text scores that high. The minimum ratio of
the two fractions therefore estimates the prior, after accounting for sampling error in small counts (best bin
estimation: Garg, Wu, Smola, Balakrishnan and Lipton, 2021).

Edge cases: null text is treated as empty, and duplicate rows are each counted. Texts are not truncated, and other
columns are ignored. The estimate is None if there are too few positive or unlabelled texts to form a holdout set.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, lit, pmod, xxhash64

from millbook.llm.corpus import sanitized_text
from millbook.llm.tasks import make_text_udf
from millbook.llm.toxicity import ToxicityTrainingConfig, train_toxicity_model

_NUM_BINS = 1000
# Probability that an empirical fraction falls outside its confidence bound.
_FAILURE_PROBABILITY = 0.1


def estimate_prior(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    guess: float = 0.1,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> float | None:
    """Estimate the fraction of unlabelled rows whose `text` is toxic. Overestimates when the classes overlap.

    Trains a model on half of each table with `guess` as its prior; the model only needs to rank the texts. Scores the
    holdout half so that memorization cannot bias the estimate. Duplicate texts fall in the same split. Only score
    histograms are collected to the driver.
    """
    is_holdout = pmod(xxhash64(sanitized_text()), lit(2)) == 0
    model = train_toxicity_model(
        positive_df.filter(~is_holdout),
        unlabelled_df.filter(~is_holdout),
        guess,
        config,
    )
    score = make_text_udf(unlabelled_df.sparkSession, model.scores, "double")(
        sanitized_text()
    )

    def collect_histogram(df: DataFrame) -> np.ndarray:
        bins = (
            df.filter(is_holdout)
            .select(floor(score * _NUM_BINS).alias("bin"))
            .groupBy("bin")
            .count()
            .toArrow()
        )
        return np.bincount(
            bins["bin"].to_numpy(), bins["count"].to_numpy(), _NUM_BINS + 1
        )

    return best_bin_ratio(
        collect_histogram(positive_df), collect_histogram(unlabelled_df)
    )


def best_bin_ratio(
    positive_hist: np.ndarray, unlabelled_hist: np.ndarray
) -> float | None:
    """Return the upper-tail ratio with the lowest upper confidence bound. Bins must be in ascending score order."""
    if not (positive_hist.sum() and unlabelled_hist.sum()):
        return None
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_hist, unlabelled_hist)
    )
    unlabelled_tail = unlabelled_tail[positive_tail > 0]
    positive_tail = positive_tail[positive_tail > 0]
    margin = sum(
        math.sqrt(math.log(4 / _FAILURE_PROBABILITY) / (2 * counts.sum()))
        for counts in (positive_hist, unlabelled_hist)
    )
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(unlabelled_tail[best_bin] / positive_tail[best_bin])
