import numpy as np
import pytest

from millbook.llm.class_prior import best_bin_ratio, estimate_prior
from millbook.llm.corpus import read_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize("prior", [0, 0.05, 0.3, 1])
def test_recovers_prior_of_known_mixture(prior):
    rng = np.random.default_rng(1)
    bins = np.linspace(-8, 12, 200)
    positive = rng.normal(4, size=20_000)
    unlabelled = rng.normal(4 * (rng.random(100_000) < prior))
    estimate = best_bin_ratio(
        np.histogram(positive, bins)[0], np.histogram(unlabelled, bins)[0]
    )
    assert estimate == pytest.approx(prior, abs=0.01)


def test_estimate_is_none_when_either_input_is_empty(spark):
    edge_case_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    empty_df = documents(spark, [])
    assert (
        estimate_prior(empty_df, edge_case_df) is None
        and estimate_prior(edge_case_df, empty_df) is None
    )


def test_estimate_approximates_labelled_positive_rate(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    labels_df = read_table(spark, medium_dir, "labels")
    positive_df = docs_df.join(labels_df.filter("toxic = 1"), "doc_id", "left_semi")
    positive_rate = np.mean(
        [row["toxic"] for row in read_sample_rows(medium_dir, "labels")]
    )
    assert estimate_prior(positive_df, docs_df, guess=0.3) == pytest.approx(
        positive_rate, abs=0.02
    )
