"""Tests for the toxicity classifier. All texts, including the insults, are synthetic."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millbook.llm import stems
from millbook.llm.pu_risk import NonNegativeRisk, compute_negative_class_loss, sigmoid
from millbook.llm.queries import document_toxicity
from millbook.llm.tasks import prepare_cluster, sum_over_batches
from millbook.llm.toxicity import (
    ToxicityTrainingConfig,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)


def random_toxic_text(rng):
    return " ".join(
        f"{random_text(rng, 12)} Grubnak{rng.choice(['', 's', 'ish', 'ery'])}!"
        for _ in range(4)
    )


def make_risk_estimator(positive, unlabelled, prior, penalty):
    def compute_losses(weights):
        return [
            compute_negative_class_loss(
                rows, np.full(len(rows), 1 / len(rows)), weights
            )
            for rows in (positive, unlabelled)
        ]

    return NonNegativeRisk(compute_losses, positive.mean(axis=0), prior, penalty)


def test_stem_strengths_match_prefix_count_reference():
    texts = [
        "Walk, walked; WALKER's walk-in x 42",
        "",
        "a a an",
        "Ünï über überall",
        random_text(random.Random(1), 300),
    ]
    actual = stems.extract_all_stems(pa.array(texts))
    for text_index, text in enumerate(texts):
        words = re.findall(r"\w+", text.lower())
        counts = Counter(
            stem
            for word in words
            for stem in {f"{word} "[:length] for length in range(4, 9)}
        )
        frequencies = np.array(sorted(counts.values())) / (
            len(words) + stems.PADDING_WORDS
        )
        expected = frequencies / (frequencies + stems.HALF_STRENGTH_SHARE)
        assert np.sort(actual.strength[actual.text == text_index]) == pytest.approx(
            expected
        )
    cjk_stems = stems.extract_all_stems(pa.array(["漢字ab", "字 漢 ab"]))
    assert set(cjk_stems.stem[cjk_stems.text == 0]) == set(
        cjk_stems.stem[cjk_stems.text == 1]
    )


def test_recovers_posterior_without_labelled_negatives():
    rng = np.random.default_rng(1)

    def sample_features(means):
        return np.column_stack((rng.normal(means), np.ones(len(means))))

    risk = make_risk_estimator(
        sample_features(np.full(40_000, 2.0)),
        sample_features(2.0 * (rng.random(200_000) < 0.3)),
        0.3,
        1e-6,
    )
    assert risk.minimum(30) == pytest.approx([2, np.log(0.3 / 0.7) - 2], abs=0.1)


def test_risk_resists_overfitting_and_derivatives_match_finite_differences():
    rng = np.random.default_rng(2)
    positive, unlabelled = (
        np.column_stack((rng.normal(size=(count, 30)), np.ones(count)))
        for count in (8, 300)
    )
    risk = make_risk_estimator(positive, unlabelled, 0.4, 1e-4)
    fitted_weights = risk.minimum(80)
    negative_class_losses = risk.losses(fitted_weights)
    assert (
        negative_class_losses[1].value - 0.4 * negative_class_losses[0].value > -0.05
        and risk.at(fitted_weights).value > 0
    )
    assert risk.at(10 * fitted_weights).value > risk.at(fitted_weights).value

    step = 1e-6 * rng.normal(size=31)
    eval_weights = fitted_weights * 0.9
    forward, centre, backward = (
        risk.at(eval_weights + sign * step) for sign in (1, 0, -1)
    )
    assert (forward.value - backward.value) / 2 == pytest.approx(
        centre.slope @ step, rel=1e-4
    )
    assert (forward.slope - backward.slope) / 2 == pytest.approx(
        centre.curvature @ step, rel=1e-3, abs=1e-11
    )
    assert sigmoid(np.array([-1e4, 0, 1e4])).tolist() == [0, 0.5, 1]


def test_sum_over_batches_covers_all_partitions_when_some_are_empty(spark):
    prepare_cluster(spark)
    total = sum_over_batches(
        spark.range(0, 3, 1, 5),
        lambda batch: np.arange(10_000) * batch["id"].to_numpy().sum(),
    )
    assert np.array_equal(total, 3 * np.arange(10_000))


def test_detects_unlabelled_toxic_texts_without_flagging_clean_edge_cases(spark):
    rng = random.Random(3)
    labelled_toxic = [random_toxic_text(rng) for _ in range(25)]
    unlabelled_toxic = [random_toxic_text(rng) for _ in range(35)]
    clean_texts = [random_text(rng, 50) for _ in range(230)] + EDGE_CASE_TEXTS
    corpus_df = with_conflicting_columns(
        documents(spark, labelled_toxic + unlabelled_toxic + clean_texts)
    )
    model = train_toxicity_model(
        with_conflicting_columns(documents(spark, [*labelled_toxic, None])),
        corpus_df,
        prior=0.2,
    )

    long_text = random_text(rng, 100_000)
    edge_cases = [
        (None, unlabelled_toxic[0]),
        (1, unlabelled_toxic[0]),
        (1, unlabelled_toxic[0]),
        (2, long_text),
        (3, f"{long_text} " + "grubnaks " * 20_000),
    ]
    scores = [
        row.score
        for row in score_toxicity(corpus_df, model).orderBy("doc_id").collect()
    ]
    assert min(scores[:60]) > 0.5 > max(scores[60:])
    row_counts = Counter(
        (row.doc_id, row.score)
        for row in score_toxicity(documents(spark, edge_cases), model).collect()
    )
    predictions = {
        (id_, score > 0.5, count) for (id_, score), count in row_counts.items()
    }
    assert predictions == {(None, True, 1), (1, True, 2), (2, False, 1), (3, True, 1)}


def test_near_duplicates_do_not_dominate_feature_selection(spark):
    rng = random.Random(4)
    boilerplate = " ".join(f"peculiar{i} x{i}y" for i in range(40))
    toxic_texts = [random_toxic_text(rng) for _ in range(20)] + [
        f"{boilerplate} grubnak {i}" for i in range(200)
    ]
    corpus_df = documents(
        spark, toxic_texts + [random_text(rng, 50) for _ in range(880)]
    )
    model = train_toxicity_model(
        documents(spark, toxic_texts),
        corpus_df,
        0.2,
        ToxicityTrainingConfig(cues=4, passes=2),
    )
    assert (
        set(model.cues) <= set(stems.extract_all_stems(pa.array(["grubnak"])).stem)
        and len(model.cues) == 4
    )


def test_scores_fall_back_to_prior_with_insufficient_training_data(spark):
    small_df = documents(spark, ["a few words", None])
    empty_df = documents(spark, [])
    for positive_df, unlabelled_df in [
        (empty_df, small_df),
        (small_df, empty_df),
        (small_df, small_df),
    ]:
        model = train_toxicity_model(positive_df, unlabelled_df, 0.25)
        assert [
            row.score for row in score_toxicity(small_df, model).collect()
        ] == pytest.approx([0.25, 0.25])
    assert score_toxicity(empty_df, model).isEmpty()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(medium_dir, "labels")
    }
    flipped_labels = [
        1 - toxic if is_held_out(doc_id) else toxic
        for doc_id, toxic in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")

    result_df = document_toxicity(spark, str(tmp_path))
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    actual = result_df.collect()
    assert len(actual) == len(read_sample_rows(medium_dir))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in actual
    )
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.predicted)
        for row in actual
        if row.held_out and row.doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[0, 0] / (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0.99
    )
