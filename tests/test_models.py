from datetime import date, datetime

import pytest

from millbook import Tables
from millbook.models import jobs, queries
from tests.company import event, line, with_sequential_ids, collect_sorted_rows, txn

APRIL = datetime(2024, 4, 1)


def sign_off(quantity, **overrides):
    return txn(
        type_code="SIGNOFF",
        batch_id="B1",
        batch_size=100,
        quantity=quantity,
        **overrides
    )


def test_yield_model_beats_mean_baseline_on_holdout_batches(spark, medium_dir, store):
    store.execute(
        jobs.learn_yields, Tables(spark, medium_dir), train_before=date(2024, 6, 1)
    )
    predictions = store.read(jobs.YIELD_PREDICTIONS).collect()
    metrics = store.read(jobs.YIELD_QUALITY).first()
    squared_errors = [
        (row.predicted_ratio - row.actual_ratio) ** 2 for row in predictions
    ]
    assert metrics.examples == len(predictions) >= 500
    assert metrics.model_rmse == pytest.approx(
        (sum(squared_errors) / len(squared_errors)) ** 0.5
    )
    assert metrics.model_rmse <= 0.8 * metrics.baseline_rmse


@pytest.mark.parametrize(
    ("earlier", "expected"), [([], 1.0), ([90], 0.9), ([80, 90], 0.85)]
)
def test_unseen_item_falls_back_to_mean_with_little_training_data(
    spark, company_dir, earlier, expected
):
    training_txns = [sign_off(quantity, txn_ts=APRIL) for quantity in earlier]
    data_dir = company_dir(
        material_txns=with_sequential_ids(
            "txn_id", *training_txns, sign_off(5, item_id=404, org_id=404)
        )
    )
    assert collect_sorted_rows(
        queries.batch_yield_model(spark, data_dir), "predicted_ratio"
    ) == [(pytest.approx(expected),)]


def test_risk_model_meets_auc_threshold_on_holdout_events(spark, medium_dir, store):
    store.execute(
        jobs.learn_receipt_risk,
        Tables(spark, medium_dir),
        train_before=date(2024, 5, 1),
    )
    risks = store.read(jobs.RECEIPT_RISKS).collect()
    positive_scores, negative_scores = (
        [row.risk for row in risks if row.failed == label] for label in (True, False)
    )
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    auc = concordant_pairs / (len(positive_scores) * len(negative_scores))
    assert len(risks) >= 500 and all(0 <= row.risk <= 1 for row in risks)
    assert store.read(jobs.RISK_QUALITY).first().auc == pytest.approx(auc)
    assert auc >= 0.62


def test_risk_defaults_to_half_with_single_class_training_data(spark, company_dir):
    events = [event(1, line(), status="I", created_ts=APRIL), event(2, status="E")]
    assert collect_sorted_rows(
        queries.receipt_failure_model(spark, company_dir(receipt_events=events))
    ) == [(2, True, 0.5)]


def test_holdout_labels_do_not_leak_into_risk_scores(spark, company_dir):
    training_events = [
        event(1, line(), status="I", created_ts=APRIL),
        event(2, status="E", created_ts=APRIL),
    ]
    empty_fields = dict(receipt_header={}, receipt_lines=None, event_type=None)
    holdout_events = [
        event(3, status="I", **empty_fields),
        event(4, status="E", attempts=4, **empty_fields),
    ]
    risks = queries.receipt_failure_model(
        spark, company_dir(receipt_events=training_events + holdout_events)
    )
    [(first,), (second,)] = collect_sorted_rows(risks, "risk")
    assert 0 < first == second < 1
