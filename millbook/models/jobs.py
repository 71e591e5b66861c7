"""Model training jobs. Each writes its test set predictions and evaluation metrics."""

from __future__ import annotations

from datetime import date

from millbook.models.receipt_risk import compute_auc, predict_risk, build_risk_examples
from millbook.models.yields import predict_yields, compute_rmse, build_yield_examples
from millbook.sources.store import Run

YIELD_PREDICTIONS = "yield_predictions"
YIELD_QUALITY = "yield_model_quality"
RECEIPT_RISKS = "receipt_risks"
RISK_QUALITY = "receipt_model_quality"


def learn_yields(run: Run, *, train_before: date) -> None:
    """Train the batch yield model on sign-offs before `train_before` and score the rest."""
    columns = (
        "txn_id",
        "batch_id",
        "item_id",
        "actual_ratio",
        "predicted_ratio",
        "baseline_ratio",
    )
    predictions = predict_yields(build_yield_examples(run.tables), train_before).select(
        *columns
    )
    predictions = run.replace(YIELD_PREDICTIONS, predictions).result()
    run.append(YIELD_QUALITY, run.stamp(compute_rmse(predictions)))


def learn_receipt_risk(run: Run, *, train_before: date) -> None:
    """Train the receipt failure model on events before `train_before` and score the rest."""
    predictions = predict_risk(
        build_risk_examples(run.tables.receipt_events), train_before
    )
    risks = run.replace(
        RECEIPT_RISKS, predictions.select("event_id", "failed", "risk")
    ).result()
    run.append(RISK_QUALITY, run.stamp(compute_auc(risks)))
