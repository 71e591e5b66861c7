"""Predict receipt event failures using only sender-supplied fields as features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, log1p, signum

from millbook.functions.dates import parse_legacy_date
from millbook.models.features import with_features
from millbook.operators.ordered import with_exclusive_running_sum
from millbook.plans.scratch import materialize
from millbook.receipts.events import count_lines

_CATEGORIES = ("event_type", "vendor_num", "currency")
_NUMBERS = ("log_lines", "has_correction", "has_untyped_line", "has_bad_date")
_SLOTS = 2**14

# L2 regularization strength. Divided by the training set size, so the penalty weakens as the data grows.
_PRIOR_STRENGTH = 4.0


def build_risk_examples(events: DataFrame) -> DataFrame:
    """Return the `failed` label and feature columns for events with a known outcome."""
    labeled_events = events.filter(
        "status IN ('I', 'E') AND receipt_header IS NOT NULL AND created_ts IS NOT NULL"
    )
    return labeled_events.select(
        "event_id",
        "created_ts",
        expr("status = 'E' AS failed"),
        "event_type",
        "receipt_header.vendor_num",
        "receipt_header.currency",
        log1p(count_lines("true")).alias("log_lines"),
        signum(count_lines("line.txn_type = 'CORRECT'")).alias("has_correction"),
        signum(count_lines("line.txn_type IS NULL")).alias("has_untyped_line"),
        parse_legacy_date("receipt_header.expected_date")
        .isNull()
        .cast("double")
        .alias("has_bad_date"),
    )


def predict_risk(examples: DataFrame, train_before: date) -> DataFrame:
    """Fit a logistic regression and return the test set with `risk`, which is 0.5 if training lacks either class.

    Examples with identical features and label are aggregated into one weighted row, so each optimizer
    iteration scans only the distinct combinations instead of every event.
    """
    train_df = examples.filter(col("created_ts") < train_before)
    test_df = examples.filter(col("created_ts") >= train_before)
    grouped = train_df.groupBy(*_CATEGORIES, *_NUMBERS, expr("double(failed) AS label"))
    # Use a new session: a fitted model is serialized to executors with its session, which fails if that session has observed metrics.
    weighted_df = materialize(
        grouped.agg(expr("count(*) AS weight")), examples.sparkSession.newSession()
    )
    train_count, has_both_classes = weighted_df.selectExpr(
        "sum(weight)", "min(label) < max(label)"
    ).first()
    if not has_both_classes:
        return test_df.withColumn("risk", lit(0.5))
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_STRENGTH / train_count,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    model = estimator.fit(with_features(weighted_df, _CATEGORIES, _NUMBERS, _SLOTS))
    scored = model.transform(with_features(test_df, _CATEGORIES, _NUMBERS, _SLOTS))
    return scored.withColumn("risk", vector_to_array("probability")[1])


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the exact ROC `auc`: the probability that a failed event outranks an imported one (ties count half)."""
    counts_by_risk = predictions.groupBy("risk").agg(
        expr("double(count_if(failed)) AS failures"),
        expr("double(count_if(NOT failed)) AS successes"),
    )
    return with_exclusive_running_sum(
        counts_by_risk, [], ["risk"], "successes", "outranked"
    ).selectExpr(
        "bigint(coalesce(sum(failures + successes), 0)) AS examples",
        "try_divide(sum(failures * (outranked + successes / 2)), sum(failures) * sum(successes)) AS auc",
    )
