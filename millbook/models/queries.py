"""Predefined model queries. `output` is the store path, where evaluation metrics are also written."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millbook.models import jobs
from millbook.sources.store import Store
from millbook.sources.tables import Data, Tables


def batch_yield_model(
    spark: SparkSession,
    data: Data,
    *,
    train_before: date = date(2024, 6, 1),
    output: str | None = None,
) -> DataFrame:
    """Train the batch yield model and return the actual and predicted ratio for each sign-off in the test set."""
    store = Store(spark, output)
    store.execute(jobs.learn_yields, Tables.of(spark, data), train_before=train_before)
    return store.read(jobs.YIELD_PREDICTIONS).drop("baseline_ratio")


def receipt_failure_model(
    spark: SparkSession,
    data: Data,
    *,
    train_before: date = date(2024, 5, 1),
    output: str | None = None,
) -> DataFrame:
    """Train the receipt failure model and return the risk score and outcome for each event in the test set."""
    store = Store(spark, output)
    store.execute(
        jobs.learn_receipt_risk, Tables.of(spark, data), train_before=train_before
    )
    return store.read(jobs.RECEIPT_RISKS)
