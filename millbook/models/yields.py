"""Predict batch yields as a basis for the manually maintained yield factors.

A ridge regression models the effects of plant, item attributes and batch size. Item ID has too high a cardinality
to be a feature, so each item is adjusted by its mean residual, shrunk toward zero for items with few batches.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from millbook.costing.unit_costs import ITEM_ORG
from millbook.manufacturing.batches import PRODUCT_LOT_KEY, get_batch_txns
from millbook.models.features import with_features
from millbook.operators.joins import join_skewed
from millbook.plans.scratch import materialize
from millbook.sources.tables import Tables

_ITEM_FEATURES = ("item_form", "item_type", "catalog_group", "process_category")

# Keep the feature vector small enough for the normal equation solver, which needs only one pass over the data.
_SLOTS = 512

# Shrinkage prior: an item's mean residual gets 50% weight at this many batches.
_PRIOR_BATCHES = 10


def build_yield_examples(tables: Tables) -> DataFrame:
    """Return each lot's latest sign-offs that have a positive planned size, with `actual_ratio` and item features."""
    sign_offs = get_batch_txns(tables, "BATCH COMP").withColumn(
        "product_lot", struct(*PRODUCT_LOT_KEY)
    )
    latest_ts = sign_offs.groupBy("product_lot").agg(
        expr("max(updated_ts) AS updated_ts")
    )
    latest_sign_offs = join_skewed(
        sign_offs.filter("batch_size > 0"),
        latest_ts,
        ["product_lot", "updated_ts"],
        "left_semi",
    )
    return join_skewed(
        latest_sign_offs, tables.org_items.select(*ITEM_ORG, *_ITEM_FEATURES), ITEM_ORG
    ).selectExpr(
        "txn_id",
        "batch_id",
        *ITEM_ORG,
        "txn_ts",
        *_ITEM_FEATURES,
        "ln(batch_size) AS log_size",
        "pow(ln(batch_size), 2) AS log_size_squared",
        "double(quantity) / double(batch_size) AS actual_ratio",
    )


def predict_yields(examples: DataFrame, train_before: date) -> DataFrame:
    """Fit the model and return the test set with `predicted_ratio` and the training mean as `baseline_ratio`.

    If the training set is empty, both default to 1, meaning the yield equals the planned size.
    """
    df = with_features(
        materialize(examples),
        ("org_id", *_ITEM_FEATURES),
        ("log_size", "log_size_squared"),
        _SLOTS,
    )
    train_df = df.filter(col("txn_ts") < train_before)
    test_df = df.filter(col("txn_ts") >= train_before)
    train_mean, has_variance = train_df.selectExpr(
        "avg(actual_ratio)", "min(actual_ratio) < max(actual_ratio)"
    ).first()
    test_df = test_df.withColumn(
        "baseline_ratio", lit(1.0 if train_mean is None else train_mean)
    )
    if not has_variance:
        return test_df.withColumn("predicted_ratio", col("baseline_ratio"))
    model = LinearRegression(
        labelCol="actual_ratio", regParam=1e-4, solver="normal"
    ).fit(train_df)
    item_effects = (
        model.transform(train_df)
        .groupBy("item_id")
        .agg(
            expr(
                f"sum(actual_ratio - prediction) / (count(*) + {_PRIOR_BATCHES}) AS item_effect"
            )
        )
    )
    scored = join_skewed(
        model.transform(test_df).drop("features"), item_effects, "item_id"
    )
    return scored.withColumn(
        "predicted_ratio", expr("prediction + coalesce(item_effect, 0)")
    )


def compute_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error of the model and of the training-mean baseline."""
    return predictions.selectExpr(
        "count(*) AS examples",
        "sqrt(avg(pow(predicted_ratio - actual_ratio, 2))) AS model_rmse",
        "sqrt(avg(pow(baseline_ratio - actual_ratio, 2))) AS baseline_rmse",
    )
