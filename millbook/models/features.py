"""Feature hashing into fixed-size vectors, regardless of supplier or category cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def with_features(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    num_features: int,
) -> DataFrame:
    """Add a hashed `features` vector. Nulls form their own category, and unseen categories need no special handling.

    Each categorical column is hashed twice, so two values stay distinguishable after a single hash collision.
    """
    salted_cols = {
        f"{name}_{salt}": expr(f"coalesce(string({name}), '')")
        for name in categorical_cols
        for salt in "ab"
    }
    hasher = FeatureHasher(
        inputCols=[*salted_cols, *numeric_cols],
        outputCol="features",
        numFeatures=num_features,
    )
    return hasher.transform(df.withColumns(salted_cols)).drop(*salted_cols)
