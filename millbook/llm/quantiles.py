"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a set of (bucket, n) rows per group key. Buckets grow geometrically, so a group has at most
a few thousand rows regardless of input size. Merging sums the counts, which makes every result
independent of partitioning, row order and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, log, struct, when

from millbook.operators.joins import join_skewed

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group from the non-negative values in `value_col`, ignoring nulls."""
    bucket = when(
        col(value_col) > 0, ceil(log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    ).otherwise(_ZERO_BUCKET)
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys`, for example across sources or days."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def compress_sketches(sketches: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Resample each group's sketch to `size` values at evenly spaced quantiles."""
    window = Window.partitionBy(*keys)
    cumulative_count = F.sum("n").over(window.orderBy("bucket"))
    scale = size / F.sum("n").over(window)
    scaled_count = F.round(cumulative_count * scale) - F.round(
        (cumulative_count - col("n")) * scale
    )
    return sketches.withColumn("n", scaled_count.cast("long")).filter("n > 0")


def merge_with_priors(
    sketches: DataFrame,
    keys: Sequence[str],
    priors: DataFrame,
    prior_keys: Sequence[str],
) -> DataFrame:
    """Merge sketches by `keys`, adding to each group the prior sketch that matches on `prior_keys`, a subset of `keys`."""
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*prior_keys).alias("scope")
    groups = sketches.select(*keys, join_key).distinct()
    group_priors = join_skewed(
        groups, priors.select(join_key, "bucket", "n"), "scope", "inner"
    )
    return merge(
        group_priors.drop("scope").unionByName(sketches.select(*keys, "bucket", "n")),
        keys,
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Return each group's value count `n` and one column per named quantile level."""
    window = Window.partitionBy(*keys)
    bucket_value = when(col("bucket") == _ZERO_BUCKET, 0.0).otherwise(
        F.pow(_BUCKET_GROWTH_FACTOR, "bucket") * 2 / (_BUCKET_GROWTH_FACTOR + 1)
    )
    cumulative_fraction = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(
        window
    )
    quantile_exprs = (
        F.min(when(col("reached") >= level, bucket_value)).alias(name)
        for name, level in levels.items()
    )
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *quantile_exprs)
    )
