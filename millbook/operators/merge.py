"""Merge operations on immutable tables. Each function returns a new version of the table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer it is empty, so dependent operators are pruned."""
    return spark.createDataFrame([], schema).limit(0)


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], within: Column
) -> DataFrame:
    """Replace all target rows that match an update's key, and insert updates that have no match.

    Only target rows that satisfy `within` can be replaced. The rest of the table is not shuffled, nor are updates
    that are bucketed by the keys.
    """
    unmatched_df = target.filter(within).join(
        updates.select(*keys), list(keys), "left_anti"
    )
    return union_by_name(
        [target.filter(~within.eqNullSafe(True)), unmatched_df, updates]
    )


def append_new_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the incoming rows whose key is not already in `existing`."""
    return existing.unionByName(
        incoming.join(existing.select(*keys), list(keys), "left_anti")
    )
