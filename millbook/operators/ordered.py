"""Running totals, row numbers and ranks over groups of any size.

A standard window sorts each group in a single task. These operators range-partition the rows by sort
order instead. Each range is processed independently, then combined with an offset for the preceding
ranges, computed from one aggregate per range and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    lit,
    rank,
    spark_partition_id,
    struct,
)

from millbook.operators.joins import join_skewed
from millbook.plans.scratch import materialize

Order = Sequence[Column | str]
_RANGE_KEYS = ("_group", "_range")
_WORK_COLUMNS = (*_RANGE_KEYS, "_amount", "_earlier")


def _sum_preceding(window: WindowSpec) -> Column:
    return coalesce(
        F.sum("_amount").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return `df` with `_group` and `_range`, a window within each range, and a window across a group's ranges."""
    ranged_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both downstream readers the same ranges.
    # Wrapping the group keys in a struct makes the join null-safe.
    ranged_df = materialize(
        ranged_df.withColumn("_group", struct(*keys) if keys else lit(0))
    )
    return (
        ranged_df,
        Window.partitionBy(*_RANGE_KEYS).orderBy(*order_by),
        Window.partitionBy("_group").orderBy("_range"),
    )


def _with_range_offsets(
    df: DataFrame, keys: Sequence[str], order_by: Order, amount: Column
) -> tuple[DataFrame, WindowSpec]:
    """Return `df` with `_earlier` (the group's total over preceding ranges) and a window within each range."""
    ranged_df, range_window, group_window = _partition_by_range(
        df.withColumn("_amount", amount), keys, order_by
    )
    range_totals = ranged_df.groupBy(*_RANGE_KEYS).agg(
        F.sum("_amount").alias("_amount")
    )
    offsets = range_totals.select(
        *_RANGE_KEYS, _sum_preceding(group_window).alias("_earlier")
    )
    return join_skewed(ranged_df, offsets, _RANGE_KEYS, "inner"), range_window


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Replace each of `columns` with its running maximum within the group, including the current row."""
    ranged_df, range_window, group_window = _partition_by_range(df, keys, order_by)
    preceding, running = (
        w.rowsBetween(Window.unboundedPreceding, end)
        for w, end in ((group_window, -1), (range_window, 0))
    )
    range_max = ranged_df.groupBy(*_RANGE_KEYS).agg(
        *(F.max(c).alias(c) for c in columns)
    )
    prior_max = range_max.select(
        *_RANGE_KEYS,
        struct(*(F.max(c).over(preceding).alias(c) for c in columns)).alias("_earlier"),
    )
    max_exprs = {
        c: greatest(col("_earlier")[c], F.max(c).over(running)) for c in columns
    }
    return (
        join_skewed(ranged_df, prior_max, _RANGE_KEYS, "inner")
        .withColumns(max_exprs)
        .drop(*_WORK_COLUMNS)
    )


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `amount_col` over the preceding rows of the same group. `order_by` must have no ties."""
    ranged_df, range_window = _with_range_offsets(df, keys, order_by, col(amount_col))
    return ranged_df.withColumn(
        output_col, col("_earlier") + _sum_preceding(range_window)
    ).drop(*_WORK_COLUMNS)


def rank_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows that sort strictly before it.

    Ties share a rank. Without ties, this is equivalent to `row_number`.
    """
    ranged_df, range_window = _with_range_offsets(df, keys, order_by, lit(1))
    return ranged_df.withColumn(
        output_col, col("_earlier") + rank().over(range_window)
    ).drop(*_WORK_COLUMNS)


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort keys with nulls last, the convention for all reports."""
    return [asc_nulls_last(c) for c in columns]


def resolve_sort_order(
    sort_options: dict[str, Sequence[str]], sort_by: str
) -> list[Column]:
    """Return the sort keys for a report's `sort_by` parameter."""
    if sort_by not in sort_options:
        raise ValueError(
            f"Can't sort by {sort_by!r}; choose one of {', '.join(sort_options)}"
        )
    return nulls_last(*sort_options[sort_by])
