"""Aggregations shared across reports. All use map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, lit, struct, when


def aggregate_with_subtotals(
    df: DataFrame,
    level_col: str,
    levels: dict[object, Sequence[str]],
    measures: list[Column],
) -> DataFrame:
    """Aggregate at several levels in one pass. `levels` maps each label to its grouping keys.

    Grouping sets return no rows for empty input, so a placeholder row is added to guarantee a grand total.
    """
    keys = list(dict.fromkeys(key for group in levels.values() for key in group))
    grouping_ids = {
        label: sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in group
        )
        for label, group in levels.items()
    }
    label = coalesce(
        *(
            when(F.grouping_id() == grouping_id, lit(label))
            for label, grouping_id in grouping_ids.items()
        )
    )
    keep_group = bool_or("_real") | (F.grouping_id() == 2 ** len(keys) - 1)
    placeholder = df.sparkSession.range(0, 1, 1, 1).selectExpr("false AS _real")
    totals = (
        df.withColumn("_real", lit(True))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupingSets([list(group) for group in levels.values()], *keys)
        .agg(label.alias(level_col), keep_group.alias("_wanted"), *measures)
        .filter("_wanted")
    )
    return totals.select(
        level_col,
        *(name for name in totals.columns if name not in (level_col, "_wanted")),
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Column
) -> DataFrame:
    """Return the last row per key when sorted by `order_by`, with any `measures` aggregated over all rows for that key."""
    other_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *measures)
    ]
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    last_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_last"), *aggregates
    )
    return last_rows.select(*keys, "_last.*", *measures)
