"""Joins and lookups that handle key skew and avoid accidental fan-out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit

MAX_BROADCAST_PATTERNS = 500_000


def join_skewed(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `left`, which may have hot keys, to `right`, which may be of any size.

    Adaptive query execution (AQE) broadcasts `right` if it is small, and otherwise splits the skewed
    partitions of `left`. Splitting requires both sides to be read directly from a shuffle, which is not
    the case when `right` was just aggregated or joined on the same keys. Recomputing its join keys hides
    that partitioning from the optimizer and forces a new shuffle.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    recomputed_keys = {
        key: expr(f"CASE WHEN {key} IS NOT NULL THEN {key} END") for key in join_keys
    }
    return left.join(right.withColumns(recomputed_keys), join_keys, how)


def unique_value_or_null(column: str) -> Column:
    """Aggregate to the group's only distinct non-null value, or null if there are none or several."""
    return expr(f"IF(min({column}) = max({column}), min({column}), NULL)")


def build_unique_lookup(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a lookup table with one row per key, so that joining to it cannot fan out.

    `matches` counts the key's candidates. The other columns are null unless there is exactly one.
    """
    value_cols = [name for name in candidates.columns if name not in keys]
    return candidates.groupBy(*keys).agg(
        expr("count(*) AS matches"),
        *(
            expr(f"IF(count(*) = 1, any_value({name}), NULL) AS {name}")
            for name in value_cols
        ),
    )


def join_on_substring(
    df: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Inner join where `pattern_col` is a literal substring of `text_col` and the `on` columns are equal.

    Each text is exploded into its distinct substrings of every pattern length, which turns a nested
    loop join into an equi-join. A pattern that occurs more than once in a text matches only once.
    """
    lengths, num_patterns = patterns.selectExpr(
        f"collect_set(length({pattern_col}))", "count(*)"
    ).first()
    substrings = (
        df.withColumn("_width", explode(lit(sorted(lengths)).cast("array<int>")))
        .filter(f"_width <= length({text_col})")
        .withColumn(
            "_start", expr(f"explode(sequence(1, length({text_col}) - _width + 1))")
        )
        .withColumn(pattern_col, expr(f"substr({text_col}, _start, _width)"))
        .filter(f"_start = instr({text_col}, {pattern_col})")
        .drop("_width", "_start")
    )
    # Spark estimates the substrings' size from the rows before the explode, so without a hint it may broadcast them.
    patterns = (
        broadcast(patterns)
        if num_patterns <= MAX_BROADCAST_PATTERNS
        else patterns.hint("merge")
    )
    return join_skewed(substrings, patterns, [*on, pattern_col], "inner")
