"""Predicates for optional report parameters.

Omitted parameters add nothing to the query plan. The others compare the column directly with a
literal, so that the predicate is pushed down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def equal_to(**filters: object) -> Column:
    """Match rows where each named column equals its value. None matches any value."""
    return _all_of(
        col(col_name) == value
        for col_name, value in filters.items()
        if value is not None
    )


def in_range(col_name: str, low: object = None, high: object = None) -> Column:
    """Match rows where the column is between two inclusive bounds. None means unbounded."""
    conditions = []
    if low is not None:
        conditions.append(col(col_name) >= low)
    if high is not None:
        conditions.append(col(col_name) <= high)
    return _all_of(conditions)


def in_date_range(
    col_name: str, start_date: date | None = None, end_date: date | None = None
) -> Column:
    """Match timestamps from `start_date` through `end_date`, including the whole last day."""
    condition = in_range(col_name, low=start_date)
    return (
        condition
        if end_date is None
        else condition & (col(col_name) < end_date + timedelta(days=1))
    )


def is_effective_on(as_of_date: date) -> Column:
    """Match enabled rows whose date range includes `as_of_date`. A null start or end date means unbounded."""
    as_of = lit(as_of_date)
    is_in_range = as_of.between(
        coalesce("start_date", as_of), coalesce("end_date", as_of)
    )
    return expr("enabled = 'Y'") & is_in_range
