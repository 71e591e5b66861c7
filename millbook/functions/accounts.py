"""Parsing and formatting of eight-segment ledger accounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, expr, isnotnull, split, when

SEGMENTS = tuple(f"segment{number}" for number in range(1, 9))


def split_account(account: Column | str) -> Column:
    """Split a dot-separated account into at most eight non-empty segments."""
    return F.slice(array_remove(split(account, r"\."), ""), 1, len(SEGMENTS))


def join_segments(prefix: str = "") -> Column:
    """Concatenate the columns segment1 to segment8 with dots, treating nulls as empty strings."""
    segment_exprs = ", ".join(
        f"coalesce({prefix}{segment}, '')" for segment in SEGMENTS
    )
    return expr(f"concat_ws('.', {segment_exprs})")


def format_account(col_name: str = "account") -> Column:
    """Format an account struct as a dot-separated string, or return null for a null account."""
    return when(isnotnull(col_name), join_segments(f"{col_name}."))
