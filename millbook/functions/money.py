"""Exact decimal arithmetic and number formatting.

Spark reduces the scale when a result's precision would exceed 38 digits. These helpers keep operand
precision low enough to avoid that loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, format_number, lit, regexp_replace

QUANTITY = "decimal(18,3)"
MONEY = "decimal(18,6)"


def total(amount: str, scale: int) -> Column:
    """Sum a SQL expression, ignoring nulls. Return 0 if there are no non-null values."""
    return expr(f"CAST(coalesce(sum({amount}), 0) AS decimal(38,{scale}))")


def extended_cost(quantity: str, unit_cost: str) -> Column:
    """Multiply a summed quantity by a unit cost, preserving all nine decimal places.

    The integer and fractional parts are multiplied separately because the direct product would be rounded
    to six decimal places. The result has precision 37, so two results can still be added exactly.
    """
    fraction = f"CAST(({quantity}) % 1 AS decimal(3,3))"
    integer_part = f"CAST(({quantity}) - {fraction} AS decimal(35,0))"
    cost = f"CAST({unit_cost} AS decimal(19,6))"
    return expr(
        f"CAST(CAST({integer_part} * {cost} AS decimal(37,9)) + {fraction} * {cost} AS decimal(37,9))"
    )


def format_thousands(amount: Column | str, decimals: int) -> Column:
    """Format a number with thousands separators and no leading zero: 1,234.50 or .25."""
    return regexp_replace(
        format_number(F.round(amount, decimals), decimals), r"^(-?)0\.", "$1."
    )


def format_dollars(amount: Column | str, decimals: int) -> Column:
    """Format a signed number with a leading dollar sign and thousands separators: $-1,234.50 or $0.25."""
    return concat(lit("$"), format_number(F.round(amount, decimals), decimals))
