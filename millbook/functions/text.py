"""String cleaning, concatenation and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    replace,
    rpad,
    sha2,
    struct,
    to_json,
)


def trim_to_null(col_name: str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return expr(f"nullif(trim({col_name}), '')")


def or_empty(value: Column | str) -> Column:
    """Cast a value to string, replacing null with the empty string."""
    column = col(value) if isinstance(value, str) else value
    return coalesce(column.cast("string"), lit(""))


def concat_null_as_empty(separator: str, *values: Column | str) -> Column:
    """Concatenate values, treating nulls as empty strings to keep the separators that `concat_ws` would drop."""
    return concat_ws(separator, *map(or_empty, values))


def format_fixed_width(widths: dict[str, int]) -> Column:
    """Concatenate the named columns, each right-padded or truncated to its width."""
    return concat(
        *(rpad(or_empty(col_name), width, " ") for col_name, width in widths.items())
    )


def quote_csv_field(value: Column | str) -> Column:
    """Wrap a CSV field in double quotes, escaping embedded quotes by doubling them."""
    quote = lit('"')
    return concat(quote, replace(or_empty(value), quote, lit('""')), quote)


def surrogate_key(*values: Column | str) -> Column:
    """Hash the values into a deterministic surrogate key that is stable across task retries and reruns."""
    return sha2(to_json(struct(*values)), 256)
