"""Parsing and formatting of legacy dates. Unparseable column values become null and never fail a job."""

from __future__ import annotations

import calendar
import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, upper

# English month abbreviations, independent of the locale.
MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

# Two-digit years below the pivot map to the 2000s, the rest to the 1900s.
CENTURY_PIVOT = 50


def parse_legacy_date(col_name: str) -> Column:
    """Parse the column as DD-MON-YYYY or DD-MON-YY, with a case-insensitive English month."""
    return expr(rf"""
        CASE WHEN {col_name} RLIKE r'^\d\d-[A-Za-z]{{3}}-(?!0000)(\d\d){{1,2}}\z' THEN try_cast(concat(
            CASE WHEN length({col_name}) = 11 THEN ''
                 WHEN substr({col_name}, 8) < '{CENTURY_PIVOT}' THEN '20' ELSE '19' END,
            substr({col_name}, 8), '-',
            find_in_set(upper(substr({col_name}, 4, 3)), '{",".join(MONTHS)}'), '-',
            substr({col_name}, 1, 2)) AS date) END
        """)


def parse_iso_date(col_name: str) -> Column:
    """Parse the column strictly as YYYY-MM-DD."""
    return expr(
        rf"IF({col_name} RLIKE r'^(?!0000)\d{{4}}-\d\d-\d\d\z', try_cast({col_name} AS date), NULL)"
    )


def format_month_label(date_col: Column | str) -> Column:
    """Format a date as a month label such as MAY-24."""
    return upper(date_format(date_col, "MMM-yy"))


def get_month_bounds(label: str) -> tuple[date, date]:
    """Return the first and last day of the month for a label such as MAY-24."""
    match = re.fullmatch(rf"({'|'.join(MONTHS)})-(\d\d)", label.upper())
    if match is None:
        raise ValueError(f"{label!r} is not a month written like MAY-24")
    month = MONTHS.index(match[1]) + 1
    year = int(match[2])
    year += 2000 if year < CENTURY_PIVOT else 1900
    return date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
