"""Manual corrections to receipt headers and lines that could not be sent as received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from millbook.receipts.events import LINE_KEY, PENDING_STATUSES, pending_lines

HEADER_FIELDS = ("vendor_num", "currency", "expected_date", "creation_date")
LINE_FIELDS = ("txn_date", "quantity", "uom")


def get_effective_fixes(
    events: DataFrame, fixes: DataFrame, applied_fixes: DataFrame
) -> DataFrame:
    """Return one row per pending header (`line_pos` 0) or line whose corrected values differ from `applied_fixes`.

    Each field takes the non-null value with the highest fix_id. Header fields set on a line, and line fields set
    on a header, are ignored.
    """
    headers = events.filter(
        f"status IN {PENDING_STATUSES} AND receipt_header.status IN {PENDING_STATUSES}"
    )
    pending_keys = headers.selectExpr("event_id", "0 AS line_pos").unionByName(
        pending_lines(events, [])
    )
    field_filters = dict.fromkeys(HEADER_FIELDS, "line_pos = 0") | dict.fromkeys(
        LINE_FIELDS, "line_pos <> 0"
    )
    latest_value_exprs = (
        expr(
            f"max_by({name}, fix_id) FILTER (WHERE {name} IS NOT NULL AND {condition}) AS {name}"
        )
        for name, condition in field_filters.items()
    )
    previous_values = applied_fixes.select(
        *LINE_KEY, struct(*field_filters).alias("before")
    )
    return (
        fixes.groupBy(*LINE_KEY)
        .agg(*latest_value_exprs)
        .join(pending_keys, list(LINE_KEY))
        .join(previous_values, list(LINE_KEY), "left")
        .withColumns({name: coalesce(name, f"before.{name}") for name in field_filters})
        .filter(" OR ".join(f"NOT {name} <=> before.{name}" for name in field_filters))
        .drop("before")
    )
