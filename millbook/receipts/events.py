"""Receipt events and their statuses.

An event contains a header and an array of lines. The event, header and each line have a status: U new, E failed,
P sent to the host, I imported, L partially imported, G ignored. New and failed records are pending.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    isnotnull,
    struct,
    transform,
    when,
)

PENDING_STATUSES = ("U", "E")
RECEIVING_TYPES = ("RECEIVE", "DELIVER")

IS_RECEIPT = "event_type <=> 'RECEIPT'"
# Count a single nested field so that the Parquet reader can prune the others.
HAS_LINES = "coalesce(array_size(receipt_lines.status), 0) > 0"

LINE_KEY = ("event_id", "line_pos")
ORDER_KEY = ("po_num", "line_num", "shipment_num")


def prune_event_fields(
    events: DataFrame,
    header_fields: Sequence[str] = (),
    line_fields: Sequence[str] = (),
) -> DataFrame:
    """Prune the header and line structs to `status` and the given fields.

    Updating a status rebuilds every line with all its fields, so it is best to drop unused fields first.
    """
    header = struct(*(f"receipt_header.{name}" for name in (*header_fields, "status")))
    lines = arrays_zip(*(f"receipt_lines.{name}" for name in (*line_fields, "status")))
    pruned_cols = {
        "receipt_header": when(isnotnull("receipt_header"), header),
        "receipt_lines": lines,
    }
    return events.withColumns(pruned_cols)


def explode_lines(
    events: DataFrame, fields: Sequence[str], *event_columns: str
) -> DataFrame:
    """Return one row per line: `event_id`, 1-based `line_pos`, the given fields, and event-level SQL expressions.

    Zipping the fields before the explode lets the Parquet reader prune the others.
    """
    field_paths = ", ".join(f"receipt_lines.{field}" for field in fields)
    return (
        events.selectExpr(
            "event_id",
            *event_columns,
            f"posexplode(arrays_zip({field_paths})) AS (line_index, line)",
        )
        .selectExpr("*", "line_index + 1 AS line_pos", "line.*")
        .drop("line_index", "line")
    )


def pending_lines(
    events: DataFrame, fields: Sequence[str], *event_columns: str
) -> DataFrame:
    """Apply `explode_lines` to pending events and keep only their pending lines."""
    is_pending = f"status IN {PENDING_STATUSES}"
    return (
        explode_lines(events.filter(is_pending), [*fields, "status"], *event_columns)
        .filter(is_pending)
        .drop("status")
    )


def count_lines(condition: str) -> Column:
    """Count an event's lines that satisfy a SQL condition on `line.status` and `line.txn_type`."""
    lines = "arrays_zip(receipt_lines.status, receipt_lines.txn_type)"
    return expr(
        f"bigint(coalesce(array_size(filter({lines}, line -> {condition})), 0))"
    )


def with_statuses(
    events: DataFrame,
    event_status: Column,
    header_status: Column,
    line_status_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Update the event, header and line statuses. A null status keeps the existing value.

    `line_status_fn` receives each line and its 1-based position. Resending a record clears its previous `import_error`.
    """
    has_error_field = "import_error" in events.schema["receipt_header"].dataType.names

    def update_status(record: Column, status: Column) -> Column:
        updated_record = record.withField("status", coalesce(status, record["status"]))
        if not has_error_field:
            return updated_record
        return updated_record.withField(
            "import_error", when(~status.eqNullSafe("P"), record["import_error"])
        )

    # Compute the lines first, in a separate projection. Otherwise their lambda would see the updated event and header.
    lines = transform(
        "receipt_lines",
        lambda line, index: update_status(line, line_status_fn(line, index + 1)),
    )
    updated_cols = {
        "status": coalesce(event_status, col("status")),
        "receipt_header": update_status(col("receipt_header"), header_status),
        "receipt_lines": col("_lines"),
    }
    return events.withColumn("_lines", lines).withColumns(updated_cols).drop("_lines")


def select_statuses(events: DataFrame) -> DataFrame:
    """Select the columns the interface manages: the attempt count and the event, header and line statuses."""
    status_cols = (
        "receipt_header.status AS header_status",
        "receipt_lines.status AS line_statuses",
    )
    return events.selectExpr("event_id", "status", "attempts", *status_cols)
