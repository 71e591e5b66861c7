"""Audit report for a receipt run: pass and fail results for validation and for the host import."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from millbook.functions.text import format_fixed_width
from millbook.operators.joins import join_skewed


def _compute_phase_totals(df: DataFrame, phase: str) -> DataFrame:
    """Aggregate rows with a `passed` flag and `events` and `lines` counts into one EVENT row and one LINE row."""
    totals = df.selectExpr(
        "sum(events) AS all_events",
        "sum(events) FILTER (WHERE passed) AS passed_events",
        "sum(lines) AS all_lines",
        "sum(lines) FILTER (WHERE passed) AS passed_lines",
    )
    unpivot_expr = "stack(2, 'EVENT', all_events, passed_events, 'LINE', all_lines, passed_lines) AS (unit, total, passed)"
    return (
        totals.fillna(0)
        .selectExpr(f"'{phase}' AS phase", unpivot_expr)
        .withColumn("failed", expr("total - passed"))
    )


def compute_audit_totals(
    validation_results: DataFrame, import_results: DataFrame
) -> DataFrame:
    """Count passed and failed events and lines per phase. In validation, a line inherits its event's result."""
    validated = validation_results.filter("selected").selectExpr(
        "accepted AS passed", "1 AS events", "pending_lines AS lines"
    )
    imported = import_results.filter("was_sent").selectExpr(
        "new_status = 'I' AS passed",
        "int(line_pos = 0) AS events",
        "int(line_pos > 0) AS lines",
    )
    return _compute_phase_totals(validated, "VALIDATION").unionByName(
        _compute_phase_totals(imported, "IMPORT")
    )


def get_imported_receipts(import_results: DataFrame, history: DataFrame) -> DataFrame:
    """Return the events that the host imported, each with the lowest receipt number it was posted under."""
    posted = history.groupBy(expr("legacy_receipt_num AS sent_as")).agg(
        expr("min(receipt_num) AS posted_receipt_num")
    )
    imported = import_results.filter("line_pos = 0 AND new_status = 'I'")
    return join_skewed(
        imported, posted.withColumnRenamed("sent_as", "receipt_num"), "receipt_num"
    ).select("event_id", "receipt_num", "posted_receipt_num")


def get_audit_successes(
    validation_results: DataFrame, import_results: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the events that passed each phase."""
    accepted = validation_results.filter("accepted").selectExpr(
        "'VALIDATION' AS phase", "event_id", "receipt_num"
    )
    imported = get_imported_receipts(import_results, history).withColumn(
        "phase", lit("IMPORT")
    )
    return accepted.unionByName(imported, allowMissingColumns=True)


def format_rejected_headers(events: DataFrame) -> DataFrame:
    """Format a fixed-width `report_line` for each header the host rejected. The error starts at position 129."""
    widths = {
        "event_id": 20,
        "receipt_header.vendor_num": 15,
        "receipt_header.receipt_num": 15,
        "receipt_header.shipment_ref": 68,
        "attempts": 10,
    }
    return events.filter(
        "status = 'P' AND receipt_header.import_error IS NOT NULL"
    ).select(
        "event_id",
        concat(format_fixed_width(widths), "receipt_header.import_error").alias(
            "report_line"
        ),
    )
