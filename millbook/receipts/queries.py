"""Predefined receipt queries. `output` is the output path and defaults to a scratch directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from millbook.receipts.audit import get_imported_receipts, format_rejected_headers
from millbook.receipts.events import LINE_KEY, PENDING_STATUSES, pending_lines
from millbook.receipts.nights import simulate_nightly_retirement
from millbook.receipts.reconciliation import compute_import_outcomes
from millbook.receipts.round_trip import run_cycle
from millbook.settings import BOOKS_DATE, RunContext
from millbook.sources.exports import write_listing
from millbook.sources.overlays import apply_overlays
from millbook.sources.store import AUDIT_COLUMNS, Store
from millbook.sources.tables import Data, Tables


def receipt_round_trip(
    spark: SparkSession,
    data: Data,
    *,
    attempt_limit: int = 5,
    run_date: date = BOOKS_DATE,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Send new receipts, process rejections, apply fixes and retry, then report each line's import count."""
    return run_cycle(
        Store(spark, output),
        Tables.of(spark, data),
        RunContext.of(run_id, run_date),
        attempt_limit,
    )


def receipt_audit_listing(
    spark: SparkSession, data: Data, *, output: str | None = None
) -> DataFrame:
    """Write the headers rejected by the host as a fixed-width listing."""
    lines = format_rejected_headers(Tables.of(spark, data).receipt_events)
    write_listing(lines, output, ["event_id"], "report_line")
    return lines


def receipt_posted_numbers(spark: SparkSession, data: Data) -> DataFrame:
    """Return the sent receipts that the host imported, with their posted receipt numbers."""
    tables = Tables.of(spark, data)
    return get_imported_receipts(
        compute_import_outcomes(tables.receipt_events), tables.receipt_history
    )


def dedupe_receipts_nightly(
    spark: SparkSession,
    data: Data,
    *,
    run_date: date = BOOKS_DATE,
    runs: int = 3,
    days_apart: int = 30,
) -> DataFrame:
    """Deduplicate resends over several incremental runs; return each pending event's landing and retirement dates."""
    run_dates = sorted({run_date - timedelta(days=days_apart * i) for i in range(runs)})
    return simulate_nightly_retirement(Tables.of(spark, data).receipt_events, run_dates)
