"""Control reports for the inventory interface: errors, duplicates and ledger reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from millbook.functions.text import trim_to_null
from millbook.inventory.derivation import clean_text
from millbook.stock.layers import IN_TRANSIT

_IS_PROCESSED = "upper(status_flag) = 'PROCESSED'"


def get_staging_errors(staging: DataFrame) -> DataFrame:
    """Return the rejected rows with their error messages, for manual correction."""
    return clean_text(staging.filter("status_flag = 'ERROR'")).select(
        "source_header_id",
        "error_description",
        "source_code",
        "item_number",
        "transaction_quantity",
        "transaction_uom",
        "transaction_date",
        "reason_code",
        "transaction_code",
        "source_warehouse",
        "dest_warehouse",
        "legacy_type",
        "producing_org",
        "legacy_reason",
        "sending_warehouse",
        "receiving_warehouse",
        "pallet",
    )


def get_unprocessed_outbox_rows(staging: DataFrame, after_request: int) -> DataFrame:
    """Return the rows still in the host's outbox with a request ID above `after_request`, whether failed or not."""
    unprocessed = staging.filter(col("outbox.request_id") > after_request)
    return clean_text(
        unprocessed.select(
            "source_header_id",
            "outbox.*",
            "item_segment1",
            "transaction_quantity",
            "transaction_date",
        )
    )


def build_run_extracts(
    staging: DataFrame, rejects: DataFrame, after_request: int
) -> dict[str, DataFrame]:
    """Build the two post-run extracts, keyed by name: the run's rejects and the rows still in the host's outbox."""
    movement_cols = (
        "item_segment1",
        "transaction_quantity",
        "transaction_uom",
        "transaction_date",
        "transaction_reference",
        "lot_number",
        "reason_code",
        "transaction_code",
        "source_warehouse",
        "dest_warehouse",
    )
    staging_errors = ("array_join(errors, ';') AS error_codes", "error_description")
    host_errors = (
        "outbox.error_code AS error_codes",
        "outbox.request_id",
        "outbox.process_flag",
        "outbox.error_text",
    )
    unprocessed = staging.filter(col("outbox.request_id") > after_request)
    return {
        "STAGING": clean_text(
            rejects.selectExpr("source_header_id", *staging_errors, *movement_cols)
        ),
        "OUTBOX": clean_text(
            unprocessed.selectExpr("source_header_id", *host_errors, *movement_cols)
        ),
    }


def find_duplicate_movements(staging: DataFrame) -> DataFrame:
    """Find movements that their source sent under multiple IDs. `conflicting` means that the quantities differ."""
    return (
        staging.withColumn("source_code", trim_to_null("source_code"))
        .filter("source_code IS NOT NULL AND source_line_id IS NOT NULL")
        .groupBy("source_code", "source_line_id")
        .agg(
            expr("count(*) AS copies"),
            expr("min(source_header_id) AS first_id"),
            expr("max(source_header_id) AS last_id"),
            expr(f"count_if({_IS_PROCESSED}) AS processed"),
            expr(
                "min(transaction_quantity) <> max(transaction_quantity) AS conflicting"
            ),
        )
        .filter("copies > 1")
    )


def reconcile_with_ledger(staging: DataFrame, txns: DataFrame) -> DataFrame:
    """Check that each processed row was posted exactly once with its quantity, and that each posting was staged."""
    staged = staging.filter(_IS_PROCESSED).selectExpr(
        "source_header_id",
        "IF(trim(transaction_code) = 'D', -transaction_quantity, transaction_quantity) AS staged_qty",
        "outbox IS NOT NULL AS in_outbox",
    )
    is_main_leg = f"NOT subinventory <=> '{IN_TRANSIT}'"
    posted = (
        txns.filter("source_header_id IS NOT NULL")
        .groupBy("source_header_id")
        .agg(
            expr(f"count_if({is_main_leg}) AS postings"),
            expr(
                f"CAST(sum(IF({is_main_leg}, quantity, NULL)) AS decimal(38,3)) AS posted_qty"
            ),
        )
    )
    status_expr = """
        CASE WHEN in_outbox IS NULL THEN 'NOT_STAGED'
             WHEN postings = 0 THEN IF(in_outbox, 'IN_OUTBOX', 'LOST')
             WHEN postings > 1 THEN 'POSTED_TWICE'
             WHEN posted_qty <> staged_qty THEN 'QTY_DIFFERS'
             ELSE 'OK' END"""
    return (
        staged.join(posted, "source_header_id", "full")
        .fillna({"postings": 0})
        .selectExpr(
            "source_header_id",
            "staged_qty",
            "postings",
            "posted_qty",
            f"{status_expr} AS verdict",
        )
    )
