"""Predefined inventory queries. `output` sets the output path and defaults to a scratch folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from millbook.feeds.intake import prepare_drop_folders
from millbook.feeds.layouts import ONHAND
from millbook.feeds.parsing import FILE_ORDER
from millbook.functions.accounts import join_segments
from millbook.inventory import controls, jobs
from millbook.inventory.derivation import IS_NEW, derive_fields
from millbook.inventory.posting import POSTING_COLUMNS
from millbook.inventory.validation import (
    to_staging_rows,
    validate_new_rows,
    summarize_rejects_by_rule,
)
from millbook.operators.merge import union_by_name
from millbook.settings import BOOKS_DATE, RunContext
from millbook.sources.exports import (
    write_partitioned,
    write_extract,
    write_extract_once,
)
from millbook.sources.overlays import (
    STAGING_VALIDATION_RESULTS,
    apply_overlays,
    union_additions,
)
from millbook.sources.store import Store
from millbook.sources.tables import Data, Tables


def inventory_interface(
    spark: SparkSession,
    data: Data,
    *,
    reprocess: bool = False,
    run_date: date = BOOKS_DATE,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Precheck, validate and post new legacy stock movements; return the rows written to the host's outbox."""
    store = Store(spark, output)
    context = RunContext.of(run_id, run_date)
    result = store.execute(
        jobs.post_inventory, Tables.of(spark, data), context, reprocess=reprocess
    )
    return store.read(jobs.OUTBOX, written_by=result).select(*POSTING_COLUMNS)


def inventory_reprocess_errors(
    spark: SparkSession,
    data: Data,
    *,
    run_date: date = BOOKS_DATE,
    output: str | None = None,
) -> DataFrame:
    """Requeue failed staging and outbox rows, run the interface, and return each staging row's old and new status."""
    tables = Tables.of(spark, data)
    store = Store(spark, output)
    result = store.execute(
        jobs.post_inventory, tables, RunContext(run_date=run_date), reprocess=True
    )
    staging = union_additions(store, "inv_staging", tables.inv_staging)
    statuses = staging.select("source_header_id", "status_flag", "outbox")
    before = apply_overlays(store.as_of(result.version - 1), "inv_staging", statuses)
    validation_results = store.read(
        STAGING_VALIDATION_RESULTS.name, written_by=result
    ).select("source_header_id", "errors")
    after = apply_overlays(
        store, "inv_staging", before.selectExpr("*", "status_flag AS old_status")
    )
    return after.join(validation_results, "source_header_id", "left").selectExpr(
        "source_header_id",
        "old_status",
        "status_flag AS new_status",
        "errors",
        "outbox.process_flag AS outbox_flag",
    )


def inventory_run_extracts(
    spark: SparkSession,
    data: Data,
    *,
    reprocess: bool = True,
    after_request: int = 5165,
    run_date: date = BOOKS_DATE,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the nightly interface, then extract its rejects and the unprocessed outbox rows; return their union.

    Each non-empty extract is written as CSV under `extracts/<run version>` in the store.
    """
    tables = Tables.of(spark, data)
    store = Store(spark, output)
    result = store.execute(
        jobs.post_inventory,
        tables,
        RunContext.of(run_id, run_date),
        reprocess=reprocess,
    )
    rejects = store.read(jobs.ERRORS_TABLE, written_by=result)
    unprocessed = union_additions(store, "inv_staging", tables.inv_staging).filter(
        col("outbox.request_id") > after_request
    )
    extracts = controls.build_run_extracts(
        apply_overlays(store, "inv_staging", unprocessed), rejects, after_request
    )
    folder = store.root / f"extracts/{result.version:010d}"
    combined = union_by_name(
        write_extract_once(rows, folder / name.lower()).withColumn(
            "extract_name", lit(name)
        )
        for name, rows in extracts.items()
    )
    error_columns = (
        "error_codes",
        "error_description",
        "request_id",
        "process_flag",
        "error_text",
    )
    leading_columns = ("extract_name", "source_header_id", *error_columns)
    return combined.select(*leading_columns, *combined.drop(*leading_columns).columns)


def derive_inventory_fields(spark: SparkSession, data: Data) -> DataFrame:
    """Map the legacy codes of new staging rows to orgs, item, subinventories, type and account."""
    tables = Tables.of(spark, data)
    return derive_fields(
        tables.inv_staging.filter(IS_NEW), tables.setup, tables.org_items
    ).select(
        "source_header_id",
        "org_id",
        "dest_org_id",
        "item_id",
        "subinventory",
        "dest_subinventory",
        "type_code",
        "account_segments",
        "producing_org",
        "pallet",
        "batch_complete",
        "completion_date",
    )


def validate_inventory_txns(
    spark: SparkSession, data: Data, *, output: str | None = None
) -> DataFrame:
    """Validate each new staging row and return its status and every rule it fails.

    This is a dry run: accepted and rejected rows are written to separate partitions, and nothing is posted.
    """
    tables = Tables.of(spark, data)
    validated = write_partitioned(
        to_staging_rows(validate_new_rows(tables.inv_staging, tables)),
        output,
        by="status_flag",
    )
    return validated.selectExpr("source_header_id", "status_flag AS status", "errors")


def inventory_rejects_by_rule(spark: SparkSession, data: Data) -> DataFrame:
    """Count the new staging rows rejected by each rule per warehouse, to help prioritize fixes."""
    tables = Tables.of(spark, data)
    return summarize_rejects_by_rule(validate_new_rows(tables.inv_staging, tables))


def load_opening_balances(
    spark: SparkSession,
    data: Data,
    *,
    pattern: str | None = None,
    source: str | None = None,
    archive: str | None = None,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load opening stock balances from CSV files into the inventory outbox, without business validation.

    Files are read from `source` if given, otherwise from the lines logged in `feed_lines`.
    """
    tables = Tables.of(spark, data)
    store = Store(spark, output)
    file_options = prepare_drop_folders(
        tables, ONHAND, source=source, archive=archive
    ) | {"pattern": pattern}
    result = store.execute(
        jobs.load_opening_balances, tables, RunContext.of(run_id), **file_options
    )
    return store.read(jobs.OUTBOX, written_by=result).select(
        *FILE_ORDER,
        "source_header_id",
        "item_number",
        "org_id",
        "subinventory",
        expr("transaction_uom AS uom"),
        expr("CAST(transaction_date AS date) AS txn_date"),
        "quantity",
        "primary_qty",
        "type_id",
        join_segments().alias("account"),
        expr("lot_number AS lot"),
    )


def staging_error_extract(
    spark: SparkSession, data: Data, *, output: str | None = None
) -> DataFrame:
    """Write the rejected staging rows with their error messages to CSV, and return the extract."""
    return write_extract(
        controls.get_staging_errors(Tables.of(spark, data).inv_staging), output
    )


def outbox_error_extract(
    spark: SparkSession,
    data: Data,
    *,
    after_request: int = 5165,
    output: str | None = None,
) -> DataFrame:
    """Write the unprocessed outbox rows with a request ID above `after_request` to CSV, and return the extract."""
    return write_extract(
        controls.get_unprocessed_outbox_rows(
            Tables.of(spark, data).inv_staging, after_request
        ),
        output,
    )


def staging_resends(spark: SparkSession, data: Data) -> DataFrame:
    """Find legacy movements that were staged more than once and would be posted twice."""
    return controls.find_duplicate_movements(Tables.of(spark, data).inv_staging)


def staging_posting_reconciliation(spark: SparkSession, data: Data) -> DataFrame:
    """Check that every processed staging row was posted to the stock ledger exactly once, with a matching quantity."""
    tables = Tables.of(spark, data)
    return controls.reconcile_with_ledger(tables.inv_staging, tables.material_txns)
