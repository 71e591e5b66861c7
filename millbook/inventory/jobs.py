"""Inventory jobs. Run them with `Store.execute`."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from millbook.feeds.intake import DropFolderSnapshot
from millbook.feeds.layouts import ONHAND
from millbook.feeds.revisions import (
    ADDED,
    RESTORED,
    UNCHANGED,
    WITHDRAWN,
    with_outstanding_withdrawals,
)
from millbook.functions.filters import equal_to
from millbook.inventory.derivation import IS_NEW
from millbook.inventory.fixes import STAGING_FIX_SCHEMA, get_effective_staging_fixes
from millbook.inventory.posting import outbox_rows
from millbook.inventory.validation import (
    to_staging_rows,
    validate_new_rows,
    requeue_errors,
    prune_lookup_tables,
)
from millbook.plans.scratch import materialize
from millbook.sources.backlog import Backlog
from millbook.sources.overlays import (
    FAILED,
    REQUEUED_FAILURES,
    STAGING_FIXES,
    STAGING_VALIDATION_RESULTS,
)
from millbook.sources.store import MAIN, Run
from millbook.sources.tables import Tables

OUTBOX = "inventory_outbox"
ERRORS_TABLE = "inventory_errors"
ARCHIVE_TABLE = "inventory_archive"
OPENING_STAGING_TABLE = "opening_balance_staging"
OPENING_WITHDRAWALS_TABLE = "opening_balance_withdrawals"
OUTSTANDING_WITHDRAWALS_TABLE = "opening_balance_standing_withdrawals"
SETTLED_WITHDRAWALS_TABLE = "opening_balance_settled_withdrawals"

# Maps on-hand feed column names to outbox column names.
OPENING_TO_OUTBOX_COLUMNS = {
    "uom": "transaction_uom",
    "txn_date": "transaction_date",
    "lot": "lot_number",
}

# Why a row needs reprocessing: it failed validation (ERROR), or the host failed to post it from the outbox (FAILED).
_BACKLOG_REASON_EXPR = f"CASE WHEN status_flag = 'ERROR' THEN 'ERROR' WHEN outbox.process_flag = {FAILED} THEN 'FAILED' END"


def get_pending_staging_rows(backlog: Backlog, *reasons: str) -> DataFrame:
    """Return the new and failed rows from unprocessed files, plus backlog rows with one of the given reasons."""
    rows = backlog.unseen
    if backlog.last_kept and reasons:
        # Deduplicate: if a file was missing for a nightly run and then reappeared, its rows are in the backlog twice.
        backlog_rows = (
            backlog.waiting()
            .filter(col("waits_as").isin(*reasons))
            .dropDuplicates(["source_header_id"])
        )
        rows = rows.unionByName(backlog_rows.drop("waits_as"))
    is_pending = expr(f"{IS_NEW} OR {_BACKLOG_REASON_EXPR} IS NOT NULL")
    split = backlog.parted(
        rows,
        is_pending,
        lambda df: df.select("source_header_id", "status_flag", "outbox"),
    )
    return backlog.current(split.open.filter(split.key_range))


def post_inventory(run: Run, *, reprocess: bool = False) -> None:
    """Validate new staging rows and post the valid ones. With `reprocess`, requeue earlier failures first.

    The staging table is read incrementally: only files added or rewritten since the last run are scanned.
    """
    backlog = Backlog(run, "inv_staging", "source_header_id")
    staging = get_pending_staging_rows(
        backlog, *(("ERROR", "FAILED") if reprocess else ())
    )
    if reprocess:
        failures = staging.filter(col("outbox.process_flag") == FAILED).select(
            "source_header_id", "outbox.*"
        )
        REQUEUED_FAILURES.upsert(run, failures.drop("process_flag"))
        staging = requeue_errors(staging)
    # Skip pruning on the first run: it processes the full history, which references nearly every item.
    tables = (
        prune_lookup_tables(staging, run.tables) if backlog.last_kept else run.tables
    )
    validated = validate_and_post(run, staging, tables, archive=True)
    result_columns = (
        "source_header_id",
        "status_flag",
        "error_description",
        "errors",
        "1 AS judged",
    )
    STAGING_VALIDATION_RESULTS.upsert(
        run, to_staging_rows(validated).selectExpr(*result_columns)
    )
    run.replace(
        ERRORS_TABLE, run.stamp(get_rejected_rows(validated).drop("file_version"))
    )

    remaining = (
        get_rejected_rows(validated)
        if reprocess
        else to_staging_rows(validated).unionByName(
            staging.filter(f"NOT {IS_NEW}"), True
        )
    )
    remaining = remaining.select(
        *staging.columns, expr(f"{_BACKLOG_REASON_EXPR} AS waits_as")
    )
    backlog.keep(
        remaining.dropna(subset=["waits_as", "file_version"]),
        by=["waits_as"],
        instead=reprocess,
    )


def fix_staging(run: Run, *, fixes: str) -> None:
    """Apply manual fixes from a Parquet folder to rejected staging rows. The next reprocessing run validates them."""
    record_staging_fixes(
        run, fixes=run.store.spark.read.schema(STAGING_FIX_SCHEMA).parquet(fixes)
    )


def record_staging_fixes(run: Run, *, fixes: DataFrame) -> None:
    """Apply fixes as `fix_staging` does, from a DataFrame of fix_id, source_header_id and any fixable fields."""
    backlog = Backlog(run, "inv_staging", "source_header_id")
    rejected = get_pending_staging_rows(backlog, "ERROR").filter(
        "status_flag = 'ERROR'"
    )
    effective_fixes = get_effective_staging_fixes(
        rejected, fixes, STAGING_FIXES.read(run.store)
    )
    STAGING_FIXES.upsert(run, materialize(run.counted(effective_fixes, fixed="true")))


def load_opening_balances(
    run: Run,
    *,
    source: str,
    archive: str | None = None,
    pattern: str | None = None,
    reverse: bool = False,
) -> None:
    """Append new on-hand records to the outbox as is. Business validation is left to the host.

    Balances are additive, so only the changed records of a corrected file are sent. Records removed from the file are
    logged as withdrawn. With `reverse`, they are resent with the opposite sign. Otherwise the run ends with a warning
    and they remain outstanding until `settle_withdrawals` settles them or they reappear in their file. Restored records
    are not resent.
    """
    changes = DropFolderSnapshot(run, [ONHAND], source, archive, pattern).changes(
        ONHAND
    )
    changes = changes.drop("feed").withColumn("changed_in", lit(run.version))
    if (
        run.store.has(OUTSTANDING_WITHDRAWALS_TABLE)
        and not (outstanding := run.store.read(OUTSTANDING_WITHDRAWALS_TABLE)).isEmpty()
    ):
        changes = materialize(
            with_outstanding_withdrawals(changes, outstanding, ONHAND.fields)
        )
    is_withdrawn = col("change") == WITHDRAWN
    is_current_run = col("changed_in") == run.version
    run.replace(
        OUTSTANDING_WITHDRAWALS_TABLE,
        changes.filter(is_withdrawn & ~(is_current_run & lit(reverse))),
    )

    balances = run.stamp(changes.filter(is_current_run).drop("changed_in"))
    skipped_metrics = {
        "unchanged": f"change = '{UNCHANGED}'",
        "restored": f"change = '{RESTORED}'",
    }
    run.replace(
        OPENING_STAGING_TABLE,
        run.counted(balances.filter(~is_withdrawn), **skipped_metrics),
    )
    withdrawn = (
        balances.filter(is_withdrawn)
        .drop("change")
        .withColumn("reversed", lit(reverse))
    )
    run.append(
        OPENING_WITHDRAWALS_TABLE,
        run.counted(withdrawn, reversed="reversed", unreversed="NOT reversed"),
    )
    _append_balances_to_outbox(
        run,
        balances.filter(col("change").isin([ADDED, WITHDRAWN] if reverse else [ADDED])),
    )


def settle_withdrawals(
    run: Run, *, file_name: str | None = None, by_hand: bool = False
) -> None:
    """Reverse opening balances that were withdrawn but are still posted, optionally only those from `file_name`.

    Set `by_hand` if they were already reversed manually: the withdrawals are closed and nothing is sent.
    """
    if not run.store.has(OUTSTANDING_WITHDRAWALS_TABLE):
        return
    outstanding = run.store.read(OUTSTANDING_WITHDRAWALS_TABLE)
    file_filter = equal_to(file_name=file_name)
    run.replace(
        OUTSTANDING_WITHDRAWALS_TABLE,
        run.counted(outstanding.filter(~file_filter), standing="true"),
    )
    settled = run.stamp(outstanding.filter(file_filter).drop("changed_in"))
    audit_rows = settled.drop("change").withColumn("reversed", lit(not by_hand))
    run.append(
        SETTLED_WITHDRAWALS_TABLE,
        run.counted(audit_rows, reversed="reversed", closed="NOT reversed"),
    )
    if not by_hand:
        _append_balances_to_outbox(run, settled)


def _append_balances_to_outbox(run: Run, balances: DataFrame) -> None:
    is_withdrawn = col("change") == WITHDRAWN
    outbox_columns = {
        name: when(is_withdrawn, -col(name)).otherwise(col(name))
        for name in ("quantity", "primary_qty")
    }
    outbox_columns |= {
        "txn_date": col("txn_date").cast("timestamp_ntz"),
        "is_reversal": is_withdrawn,
    }
    run.append(
        OUTBOX,
        balances.withColumns(outbox_columns)
        .drop("change")
        .withColumnsRenamed(OPENING_TO_OUTBOX_COLUMNS),
    )


def archive_rows(run: Run, *, rows: DataFrame) -> None:
    """Archive rows under the run date. Each day has its own folders, so expiring old days needs no read or rewrite."""
    today = run.context.run_date
    retention_cutoff = today - timedelta(days=run.inputs.settings.archive_days)
    for day in run.store.scopes(ARCHIVE_TABLE) - {MAIN}:
        if date.fromisoformat(day) < retention_cutoff:
            run.drop(ARCHIVE_TABLE, day)
    run.append(
        ARCHIVE_TABLE,
        rows.withColumn("archived_on", lit(today)),
        scope=today.isoformat(),
    )


def adopt_archive(run: Run, *, rows: DataFrame) -> None:
    """Import externally archived rows, partitioned by `archived_on`. Rows with no date never expire."""
    run.append_by(ARCHIVE_TABLE, rows, "archived_on")


def validate_and_post(
    run: Run, staging: DataFrame, tables: Tables, archive: bool = False
) -> DataFrame:
    """Post and optionally archive the valid new rows, and record row counts. Return both valid and rejected rows."""
    metrics = {
        "total": "true",
        "valid": "status = 'PROCESSED'",
        "errors": "status = 'ERROR'",
    }
    validated = materialize(run.counted(validate_new_rows(staging, tables), **metrics))

    def post() -> None:
        outbox = run.stamp(
            outbox_rows(validated, run.tables.setup).withColumn(
                "posted_on", lit(run.context.run_date)
            )
        )
        run.append(OUTBOX, outbox)
        if archive:
            archive_rows(run, rows=outbox)

    run.start(post)
    return validated


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rejected rows with their original staging values, error codes and messages."""
    return to_staging_rows(validated.filter("status = 'ERROR'"))
