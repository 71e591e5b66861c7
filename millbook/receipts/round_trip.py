"""End-to-end receipt interface cycle, with counts to verify that no line is imported twice.

The cycle reconciles in-flight events, sends new receipts, applies manual fixes and retries. After each send it
processes that run's rows in `host_refusals`. Each step is a separate run that starts from the state written by
the previous step, so a restart resumes at the interrupted step.

The cycle is stricter than the nightly jobs: an event is imported only when none of its lines is outstanding.
It also assumes the receiving history does not change during the cycle, so imported draws remain consumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    map_from_entries,
    try_element_at,
)

from millbook.functions.money import total
from millbook.operators.joins import join_skewed
from millbook.plans.scratch import materialize
from millbook.receipts import jobs
from millbook.receipts.backlog import OpenReceipts
from millbook.receipts.events import (
    HAS_LINES,
    IS_RECEIPT,
    LINE_KEY,
    ORDER_KEY,
    explode_lines,
    select_statuses,
    with_statuses,
)
from millbook.receipts.interface import Mode, Selection
from millbook.receipts.reconciliation import build_rejection_log
from millbook.receipts.resends import RESEND_KEY, keys_and_statuses
from millbook.settings import RunContext
from millbook.sources.overlays import RECEIPT_STATUSES, apply_overlays
from millbook.sources.store import Run, RunResult, Store
from millbook.sources.tables import Tables

SENT_LINES = "receipt_lines_answered"


def run_cycle(
    store: Store, tables: Tables, context: RunContext, attempt_limit: int = 5
) -> DataFrame:
    """Run all steps on receipts that have a header and lines, and return the result of `build_line_history`."""
    is_complete_receipt = f"{IS_RECEIPT} AND receipt_header IS NOT NULL AND {HAS_LINES}"
    tables = tables.restricted("receipt_events", is_complete_receipt)

    def send_and_reconcile(run_no: int, selection: Selection) -> None:
        step_context = context.step(str(run_no))
        send_result = store.execute(
            jobs.send_and_record, tables, step_context, selection=selection
        )
        store.execute(
            take_refusals, tables, step_context, sending=send_result, run_no=run_no
        )

    store.execute(jobs.reconcile_receipts, tables, context)
    send_and_reconcile(
        1, Selection(Mode.NEW, ignore_other_types=False, release_parked=False)
    )
    store.execute(jobs.fix_receipts, tables, context)
    send_and_reconcile(
        2, Selection(Mode.RETRY, attempt_limit, ignore_other_types=False)
    )
    events = apply_overlays(
        store, "receipt_events", keys_and_statuses(tables.receipt_events)
    )
    return build_line_history(events, store.read(SENT_LINES))


def take_refusals(run: Run, *, sending: RunResult, run_no: int) -> None:
    """Reconcile one run's sent lines: a line is imported unless the host rejected it or its header in that run."""
    rejections = run.tables.host_refusals.filter(col("run_no") == run_no)
    rejections = rejections.groupBy(*LINE_KEY).agg(F.min("import_error").alias("error"))
    outbox = run.store.read(jobs.LINE_OUTBOX, written_by=sending).filter(
        "NOT parent_type <=> 'RECEIVE'"
    )
    responses = (
        outbox.groupBy(*LINE_KEY)
        .agg(total("quantity", 3).alias("quantity"))
        .join(rejections, list(LINE_KEY), "left")
        .join(
            rejections.filter("line_pos = 0").selectExpr(
                "event_id", "error AS header_error"
            ),
            "event_id",
            "left",
        )
        .withColumn("imported", expr("error IS NULL AND header_error IS NULL"))
    )
    count_filters = {
        "sent_lines": "true",
        "imported_lines": "imported",
        "refused_lines": "NOT imported",
    }
    responses_future = run.append(
        SENT_LINES, run.counted(run.stamp(responses), **count_filters)
    )
    sent_events = OpenReceipts.in_status(
        run, ["P"], header=["record_id", "receipt_num"], lines=["record_id"]
    )
    responses = responses_future.result()
    statuses = run.counted(
        select_statuses(_apply_line_responses(sent_events, responses)),
        imported="status = 'I'",
        errors="status = 'E'",
    )

    # A rejected line has no imported draws; otherwise it would not have been pending.
    rejected_lines = responses.filter("NOT imported")
    run.replace(
        jobs.OPEN_DRAWS,
        run.store.read(jobs.OPEN_DRAWS).join(
            rejected_lines, list(LINE_KEY), "left_anti"
        ),
    )
    run.append(
        jobs.ERROR_LOG,
        run.stamp(
            build_rejection_log(_get_rejection_details(sent_events, rejected_lines))
        ),
    )
    RECEIPT_STATUSES.upsert(run, materialize(statuses))


def _apply_line_responses(sent_events: DataFrame, responses: DataFrame) -> DataFrame:
    """Update the sent events' statuses and attempt counts from the host's per-line responses."""
    status_entry = expr("struct(line_pos, IF(imported, 'I', 'E'))")
    status_maps = responses.groupBy("event_id").agg(
        map_from_entries(collect_list(status_entry)).alias("answers")
    )
    has_failed = "array_contains(receipt_lines.status, 'E') OR array_contains(map_values(answers), 'E')"
    events = sent_events.join(status_maps, "event_id", "left").withColumns(
        {
            "verdict": expr(f"IF({has_failed}, 'E', 'I')"),
            "attempts": expr(f"IF({has_failed}, coalesce(attempts, 0) + 1, attempts)"),
        }
    )

    def get_line_status(_line: Column, position: Column) -> Column:
        return try_element_at("answers", position)

    return with_statuses(events, col("verdict"), col("verdict"), get_line_status)


def _get_rejection_details(
    sent_events: DataFrame, rejected_lines: DataFrame
) -> DataFrame:
    """Return each rejected header and line with its `error`, record ID and receipt number."""
    header_errors = rejected_lines.selectExpr(
        "event_id", "0 AS line_pos", "header_error AS error"
    ).distinct()
    line_errors = rejected_lines.selectExpr(
        *LINE_KEY, "coalesce(error, header_error) AS error"
    )
    record_ids = "posexplode(array_prepend(receipt_lines.record_id, receipt_header.record_id)) AS (line_pos, record_id)"
    records = sent_events.selectExpr(
        "event_id", "receipt_header.receipt_num", record_ids
    )
    return header_errors.unionByName(line_errors).join(records, list(LINE_KEY))


def build_line_history(events: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each line's statuses, send and import totals, and the number of events that imported its resend key."""
    event_cols = ("status AS event_status", "attempts", "receipt_header.receipt_num")
    lines = materialize(explode_lines(events, [*ORDER_KEY, "status"], *event_cols))
    copy_counts = (
        lines.filter("status = 'I'")
        .groupBy(*RESEND_KEY)
        .agg(count_distinct("event_id").alias("imported_copies"))
    )
    line_totals = responses.groupBy(*LINE_KEY).agg(
        expr("int(count(*)) AS sends"),
        expr("int(count_if(imported)) AS imports"),
        total("IF(imported, quantity, NULL)", 3).alias("imported_qty"),
    )
    metric_cols = ("sends", "imports", "imported_qty", "imported_copies")
    return (
        join_skewed(
            lines.join(line_totals, list(LINE_KEY), "left"), copy_counts, RESEND_KEY
        )
        .selectExpr(
            *LINE_KEY, "event_status", "attempts", "status AS line_status", *metric_cols
        )
        .fillna(dict.fromkeys(metric_cols, 0))
    )
