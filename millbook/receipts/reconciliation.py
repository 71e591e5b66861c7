"""Reconciliation of sent events with the host's import responses.

A header or line is rejected if it has an `import_error`. If the header is accepted, accepted lines stay imported
even when the event fails, so a retry sends only the rejected lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, when

from millbook.operators.joins import join_skewed
from millbook.receipts.errors import log_entries
from millbook.receipts.events import LINE_KEY, explode_lines, with_statuses
from millbook.sources.overlays import with_edits

# One row per host import error; line_pos 0 denotes the header. Setting `attempt` to that of the outbox row keeps a
# stale rejection from failing a resend. If `attempt` is null, the rejection applies to whichever attempt is in flight.
REJECTION_SCHEMA = "event_id bigint, line_pos int, import_error string, attempt int"

_HEADER_ERROR = "receipt_header.import_error"
_LINE_REJECTED = "exists(receipt_lines, line -> line.status <=> 'P' AND line.import_error IS NOT NULL)"
_EVENT_REJECTED = f"({_HEADER_ERROR} IS NOT NULL OR {_LINE_REJECTED} <=> true)"
_NEXT_ATTEMPTS = (
    f"IF(status = 'P' AND {_EVENT_REJECTED}, coalesce(attempts, 0) + 1, attempts)"
)


def with_rejections(events: DataFrame, rejections: DataFrame) -> DataFrame:
    """Merge the host's rejections into the sent events, deduplicated to one error per header or line."""
    in_flight = events.filter("status = 'P'").selectExpr(
        "event_id", "coalesce(attempts, 0) AS sent_attempt"
    )
    matched = join_skewed(rejections, in_flight, "event_id", "inner").filter(
        "attempt IS NULL OR attempt = sent_attempt"
    )
    return with_edits(
        events,
        matched.groupBy(*LINE_KEY).agg(expr("min(import_error) AS import_error")),
    )


def compute_import_outcomes(events: DataFrame) -> DataFrame:
    """Return `new_status` and `error` for each sent event (`line_pos` 0, with `attempts`) and each of its lines."""
    sent_events = events.filter("status = 'P'")
    receipt_num = "receipt_header.receipt_num"
    event_outcomes = sent_events.selectExpr(
        "event_id",
        "0 AS line_pos",
        f"IF({_EVENT_REJECTED}, 'E', 'I') AS new_status",
        f"{_NEXT_ATTEMPTS} AS attempts",
        f"{_HEADER_ERROR} AS error",
        "true AS was_sent",
        "receipt_header.record_id",
        receipt_num,
    )
    line_outcomes = (
        explode_lines(
            sent_events,
            ["record_id", "status", "import_error"],
            f"{_HEADER_ERROR} AS header_error",
            receipt_num,
        )
        .withColumn(
            "error",
            expr("IF(status = 'P', coalesce(import_error, header_error), NULL)"),
        )
        .selectExpr(
            *LINE_KEY,
            "CASE WHEN error IS NOT NULL THEN 'E' WHEN status = 'P' THEN 'I' ELSE status END AS new_status",
            "error",
            "status <=> 'P' AS was_sent",
            "record_id",
            "receipt_num",
        )
    )
    return event_outcomes.unionByName(line_outcomes, allowMissingColumns=True)


def apply_import_outcomes(events: DataFrame) -> DataFrame:
    """Return the sent events marked as imported or failed. Headers take their event's status, which retries require."""

    def get_line_status(line: Column, _position: Column) -> Column:
        is_rejected = isnotnull(coalesce(line["import_error"], col(_HEADER_ERROR)))
        return when(line["status"] == "P", when(is_rejected, "E").otherwise("I"))

    status = expr(f"IF({_EVENT_REJECTED}, 'E', 'I')")
    sent_events = events.filter("status = 'P'").withColumn(
        "attempts", expr(_NEXT_ATTEMPTS)
    )
    return with_statuses(sent_events, status, status, get_line_status)


def build_rejection_log(outcomes: DataFrame) -> DataFrame:
    """Convert the host's rejections to error log entries."""
    rejections = outcomes.filter("error IS NOT NULL").selectExpr(
        "*",
        "IF(line_pos = 0, 'HEADER', 'LINE') AS source",
        "array('REFUSED') AS errors",
    )
    return log_entries(rejections, "IMPORT", col("error"))
