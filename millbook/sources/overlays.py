"""Job-owned changes to the input tables, and the overlays that apply them at read time.

Upstream systems and users keep appending to and correcting the input, so it is never copied. A job stores
only its own changes, such as a status or a posted cost, keyed by the affected row. `Store.current` applies
these records to the current input. Every field that a job doesn't own is read from the input.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from millbook.functions.filters import equal_to
from millbook.functions.money import MONEY, QUANTITY
from millbook.operators.aggregates import last_per_key
from millbook.operators.merge import append_new_keys, upsert
from millbook.sources.keyed import KeyedTable
from millbook.sources.schemas import FIXABLE_STAGING_FIELDS, SCHEMAS

if TYPE_CHECKING:
    from millbook.sources.store import Store

# Values of the host system's outbox process_flag.
WAITING, FAILED = 1, 3

# Column values shared by all posted costs: an active process cost at level 0.
POSTING_SLOT = {"cost_kind": "PROCESS", "cost_level": 0, "delete_mark": 0}

_LINE_KEY = ("event_id", "line_pos")
_RESOURCE_KEY = ("oprn_no", "activity", "resource_code")


class AppendOverlay(NamedTuple):
    """A plain store table whose rows are appended to an input table, unless their key already exists there."""

    name: str
    keys: tuple[str, ...]


ADMITTED_ROWS = AppendOverlay("staging_admitted", ("source_header_id",))
STAGING_VALIDATION_RESULTS = KeyedTable(
    "staging_verdicts",
    ("source_header_id",),
    "source_header_id bigint, status_flag string, error_description string, errors array<string>, judged int",
    lambda rows: last_per_key(
        rows, ["source_header_id"], ["revision"], judged=F.sum("judged").cast("int")
    ),
)
STAGING_FIXES = KeyedTable(
    "staging_fixes",
    ("source_header_id",),
    f"source_header_id bigint, {FIXABLE_STAGING_FIELDS}",
)
REQUEUED_FAILURES = KeyedTable(
    "requeued_failures",
    ("source_header_id",),
    "source_header_id bigint, request_id bigint, error_code string, error_text string",
)
RECEIPT_STATUSES = KeyedTable(
    "receipt_statuses",
    ("event_id",),
    "event_id bigint, status string, attempts int, header_status string, line_statuses array<string>",
)
STALE_REJECTIONS = KeyedTable(
    "receipt_old_refusals",
    ("event_id",),
    "event_id bigint, header_error string, line_errors array<string>",
)
BACKFILLS = KeyedTable(
    "receipt_backfills",
    _LINE_KEY,
    "event_id bigint, line_pos int, item_number string, category string",
    bucket_by=("event_id",),
)
APPLIED_FIXES = KeyedTable(
    "receipt_applied_fixes",
    _LINE_KEY,
    f"""event_id bigint, line_pos int, vendor_num string, currency string, expected_date string,
        creation_date string, txn_date string, quantity {QUANTITY}, uom string""",
    bucket_by=("event_id",),
)
POSTED_COSTS = KeyedTable(
    "posted_costs",
    ("item_id", "org_id", "period_code", "cost_class"),
    f"item_id bigint, org_id bigint, period_code string, cost_class string, item_cost {MONEY}",
)
CREATED_RESOURCES = KeyedTable(
    "created_resources", _RESOURCE_KEY, SCHEMAS["operation_resources"]
)
RESOURCE_USAGES = KeyedTable(
    "resource_usages",
    _RESOURCE_KEY,
    f"oprn_no string, activity string, resource_code string, resource_usage {MONEY}",
)
OPENED_PERIODS = KeyedTable(
    "opened_periods",
    ("org_id", "period_code"),
    "org_id bigint, period_code string, scheduled_close date",
    bucket_by=("org_id",),
)


def _apply_updates(
    rows: DataFrame, records: DataFrame, keys: tuple[str, ...], **columns: Column
) -> DataFrame:
    """Update `columns` on rows with a matching record, which is exposed to the expressions as the struct `record`."""
    keyed_df = records.select(
        *keys, struct(*records.drop(*keys).columns).alias("record")
    )
    exprs = (
        when(isnotnull("record"), expr).otherwise(F.col(name)).alias(name)
        for name, expr in columns.items()
    )
    # The explode stops the optimizer from inlining these expressions into downstream filters at every overlay.
    joined_df = rows.join(keyed_df, list(keys), "left").withColumn(
        "updated", explode(array(struct(*exprs)))
    )
    return joined_df.select(
        *(f"updated.{name}" if name in columns else name for name in rows.columns)
    )


def _with_validation_results(staging: DataFrame, verdicts: DataFrame) -> DataFrame:
    updates = {
        col: F.col(f"record.{col}")
        for col in ("status_flag", "error_description")
        if col in staging.columns
    }
    return _apply_updates(
        staging,
        verdicts.select(*STAGING_VALIDATION_RESULTS.keys, *updates),
        STAGING_VALIDATION_RESULTS.keys,
        **updates,
    )


def _with_fixes(staging: DataFrame, fixes: DataFrame) -> DataFrame:
    fields = [
        name
        for name in fixes.drop(*STAGING_FIXES.keys).columns
        if name in staging.columns
    ]
    updates = {name: coalesce(f"record.{name}", name) for name in fields}
    return (
        _apply_updates(staging, fixes, STAGING_FIXES.keys, **updates)
        if updates
        else staging
    )


def _with_requeued_failures(staging: DataFrame, requeued: DataFrame) -> DataFrame:
    """Reset requeued failures to `WAITING`. A different failure reported by the host since then is left unchanged."""
    is_match = " AND ".join(
        f"outbox.{name} <=> record.{name}"
        for name in ("request_id", "error_code", "error_text")
    )
    flag = F.expr(
        f"IF(outbox.process_flag = {FAILED} AND {is_match}, {WAITING}, outbox.process_flag)"
    )
    return _apply_updates(
        staging,
        requeued,
        REQUEUED_FAILURES.keys,
        outbox=F.col("outbox").withField("process_flag", flag),
    )


def _apply_event_updates(
    events: DataFrame,
    records: DataFrame,
    line_fn: Callable[[Column, Column], Column],
    header: Column,
    **extra: Column,
) -> DataFrame:
    """Update receipt events via `_apply_updates`. `line_fn` receives each line and its 1-based position."""
    lines = transform("receipt_lines", lambda line, index: line_fn(line, index + 1))
    return _apply_updates(
        events,
        records,
        ("event_id",),
        receipt_header=header,
        receipt_lines=lines,
        **extra,
    )


def _with_statuses(events: DataFrame, statuses: DataFrame) -> DataFrame:
    """Apply recorded statuses to events. Headers and lines added since then keep their original status."""

    def set_status(struct_col: Column, status: Column) -> Column:
        return struct_col.withField("status", coalesce(status, struct_col["status"]))

    return _apply_event_updates(
        events,
        statuses,
        lambda line, position: set_status(
            line, try_element_at("record.line_statuses", position)
        ),
        set_status(F.col("receipt_header"), F.col("record.header_status")),
        status=F.col("record.status"),
        attempts=F.col("record.attempts"),
    )


def _clear_stale_rejections(events: DataFrame, refusals: DataFrame) -> DataFrame:
    """Clear import errors from attempts before an event was last sent, unless the event is pending."""
    if "import_error" not in events.schema["receipt_header"].dataType.names:
        return events

    def clear_stale_error(struct_col: Column, stale_error: Column) -> Column:
        keep_error = F.col("status").isin("U", "E") | ~struct_col[
            "import_error"
        ].eqNullSafe(stale_error)
        return struct_col.withField(
            "import_error", when(keep_error, struct_col["import_error"])
        )

    return _apply_event_updates(
        events,
        refusals,
        lambda line, position: clear_stale_error(
            line, try_element_at("record.line_errors", position)
        ),
        clear_stale_error(F.col("receipt_header"), F.col("record.header_error")),
    )


def with_edits(
    events: DataFrame, edits: DataFrame, nulls_too: bool = False
) -> DataFrame:
    """Overwrite receipt line fields, or header fields for `line_pos` 0, with the non-key columns of `edits`.

    Nulls leave a field unchanged unless `nulls_too` is set. There is one edit per line, so the edits collected
    for an event are bounded by the number of lines already in its row.
    """
    header_fields = events.schema["receipt_header"].dataType.names
    line_fields = events.schema["receipt_lines"].dataType.elementType.names
    if not (
        fields := [
            name for name in edits.columns if name in (*header_fields, *line_fields)
        ]
    ):
        return events
    entries = collect_list(struct("line_pos", struct(*fields)))
    edits_by_event = edits.groupBy("event_id").agg(
        map_from_entries(entries).alias("edits")
    )

    def apply_edit(
        struct_col: Column, position: Column, struct_fields: list[str]
    ) -> Column:
        edit = try_element_at("record.edits", position)
        result = struct_col
        for name in filter(struct_fields.__contains__, fields):
            has_edit = isnotnull(edit if nulls_too else edit[name])
            result = result.withField(
                name, when(has_edit, edit[name]).otherwise(struct_col[name])
            )
        return result

    header = apply_edit(F.col("receipt_header"), lit(0), header_fields)
    return _apply_event_updates(
        events,
        edits_by_event,
        lambda line, pos: apply_edit(line, pos, line_fields),
        header,
    )


def _apply_posted_costs(item_costs: DataFrame, posted: DataFrame) -> DataFrame:
    """Upsert posted costs so that each is the only active row for its key."""
    rows = posted.withColumns(
        {name: lit(value) for name, value in POSTING_SLOT.items()}
    )
    return upsert(item_costs, rows, POSTED_COSTS.keys, within=equal_to(**POSTING_SLOT))


def _apply_resource_usages(resources: DataFrame, usages: DataFrame) -> DataFrame:
    return _apply_updates(
        resources, usages, _RESOURCE_KEY, resource_usage=F.col("record.resource_usage")
    )


def _apply_opened_periods(orgs: DataFrame, opened: DataFrame) -> DataFrame:
    """Mark opened periods as Open, unless the input already gives them a status other than Future."""
    entry = F.expr(
        "struct(scheduled_close, struct(period_code, 'Open' AS status, scheduled_close) AS entry)"
    )
    periods_by_org = opened.groupBy("org_id").agg(
        sort_array(collect_list(entry))["entry"].alias("periods")
    )
    existing = "coalesce(org_periods, array())"
    is_superseded = f"exists({existing}, p -> (p.period_code = o.period_code AND p.status <> 'Future') <=> true)"
    added = f"filter(record.periods, o -> NOT {is_superseded})"
    unchanged = f"filter({existing}, g -> NOT array_contains({added}.period_code, g.period_code) <=> true)"
    return _apply_updates(
        orgs,
        periods_by_org,
        ("org_id",),
        org_periods=F.expr(f"concat({unchanged}, {added})"),
    )


# For each input table, its overlay tables in application order, mapped to the functions that apply them.
OVERLAYS: dict[str, dict[KeyedTable, Callable[[DataFrame, DataFrame], DataFrame]]] = {
    "inv_staging": {
        STAGING_VALIDATION_RESULTS: _with_validation_results,
        STAGING_FIXES: _with_fixes,
        REQUEUED_FAILURES: _with_requeued_failures,
    },
    "receipt_events": {
        RECEIPT_STATUSES: _with_statuses,
        STALE_REJECTIONS: _clear_stale_rejections,
        BACKFILLS: lambda events, backfills: with_edits(
            events, backfills, nulls_too=True
        ),
        APPLIED_FIXES: with_edits,
    },
    "item_costs": {POSTED_COSTS: _apply_posted_costs},
    "operation_resources": {
        CREATED_RESOURCES: lambda resources, created: append_new_keys(
            resources, created, _RESOURCE_KEY
        ),
        RESOURCE_USAGES: _apply_resource_usages,
    },
    "orgs": {OPENED_PERIODS: _apply_opened_periods},
}
ADDITIONS = {"inv_staging": ADMITTED_ROWS}


def union_additions(store: Store, table: str, rows: DataFrame) -> DataFrame:
    """Union an input table with the rows that jobs have added, skipping keys that already exist."""
    if (overlay := ADDITIONS.get(table)) and store.has(overlay.name):
        return append_new_keys(
            rows, store.read(overlay.name).select(*rows.columns), overlay.keys
        )
    return rows


def has_overlays(store: Store, table: str) -> bool:
    return any(store.has(overlay.name) for overlay in OVERLAYS[table])


def apply_overlays(store: Store, table: str, rows: DataFrame) -> DataFrame:
    """Apply the stored overlays to rows of an input table. Overlays for fields missing from `rows` aren't read."""
    for overlay, apply_fn in OVERLAYS[table].items():
        if store.has(overlay.name):
            rows = apply_fn(rows, overlay.read(store))
    return rows
