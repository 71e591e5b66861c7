"""Costing jobs, run with `Store.execute`.

Jobs that accept a `period` default to the one containing the run date, and fail if the period is not in
the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from millbook.costing.copies import (
    get_bulk_costs_for_discrete_orgs,
    get_finished_goods_element_costs,
    get_finished_goods_totals,
)
from millbook.costing.imports import (
    NO_SHAPE,
    expand_cost_elements,
    get_latest_material_costs,
    validate_cost_records,
)
from millbook.costing.posting import compare_with_current
from millbook.costing.unit_costs import ITEM_ORG
from millbook.feeds.intake import DropFolderSnapshot
from millbook.feeds.layouts import DISCRETE_COST, PROCESS_COST, Layout
from millbook.feeds.parsing import FILE_ORDER
from millbook.operators.joins import join_skewed
from millbook.sources.overlays import POSTED_COSTS
from millbook.sources.store import Run

RAW_STAGING_TABLE = "cost_feed_staging"
DISCRETE_STAGING_TABLE = "discrete_cost_staging"
PROCESS_STAGING_TABLE = "process_cost_staging"
PENDING_OUTBOX_TABLE = "pending_cost_outbox"
UNKNOWN_SHAPE_TABLE = "shapeless_cost_records"
COST_CHANGES_TABLE = "process_cost_changes"
COST_HISTORY_TABLE = "process_cost_history"

_VALIDATION_COUNTERS = {
    "total": "true",
    "valid": "status = 'VALID'",
    "errors": "status = 'ERROR'",
}


def stage_cost_files(run: Run, *, source: str, archive: str | None = None) -> None:
    """Load new discrete and process cost files into one typed staging table for review before import."""
    snapshot = DropFolderSnapshot(run, [DISCRETE_COST, PROCESS_COST], source, archive)
    for layout in (DISCRETE_COST, PROCESS_COST):
        records = snapshot.records(layout).withColumn("record_status", lit("NEW"))
        run.append(RAW_STAGING_TABLE, run.stamp(records), by=["record_status"])


def import_process_costs(
    run: Run,
    *,
    source: str,
    period: str | None = None,
    archive: str | None = None,
    pattern: str | None = None,
    reprocess: bool = False,
) -> None:
    """Load new versions of process cost files and upsert their material costs into the period as class RMW.

    Each file is ingested once per period. Its rejected records are revalidated when it is resent or `reprocess`
    is set. A rejected record is closed once a later run posts a cost for the same item and org, so that a retry
    cannot overwrite the newer cost.
    """
    period = run.period(period)
    snapshot = DropFolderSnapshot(
        run, [PROCESS_COST], source, archive, pattern, target=period
    )
    records, pending_rejects = snapshot.delivery(PROCESS_COST, reprocess)
    validated_records = _validate_and_stage(
        run, records, PROCESS_COST, PROCESS_STAGING_TABLE
    )
    join_keys = ("org_code", "item_number")
    posted_keys = (
        validated_records.filter("status = 'VALID' AND material_cost IS NOT NULL")
        .select(*join_keys)
        .distinct()
    )
    snapshot.hold_back(
        PROCESS_COST,
        validated_records.filter("status = 'ERROR'"),
        join_skewed(pending_rejects, posted_keys, join_keys, "left_anti"),
    )
    costs = get_latest_material_costs(validated_records)
    costs = costs.selectExpr(
        *ITEM_ORG, "'RMW' AS cost_class", "material_cost AS new_cost", *FILE_ORDER
    )
    _post_cost_changes(
        run, compare_with_current(costs, run.tables.item_costs, period), period
    )


def import_discrete_costs(
    run: Run,
    *,
    source: str,
    archive: str | None = None,
    pattern: str | None = None,
    reprocess: bool = False,
) -> None:
    """Load new versions of discrete cost files and append their cost elements to the outbox as pending costs.

    A file's rejected records are revalidated when it is resent or `reprocess` is set. Records already sent to
    the outbox are not sent again.
    """
    snapshot = DropFolderSnapshot(run, [DISCRETE_COST], source, archive, pattern)
    records, pending_rejects = snapshot.delivery(DISCRETE_COST, reprocess)
    validated_records = _validate_and_stage(
        run, records, DISCRETE_COST, DISCRETE_STAGING_TABLE
    )
    snapshot.hold_back(
        DISCRETE_COST, validated_records.filter("status = 'ERROR'"), pending_rejects
    )
    elements = expand_cost_elements(validated_records)
    unknown_shape_filter = f"resource_code = '{NO_SHAPE}'"
    _append_pending_costs(run, elements.filter(f"NOT {unknown_shape_filter}"))
    run.append(
        UNKNOWN_SHAPE_TABLE,
        run.counted(run.stamp(elements.filter(unknown_shape_filter)), shapeless="true"),
    )


def copy_process_to_discrete(run: Run, *, period: str | None = None) -> None:
    """Copy the period's process costs for bulk items to the discrete orgs as pending costs."""
    period = run.period(period)
    copied_costs = run.counted(
        run.stamp(get_bulk_costs_for_discrete_orgs(run.tables, period)),
        **_VALIDATION_COUNTERS,
    )
    copied_costs = run.replace(
        DISCRETE_STAGING_TABLE, copied_costs, scope="copied", by=["status"]
    ).result()
    _append_pending_costs(
        run,
        copied_costs.filter("status = 'VALID'").select(
            *ITEM_ORG, "resource_code", "cost"
        ),
    )


def copy_discrete_to_process(run: Run, *, period: str | None = None) -> None:
    """Upsert the pending total cost of finished goods into the process orgs that carry them."""
    period = run.period(period)
    _post_cost_changes(
        run,
        compare_with_current(
            get_finished_goods_totals(run.tables), run.tables.item_costs, period
        ),
        period,
    )


def copy_discrete_by_element(
    run: Run,
    *,
    period: str | None = None,
    org: str | None = None,
    item: str | None = None,
) -> None:
    """Upsert the frozen costs of finished goods into process orgs by cost class."""
    period = run.period(period)
    changes = compare_with_current(
        get_finished_goods_element_costs(run.tables, org, item),
        run.tables.item_costs,
        period,
    )
    changes = changes.withColumn(
        "action", expr("IF(known_class, action, 'NOT_PROCESSED')")
    ).drop("known_class")
    skipped_filter = "action = 'NOT_PROCESSED'"
    _post_cost_changes(
        run,
        changes,
        period,
        total="true",
        posted=f"NOT {skipped_filter}",
        not_processed=skipped_filter,
    )


def _validate_and_stage(
    run: Run, records: DataFrame, layout: Layout, staging_table: str
) -> DataFrame:
    validated_records = run.stamp(validate_cost_records(records, run.tables, layout))
    return run.append(
        staging_table,
        run.counted(validated_records, **_VALIDATION_COUNTERS),
        by=["status"],
    ).result()


def _append_pending_costs(run: Run, costs: DataFrame) -> None:
    run.append(
        PENDING_OUTBOX_TABLE, run.stamp(costs.withColumn("cost_type", lit("Pending")))
    )


def _post_cost_changes(
    run: Run, changes: DataFrame, period: str, **counters: str
) -> None:
    counters = {
        "inserted": "action = 'INSERTED'",
        "updated": "action = 'UPDATED'",
    } | counters
    changes = run.stamp(changes.withColumn("period_code", lit(period)))
    upserts = (
        run.append(COST_CHANGES_TABLE, run.counted(changes, **counters))
        .result()
        .filter("action IN ('INSERTED', 'UPDATED')")
    )
    POSTED_COSTS.upsert(
        run, upserts.selectExpr(*POSTED_COSTS.keys, "new_cost AS item_cost")
    )
    run.append(COST_HISTORY_TABLE, upserts.filter("differs").drop("differs"))
