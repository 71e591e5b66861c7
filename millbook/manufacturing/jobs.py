"""Jobs that maintain production operations. Run them with `Store.execute`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millbook.feeds.intake import DropFolderSnapshot
from millbook.feeds.layouts import CREATE_OPERATION, UPDATE_OPERATION
from millbook.manufacturing import operations
from millbook.plans.scratch import materialize
from millbook.sources.overlays import CREATED_RESOURCES, RESOURCE_USAGES
from millbook.sources.store import Run

USAGE_CHANGES = "resource_usage_changes"
CREATE_STAGING = "create_operation_staging"
UPDATE_STAGING = "update_operation_staging"
SKIPPED_ITEMS = "yield_usage_skipped_items"


def maintain_operations(
    run: Run, *, source: str, archive: str | None = None, reprocess: bool = False
) -> None:
    """Ingest new versions of operation files: create operations and resources, then apply the usage updates.

    Rejected records and unmatched updates are retried when their file is resent or `reprocess` is set.
    """
    snapshot = DropFolderSnapshot(
        run, [CREATE_OPERATION, UPDATE_OPERATION], source, archive
    )
    creates, updates = (
        snapshot.delivery(layout, reprocess)
        for layout in (CREATE_OPERATION, UPDATE_OPERATION)
    )
    validated = run.stamp(
        operations.validate_new_resources(creates.records, run.tables)
    )
    validated = run.replace(
        CREATE_STAGING,
        run.counted(validated, created="size(errors) = 0", errors="size(errors) > 0"),
    )
    validated = validated.result()
    # Don't retry duplicates: later setup changes can't make them valid.
    snapshot.hold_back(
        CREATE_OPERATION,
        validated.filter("size(array_remove(errors, 'DUPLICATE')) > 0"),
        creates.waiting,
    )
    new_resources = validated.filter("size(errors) = 0").select(
        *run.tables.operation_resources.columns
    )
    CREATED_RESOURCES.upsert(run, new_resources)

    resources = run.tables.operation_resources.unionByName(new_resources)
    matched = materialize(operations.match_usage_updates(resources, updates.records))
    staged = run.replace(
        UPDATE_STAGING,
        run.stamp(operations.validate_usage_updates(updates.records, matched)),
    )
    _upsert_usages(run, resources, operations.get_latest_updates(matched))
    # Drop pending updates superseded by a newer one for the same item and resource; a retry would overwrite it.
    pending = operations.validate_usage_updates(updates.waiting, matched).filter(
        "error_text IS NOT NULL"
    )
    snapshot.hold_back(
        UPDATE_OPERATION,
        staged.result().filter("error_text IS NOT NULL"),
        pending.drop("error_text"),
    )


def update_usage(run: Run, *, updates: DataFrame) -> None:
    """Apply previously loaded usage updates to the operation resources."""
    resources = run.tables.operation_resources
    matched = operations.match_usage_updates(resources, materialize(updates))
    _upsert_usages(run, resources, operations.get_latest_updates(matched))


def recompute_yield_usage(run: Run, *, period: str | None = None) -> None:
    """Recompute the yield-loss usage of operations from yield factors and the period's material costs."""
    usages = operations.compute_yield_usages(run.tables, run.period(period))
    usages = materialize(run.counted(usages, items="true", errors="ambiguous"))
    resources = run.tables.operation_resources
    _upsert_usages(run, resources, operations.resolve_yield_usages(resources, usages))
    run.replace(SKIPPED_ITEMS, operations.find_ambiguous_items(usages))


def _upsert_usages(run: Run, resources: DataFrame, updates: DataFrame) -> None:
    changes = run.append(
        USAGE_CHANGES, run.stamp(operations.with_old_usage(updates, resources))
    ).result()
    RESOURCE_USAGES.upsert(
        run, changes.selectExpr(*RESOURCE_USAGES.keys, "new_value AS resource_usage")
    )
