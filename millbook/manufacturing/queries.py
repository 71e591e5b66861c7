"""Predefined manufacturing queries. `output` is the output path and defaults to a scratch directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from millbook.feeds.intake import prepare_drop_folders
from millbook.feeds.layouts import CREATE_OPERATION, UPDATE_OPERATION
from millbook.feeds.parsing import FILE_ORDER, feed_records, filter_valid_records
from millbook.functions.filters import equal_to
from millbook.manufacturing import batches, jobs
from millbook.manufacturing.absorption import (
    ABSORPTION_ORDER,
    CSV_FIELDS,
    compute_earned_costs,
    compute_earned_totals,
    format_spreadsheet_lines,
)
from millbook.manufacturing.operations import (
    RESOURCE_KEY,
    YIELD_RESOURCE,
    find_ambiguous_items,
    validate_new_resources,
    with_usage_changes,
    compute_yield_usages,
)
from millbook.operators.merge import union_by_name
from millbook.operators.ordered import nulls_last
from millbook.plans.scratch import materialize
from millbook.settings import BOOKS_DATE, BOOKS_PERIOD, SIGN_OFFS_FROM, RunContext
from millbook.sources.exports import write_listing, write_report
from millbook.sources.store import Store
from millbook.sources.tables import Data, Tables

_EARNED_FROM = date(2024, 1, 1)
_EARNED_TO = date(2024, 5, 31)


def create_operations(spark: SparkSession, data: Data) -> DataFrame:
    """Validate new operation records, look up org, unit of measure and cost class, and flag primary resources."""
    tables = Tables.of(spark, data)
    return validate_new_resources(
        filter_valid_records(feed_records(tables.feed_lines, CREATE_OPERATION)), tables
    ).select(
        *FILE_ORDER,
        "oprn_no",
        "resource_code",
        "org_id",
        "uom",
        "cost_class",
        "is_primary",
        "errors",
    )


def update_resource_usage(
    spark: SparkSession, data: Data, *, output: str | None = None
) -> DataFrame:
    """Set a resource's usage on every operation whose number contains a given item number."""
    tables = Tables.of(spark, data)
    store = Store(spark, output)
    updates = filter_valid_records(feed_records(tables.feed_lines, UPDATE_OPERATION))
    changes = store.read(
        jobs.USAGE_CHANGES,
        written_by=store.execute(jobs.update_usage, tables, updates=updates),
    )
    resources = with_usage_changes(store.current(tables).operation_resources, changes)
    return resources.fillna({"matches": 0}).select(
        *RESOURCE_KEY, "old_usage", "new_usage", "matches", *FILE_ORDER
    )


def maintain_operations(
    spark: SparkSession,
    data: Data,
    *,
    source: str | None = None,
    archive: str | None = None,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the operation files, create operations and apply the updates; return the resource table."""
    tables = Tables.of(spark, data)
    store = Store(spark, output)
    folders = prepare_drop_folders(
        tables, CREATE_OPERATION, UPDATE_OPERATION, source=source, archive=archive
    )
    result = store.execute(
        jobs.maintain_operations, tables, RunContext.of(run_id), **folders
    )
    valid_records = store.read(jobs.CREATE_STAGING, written_by=result).filter(
        "size(errors) = 0"
    )
    detail_cols = (
        "org_id",
        "cost_class",
        "uom",
        "process_qty",
        "resource_usage",
        "is_primary",
        "oprn_status",
    )
    return (
        with_usage_changes(
            store.current(tables).operation_resources,
            store.read(jobs.USAGE_CHANGES, written_by=result),
        )
        .join(
            valid_records.selectExpr(*RESOURCE_KEY, "true AS accepted"),
            list(RESOURCE_KEY),
            "left",
        )
        .selectExpr(
            *RESOURCE_KEY, *detail_cols, "accepted IS NOT NULL AS created", "updated"
        )
    )


def recompute_yield_usage(
    spark: SparkSession,
    data: Data,
    *,
    period: str = BOOKS_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Recompute the yield-loss usage of operations from each item's yield factor and material cost."""
    tables = Tables.of(spark, data)
    store = Store(spark, output)
    result = store.execute(jobs.recompute_yield_usage, tables, period=period)
    yield_resources = store.current(tables).operation_resources.filter(
        equal_to(resource_code=YIELD_RESOURCE)
    )
    resources_with_changes = with_usage_changes(
        yield_resources, store.read(jobs.USAGE_CHANGES, written_by=result)
    )
    return resources_with_changes.select(
        "oprn_no", "activity", "item_number", "old_usage", "new_usage"
    )


def yield_cost_conflicts(
    spark: SparkSession, data: Data, *, period: str = BOOKS_PERIOD
) -> DataFrame:
    """List the items whose yield-loss usage can't be recomputed because their material cost is ambiguous."""
    return find_ambiguous_items(compute_yield_usages(Tables.of(spark, data), period))


def batch_yield(
    spark: SparkSession,
    data: Data,
    *,
    date_from: date | None = SIGN_OFFS_FROM,
    date_to: date | None = BOOKS_DATE,
) -> DataFrame:
    """Return the yield, planned size and material cost of each batch product, using each lot's latest sign-off."""
    return batches.compute_batch_yields(Tables.of(spark, data), date_from, date_to)


def batch_wip_activity(
    spark: SparkSession,
    data: Data,
    *,
    date_from: date | None = SIGN_OFFS_FROM,
    date_to: date | None = BOOKS_DATE,
) -> DataFrame:
    """Return the material issues and completions of signed-off batches, with amount and work-in-process account."""
    tables = Tables.of(spark, data)
    yields = materialize(batches.compute_batch_yields(tables, date_from, date_to))
    return batches.get_wip_activity(tables, yields).select(*batches.ACTIVITY_COLUMNS)


def yield_usage_variance(
    spark: SparkSession,
    data: Data,
    *,
    date_from: date | None = SIGN_OFFS_FROM,
    date_to: date | None = BOOKS_DATE,
    batch: str | None = None,
    txn_class: str | None = None,
    item: str | None = None,
    complete: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Split each signed-off batch's cost difference into a yield and a material usage variance.

    The CSV report also lists each batch's issues and completions; only the variance rows are returned.
    """
    params = dict(
        date_from=date_from,
        date_to=date_to,
        batch=batch,
        txn_class=txn_class,
        item=item,
        complete=complete,
    )
    report = batches.build_variance_report(Tables.of(spark, data), **params)
    saved_report = write_report(
        report, output, batches.REPORT_ORDER, params, as_csv=True
    )
    return saved_report.filter("section = 'VARIANCE'").select(
        *batches.PRODUCT_KEY, *batches.VARIANCE_COLUMNS
    )


def yield_usage_listing(
    spark: SparkSession,
    data: Data,
    *,
    date_from: date | None = SIGN_OFFS_FROM,
    date_to: date | None = BOOKS_DATE,
) -> DataFrame:
    """Return the full yield and usage report: each batch's issues, completions and variances."""
    return batches.build_variance_report(Tables.of(spark, data), date_from, date_to)


def open_wip_aging(
    spark: SparkSession, data: Data, *, run_date: date = BOOKS_DATE
) -> DataFrame:
    """List batches that have WIP transactions but no sign-off, with their open WIP value."""
    return batches.find_unsigned_batches(Tables.of(spark, data), run_date)


def absorption(
    spark: SparkSession,
    data: Data,
    *,
    date_from: date | None = _EARNED_FROM,
    date_to: date | None = _EARNED_TO,
    legal_entity: str | None = None,
    org: str | None = None,
    item: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report the labor, overhead and yield loss earned by each batch transaction, with their accounts."""
    params = dict(
        date_from=date_from,
        date_to=date_to,
        legal_entity=legal_entity,
        org=org,
        item=item,
    )
    report = compute_earned_costs(Tables.of(spark, data), **params).drop("description")
    return write_report(report, output, nulls_last(*ABSORPTION_ORDER), params)


def absorption_totals(
    spark: SparkSession,
    data: Data,
    *,
    date_from: date | None = _EARNED_FROM,
    date_to: date | None = _EARNED_TO,
    legal_entity: str | None = None,
) -> DataFrame:
    """Return per-org subtotals and the grand total of earned labor, overhead and yield loss."""
    return compute_earned_totals(
        compute_earned_costs(Tables.of(spark, data), date_from, date_to, legal_entity)
    )


def absorption_csv_export(
    spark: SparkSession,
    data: Data,
    *,
    date_from: date | None = _EARNED_FROM,
    date_to: date | None = _EARNED_TO,
    legal_entity: str | None = None,
    org: str | None = None,
    item: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the absorption report as a sorted, formatted CSV for spreadsheets; return its data lines."""
    params = dict(
        date_from=date_from,
        date_to=date_to,
        legal_entity=legal_entity,
        org=org,
        item=item,
    )
    lines = materialize(
        format_spreadsheet_lines(compute_earned_costs(Tables.of(spark, data), **params))
    )
    header = spark.range(0, 1, 1, 1).select(
        expr("id AS row_no"), lit(",".join(CSV_FIELDS)).alias("csv_line")
    )
    write_listing(
        union_by_name([header, lines]), output, ["row_no"], "csv_line", params
    )
    return lines
