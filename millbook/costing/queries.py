"""Predefined costing queries. `output` is the job's store directory and defaults to a temporary one.

Queries that load files read them from `source`, or recreate them from `feed_lines` if it is not set. Pass the
`run_id` of an interrupted run to restart it.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millbook.costing import analysis, jobs
from millbook.costing import unit_costs as costs
from millbook.costing.imports import build_error_list, validate_cost_records
from millbook.costing.posting import get_active_costs_with_actions
from millbook.costing.revaluation import REVALUATION_SCHEMA, update_and_revalue
from millbook.costing.rollup import roll_up_costs
from millbook.costing.unit_costs import COST_BASIS_FILTERS, ITEM_ORG
from millbook.feeds.intake import prepare_drop_folders
from millbook.feeds.layouts import DISCRETE_COST, PROCESS_COST
from millbook.feeds.parsing import FILE_ORDER, feed_records, filter_valid_records
from millbook.operators.merge import create_empty_df, union_by_name
from millbook.settings import BOOKS_DATE, BOOKS_PERIOD, RunContext
from millbook.sources.exports import write_report
from millbook.sources.setup import UnknownPeriodError
from millbook.sources.store import Store
from millbook.sources.tables import Data, Tables
from millbook.stock.valuation import POSITION_KEY

log = logging.getLogger(__name__)


def unit_costs(spark: SparkSession, data: Data) -> DataFrame:
    """Return unit costs per item and org for all three cost bases, using each org's costing method."""
    return costs.unit_costs(Tables.of(spark, data), gather=True).select(
        *ITEM_ORG, "period_code", *COST_BASIS_FILTERS
    )


def cost_txns_by_period(spark: SparkSession, data: Data) -> DataFrame:
    """Value each inventory transaction at the unit cost for its period."""
    return analysis.compute_txn_values(Tables.of(spark, data))


def item_cost_sheet(spark: SparkSession, data: Data) -> DataFrame:
    """Return each item's process cost by period and class, with the change from the previous costed period."""
    return analysis.build_cost_sheet(Tables.of(spark, data))


def cost_method_gap(
    spark: SparkSession, data: Data, *, period: str = BOOKS_PERIOD
) -> DataFrame:
    """Find items with a unit cost discrepancy between process and discrete orgs."""
    return analysis.compute_cost_method_gaps(Tables.of(spark, data), period)


def pending_cost_revaluation(spark: SparkSession, data: Data) -> DataFrame:
    """Compute how stock value would change if the pending discrete costs were applied."""
    return analysis.compute_pending_revaluation(Tables.of(spark, data))


def multilevel_cost_rollup(
    spark: SparkSession, data: Data, *, period: str = BOOKS_PERIOD, levels: int = 10
) -> DataFrame:
    """Roll up purchased material costs through at most `levels` production levels."""
    return roll_up_costs(Tables.of(spark, data), period, levels)


def cost_import_error_list(spark: SparkSession, data: Data) -> DataFrame:
    """List the cost records that fail validation, numbered for the import report."""
    tables = Tables.of(spark, data)
    return build_error_list(
        union_by_name(
            validate_cost_records(
                filter_valid_records(feed_records(tables.feed_lines, layout)),
                tables,
                layout,
            )
            for layout in (DISCRETE_COST, PROCESS_COST)
        )
    )


def load_cost_feeds(
    spark: SparkSession,
    data: Data,
    *,
    source: str | None = None,
    archive: str | None = None,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load discrete and process cost files into one typed staging table and return this run's rows."""
    tables = Tables.of(spark, data)
    store = Store(spark, output)
    folders = prepare_drop_folders(
        tables, DISCRETE_COST, PROCESS_COST, source=source, archive=archive
    )
    result = store.execute(
        jobs.stage_cost_files, tables, RunContext.of(run_id), **folders
    )
    staged_records = store.read(jobs.RAW_STAGING_TABLE, written_by=result).filter(
        "record_status = 'NEW'"
    )
    return staged_records.select(
        *FILE_ORDER, "feed", *DISCRETE_COST.fields, "record_status"
    )


def import_process_costs(
    spark: SparkSession,
    data: Data,
    *,
    period: str = BOOKS_PERIOD,
    reprocess: bool = False,
    pattern: str | None = None,
    source: str | None = None,
    archive: str | None = None,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Import process cost files and return the active process costs with the action applied to each."""
    tables = Tables.of(spark, data)
    store = Store(spark, output)
    job_kwargs = prepare_drop_folders(
        tables, PROCESS_COST, source=source, archive=archive
    )
    job_kwargs |= {"pattern": pattern, "reprocess": reprocess}
    result = store.execute(
        jobs.import_process_costs,
        tables,
        RunContext.of(run_id),
        period=period,
        **job_kwargs,
    )
    return get_active_costs_with_actions(
        store.current(tables).item_costs,
        store.read(jobs.COST_CHANGES_TABLE, written_by=result),
    )


def import_discrete_costs(
    spark: SparkSession,
    data: Data,
    *,
    reprocess: bool = False,
    pattern: str | None = None,
    source: str | None = None,
    archive: str | None = None,
    run_id: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Import discrete cost files and return the cost elements sent to the outbox, plus any NO_SHAPE records."""
    tables = Tables.of(spark, data)
    store = Store(spark, output)
    job_kwargs = prepare_drop_folders(
        tables, DISCRETE_COST, source=source, archive=archive
    )
    job_kwargs |= {"pattern": pattern, "reprocess": reprocess}
    result = store.execute(
        jobs.import_discrete_costs, tables, RunContext.of(run_id), **job_kwargs
    )
    written_records = union_by_name(
        store.read(table, written_by=result)
        for table in (jobs.PENDING_OUTBOX_TABLE, jobs.UNKNOWN_SHAPE_TABLE)
    )
    return written_records.select(*FILE_ORDER, "resource_code", *ITEM_ORG, "cost")


def cost_update_valuation(
    spark: SparkSession,
    data: Data,
    *,
    run_date: date = BOOKS_DATE,
    source: str | None = None,
    archive: str | None = None,
    run_id: str | None = None,
    output: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Import and copy costs into the run date's period, then report the change in stock value.

    If no period contains the run date, log the error and return an empty DataFrame without posting any costs.
    """
    tables = Tables.of(spark, data)
    store = Store(spark, output)
    context = RunContext.of(run_id, run_date)
    try:
        revalued_stock = update_and_revalue(store, tables, context, source, archive)
    except UnknownPeriodError as exc:
        log.error("The cost update failed: %s", exc)
        return create_empty_df(spark, REVALUATION_SCHEMA)
    return write_report(revalued_stock, report, POSITION_KEY, {"run_date": run_date})


def copy_process_to_discrete(
    spark: SparkSession,
    data: Data,
    *,
    period: str = BOOKS_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Copy the period's process costs for bulk items to every discrete org that carries them."""
    store = Store(spark, output)
    result = store.execute(
        jobs.copy_process_to_discrete, Tables.of(spark, data), period=period
    )
    return store.read(jobs.DISCRETE_STAGING_TABLE, written_by=result).select(
        *ITEM_ORG, "resource_code", "cost", "status"
    )


def copy_discrete_to_process(
    spark: SparkSession,
    data: Data,
    *,
    period: str = BOOKS_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Upsert the pending total cost of finished goods into the process orgs that carry them."""
    store = Store(spark, output)
    result = store.execute(
        jobs.copy_discrete_to_process, Tables.of(spark, data), period=period
    )
    return store.read(jobs.COST_CHANGES_TABLE, written_by=result).select(
        *ITEM_ORG, "old_cost", "new_cost", "action"
    )


def copy_discrete_by_element(
    spark: SparkSession,
    data: Data,
    *,
    period: str = BOOKS_PERIOD,
    org: str | None = None,
    item: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert the frozen costs of finished goods into process orgs by cost element."""
    store = Store(spark, output)
    result = store.execute(
        jobs.copy_discrete_by_element,
        Tables.of(spark, data),
        period=period,
        org=org,
        item=item,
    )
    return store.read(jobs.COST_CHANGES_TABLE, written_by=result).select(
        *ITEM_ORG, "cost_class", "new_cost", "action"
    )
