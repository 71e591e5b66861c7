"""Predefined stock queries. `output` is the report directory and defaults to a scratch directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millbook.settings import BOOKS_DATE, BOOKS_PERIOD
from millbook.sources.exports import write_report
from millbook.sources.tables import Data, Tables
from millbook.stock.movements import (
    approx_distinct_activity,
    open_transfers,
    roll_forward,
)
from millbook.stock.recall import find_affected_lots, with_stock_on_hand
from millbook.stock.reconciliation import book_reconciliation
from millbook.stock.valuation import (
    POSITION_DETAILS,
    POSITION_KEY,
    totals_sort_order,
    valuation_sheet,
    valuation_with_totals,
    valued_stock,
)


def inventory_valuation(
    spark: SparkSession,
    data: Data,
    *,
    period: str = BOOKS_PERIOD,
    legal_entity: str | None = None,
    org: str | None = None,
    item_from: str | None = None,
    item_to: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report on-hand stock value by org, item and subinventory, with subtotals and a grand total."""
    params = dict(
        period=period,
        legal_entity=legal_entity,
        org=org,
        item_from=item_from,
        item_to=item_to,
    )
    report = valuation_with_totals(valued_stock(Tables.of(spark, data), **params))
    return write_report(report, output, totals_sort_order(), params).drop(
        *POSITION_DETAILS
    )


def inventory_valuation_flat(
    spark: SparkSession,
    data: Data,
    *,
    period: str = "MAY-24",
    legal_entity: str | None = None,
    org: str | None = None,
    item_from: str | None = None,
    item_to: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export stock value per org, item and subinventory as a flat CSV with display labels."""
    params = dict(
        period=period,
        legal_entity=legal_entity,
        org=org,
        item_from=item_from,
        item_to=item_to,
    )
    report = valuation_sheet(valued_stock(Tables.of(spark, data), **params))
    return write_report(report, output, POSITION_KEY, params, as_csv=True)


def stock_book_reconciliation(
    spark: SparkSession,
    data: Data,
    *,
    period: str = BOOKS_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Report the variance between stock valuation and book value by org, item and cause."""
    report = book_reconciliation(Tables.of(spark, data), period)
    return write_report(report, output, ["org_id", "item_id"], {"period": period})


def stock_roll_forward(
    spark: SparkSession, data: Data, *, run_date: date = BOOKS_DATE
) -> DataFrame:
    """Return each item's opening, inbound, outbound and closing quantities and closing value by period."""
    return roll_forward(Tables.of(spark, data), run_date)


def intransit_aging(
    spark: SparkSession, data: Data, *, run_date: date = BOOKS_DATE
) -> DataFrame:
    """Return inter-org transfers that are still in transit, with their age in days."""
    return open_transfers(Tables.of(spark, data).material_txns, run_date)


def lot_recall_trace(spark: SparkSession, data: Data) -> DataFrame:
    """Trace lots on quality hold forward through every batch that used them, to any depth."""
    tables = Tables.of(spark, data)
    return with_stock_on_hand(find_affected_lots(tables), tables.material_txns)


def approx_active_lots(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate distinct counts of items, lots and batches moved, by org and month and overall."""
    return approx_distinct_activity(Tables.of(spark, data).material_txns)
