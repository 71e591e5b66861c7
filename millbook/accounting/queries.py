"""Predefined accounting queries. `output` is the output directory and defaults to a scratch directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, to_date

from millbook.accounting import jobs
from millbook.accounting.attributes import (
    flag_listed_suppliers,
    get_revaluation_accounts,
    derive_txn_attributes,
)
from millbook.accounting.ledger import reconcile_journals, get_wip_entries
from millbook.accounting.values import (
    VALUE_DETAIL_COLUMNS,
    VALUE_SORT_KEYS,
    compute_value_percentiles,
    get_values_by_cost_element,
)
from millbook.operators.ordered import resolve_sort_order
from millbook.settings import BOOKS_DATE, BOOKS_PERIOD, SIGN_OFFS_FROM
from millbook.sources.exports import write_report
from millbook.sources.store import AUDIT_COLUMNS, Store
from millbook.sources.tables import Data, Tables


def txn_accounting_attributes(spark: SparkSession, data: Data) -> DataFrame:
    """Derive the attributes that accounting rules use to select accounts for each inventory transaction."""
    return derive_txn_attributes(Tables.of(spark, data))


def revaluation_account(spark: SparkSession, data: Data) -> DataFrame:
    """Find the unique stock account that each process-costed transaction revalues."""
    return get_revaluation_accounts(Tables.of(spark, data))


def listed_supplier_flag(
    spark: SparkSession, data: Data, *, run_date: date = BOOKS_DATE
) -> DataFrame:
    """Flag inventory transactions whose supplier was on the special-accounting list on the transaction date."""
    return flag_listed_suppliers(Tables.of(spark, data), run_date)


def transaction_variance(
    spark: SparkSession,
    data: Data,
    *,
    date_from: date | None = None,
    date_to: date | None = None,
    batch: str | None = None,
    lot: str | None = None,
    txn_type: str | None = None,
    item: str | None = None,
    org: str | None = None,
    operating_unit: str | None = None,
    legal_entity: str | None = None,
    sort_by: str = "date",
    output: str | None = None,
) -> DataFrame:
    """Report the value of each inventory transaction by cost element, covering both costing methods."""
    filters = dict(
        date_from=date_from,
        date_to=date_to,
        batch=batch,
        lot=lot,
        txn_type=txn_type,
        item=item,
    )
    filters |= dict(org=org, operating_unit=operating_unit, legal_entity=legal_entity)
    report = get_values_by_cost_element(Tables.of(spark, data), **filters)
    return write_report(
        report, output, resolve_sort_order(VALUE_SORT_KEYS, sort_by), filters
    ).drop(*VALUE_DETAIL_COLUMNS)


def approx_txn_value_percentiles(spark: SparkSession, data: Data) -> DataFrame:
    """Compute approximate transaction value percentiles by org and type, for setting review thresholds."""
    return compute_value_percentiles(Tables.of(spark, data))


def wip_ledger_entries(
    spark: SparkSession, data: Data, *, month: str = "MAY-24", output: str | None = None
) -> DataFrame:
    """Report ledger debits and credits on work-in-process accounts for batches signed off in the given month."""
    sort_order = ["account", asc_nulls_last(to_date("accounting_month", "MMM-yy"))]
    return write_report(
        get_wip_entries(Tables.of(spark, data), month),
        output,
        sort_order,
        {"month": month},
    )


def subledger_journal_reconciliation(spark: SparkSession, data: Data) -> DataFrame:
    """Report the stock value posted to the ledger by org and period, with unposted value broken down by reason."""
    return reconcile_journals(Tables.of(spark, data))


def open_periods(
    spark: SparkSession,
    data: Data,
    *,
    period: str = "JUL-24",
    output: str | None = None,
) -> DataFrame:
    """Open an inventory period in every eligible process org and return the outcome for each process org."""
    store = Store(spark, output)
    result = store.execute(jobs.open_period, Tables.of(spark, data), period=period)
    return store.read(jobs.PERIOD_OPENINGS_TABLE, written_by=result).drop(
        "period_code", *AUDIT_COLUMNS
    )


def period_close_summary(
    spark: SparkSession,
    data: Data,
    *,
    month: str = BOOKS_PERIOD,
    sign_offs_from: date | None = SIGN_OFFS_FROM,
    output: str | None = None,
) -> DataFrame:
    """Summarize stock value, batch variances, purchase variance and unposted rejected transactions by org."""
    tables = Tables.of(spark, data)
    store = Store(spark, output)
    result = store.execute(
        jobs.summarize_close, tables, month=month, sign_offs_from=sign_offs_from
    )
    return store.read(jobs.CLOSE_SUMMARY_TABLE, written_by=result).drop("month")
