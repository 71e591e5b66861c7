"""Predefined purchasing queries. `output` is the report folder and defaults to a scratch folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from millbook.functions.filters import equal_to, in_range, in_date_range
from millbook.operators.ordered import resolve_sort_order, nulls_last
from millbook.purchasing import receiving, variances
from millbook.purchasing.accruals import compute_accruals
from millbook.purchasing.orders import with_item
from millbook.settings import BOOKS_DATE
from millbook.sources.exports import write_report
from millbook.sources.tables import Data, Tables


def purchase_price_variance(
    spark: SparkSession,
    data: Data,
    *,
    date_from: date | None = None,
    date_to: date | None = None,
    vendor_from: str | None = None,
    vendor_to: str | None = None,
    category_from: str | None = None,
    category_to: str | None = None,
    org: str | None = None,
    item_type: str | None = None,
    sort_by: str = "category",
    output: str | None = None,
) -> DataFrame:
    """Report the variance between order price and standard cost for received inventory."""
    tables = Tables.of(spark, data)
    params = dict(
        date_from=date_from,
        date_to=date_to,
        vendor_from=vendor_from,
        vendor_to=vendor_to,
    )
    params |= dict(category_from=category_from, category_to=category_to, org=org)
    variance_df = with_item(
        variances.compute_purchase_variances(tables, **params), tables, item_type
    )
    measures = ("quantity", "po_price", "standard_cost", "price_variance")
    columns = ("rcv_txn_id", "po_num", "vendor_name", "item_id", "org_id", *measures)
    report = variance_df.select("category", "item_number", "buyer", *columns)
    order_by = resolve_sort_order(variances.PURCHASE_SORTS, sort_by)
    return write_report(
        report, output, order_by, params | {"item_type": item_type}
    ).select(*columns)


def invoice_price_variance(
    spark: SparkSession,
    data: Data,
    *,
    period: str | None = None,
    vendor_from: str | None = None,
    vendor_to: str | None = None,
    category_from: str | None = None,
    category_to: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report supplier invoice variances against order price and exchange rate, newest first."""
    params = dict(period=period, vendor_from=vendor_from, vendor_to=vendor_to)
    params |= dict(category_from=category_from, category_to=category_to)
    report = variances.compute_invoice_variances(Tables.of(spark, data), **params)
    order_by = [
        desc_nulls_last("invoice_date"),
        "po_rate",
        "shipment_id",
        "invoice_pos",
    ]
    return write_report(report, output, order_by, params).drop(
        *variances.INVOICE_CONTEXT
    )


def invoice_variance_totals(
    spark: SparkSession, data: Data, *, period: str | None = None
) -> DataFrame:
    """Sum invoice price and exchange rate variances by item and purchasing category, with a grand total."""
    return variances.compute_invoice_totals(
        variances.compute_invoice_variances(Tables.of(spark, data), period)
    )


def landed_cost_variance(spark: SparkSession, data: Data) -> DataFrame:
    """Return the variance of deliveries whose landed cost was revised."""
    return variances.compute_landed_cost_variances(Tables.of(spark, data))


def outside_processing_variance(spark: SparkSession, data: Data) -> DataFrame:
    """Return the price variance of outside processing against its standard resource rate."""
    return variances.compute_outside_processing_variances(Tables.of(spark, data))


def supplier_variance_ranking(spark: SparkSession, data: Data) -> DataFrame:
    """Rank suppliers in each period by their combined purchase and invoice variances."""
    return variances.rank_suppliers(Tables.of(spark, data))


def receiving_register(
    spark: SparkSession,
    data: Data,
    *,
    date_from: date | None = date(2024, 2, 1),
    date_to: date | None = date(2024, 5, 31),
    org: str | None = None,
    txn_type: str | None = None,
    receipt_from: str | None = None,
    receipt_to: str | None = None,
    item_from: str | None = None,
    item_to: str | None = None,
    vendor_from: str | None = None,
    vendor_to: str | None = None,
    order_from: str | None = None,
    order_to: str | None = None,
    shipment_from: int | None = None,
    shipment_to: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report every receiving transaction in a date range with its order, supplier, org and item."""
    range_filters = {
        "receipt_num": (receipt_from, receipt_to),
        "item_number": (item_from, item_to),
        "vendor_name": (vendor_from, vendor_to),
        "po_num": (order_from, order_to),
        "shipment_num": (shipment_from, shipment_to),
    }
    condition = in_date_range("txn_ts", date_from, date_to) & equal_to(
        org_code=org, txn_type=txn_type
    )
    for column, bounds in range_filters.items():
        condition &= in_range(column, *bounds)
    params = dict(
        date_from=date_from,
        date_to=date_to,
        org=org,
        txn_type=txn_type,
        **range_filters,
    )
    order_by = nulls_last("org_code", "receipt_num", "txn_ts", "rcv_txn_id")
    return write_report(
        receiving.build_register(Tables.of(spark, data)).filter(condition),
        output,
        order_by,
        params,
    )


def receiving_register_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize the receiving register by org, supplier, item and transaction type."""
    return receiving.summarize_register(Tables.of(spark, data))


def three_way_match(spark: SparkSession, data: Data) -> DataFrame:
    """Compare ordered, delivered and invoiced quantities for every order shipment."""
    return receiving.match_quantities(Tables.of(spark, data))


def receipt_accruals(
    spark: SparkSession,
    data: Data,
    *,
    run_date: date = BOOKS_DATE,
    output: str | None = None,
) -> DataFrame:
    """Report period-end accruals for goods and services received but not invoiced, by org and supplier."""
    order_by = nulls_last("end_date", "period_code", "org_id", "vendor_num")
    report = compute_accruals(Tables.of(spark, data), run_date)
    return write_report(report, output, order_by, {"run_date": run_date}).drop(
        "end_date"
    )
