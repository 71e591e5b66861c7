"""The receiving register and the three-way match of orders, receipts and invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millbook.functions.money import total
from millbook.operators.joins import join_skewed
from millbook.operators.merge import union_by_name
from millbook.purchasing.orders import (
    PO_PRICE,
    filter_shipments,
    get_active_invoices,
    with_item,
    with_receiving_org,
)
from millbook.sources.tables import Tables

_MATCH_STATUS = """
    CASE WHEN invoiced_qty > delivered_qty THEN 'OVER_INVOICED'
         WHEN delivered_qty > ordered_qty THEN 'OVER_DELIVERED'
         WHEN invoiced_qty < delivered_qty THEN 'AWAITING_INVOICE'
         WHEN delivered_qty < ordered_qty THEN 'OPEN'
         ELSE 'MATCHED'
    END"""


def build_register(tables: Tables) -> DataFrame:
    """Enrich every receiving transaction with its order, supplier, org and item, where available."""
    txn_cols = ("rcv_txn_id", "txn_ts", "txn_type", "destination_type", "receipt_num")
    shipment_cols = (
        "org_code",
        "item_number",
        "vendor_name",
        "po_num",
        "line_num",
        "release_num",
        "shipment_num",
    )
    shipments = with_item(
        with_receiving_org(filter_shipments(tables), tables, "org_code"), tables
    )
    joined_df = join_skewed(
        tables.receipt_history,
        shipments.select("shipment_id", *shipment_cols, "uom"),
        "shipment_id",
    )
    return joined_df.select(*txn_cols, *shipment_cols, "quantity", "uom")


def summarize_register(tables: Tables) -> DataFrame:
    """Aggregate receiving counts, quantity and value by org, supplier, item, transaction type and destination."""
    shipments = with_receiving_org(tables.po_shipments, tables, "org_code").selectExpr(
        "shipment_id", "org_code", "vendor_num", "item_id", f"{PO_PRICE} AS po_price"
    )
    return (
        join_skewed(tables.receipt_history, shipments, "shipment_id")
        .groupBy("org_code", "vendor_num", "item_id", "txn_type", "destination_type")
        .agg(
            expr("count(*) AS txns"),
            expr("count(DISTINCT receipt_num) AS receipts"),
            total("quantity", 3).alias("quantity"),
            total("quantity * po_price", 9).alias("base_amount"),
            expr("min(txn_ts) AS first_ts"),
            expr("max(txn_ts) AS last_ts"),
        )
    )


def get_deliveries_and_invoices(tables: Tables) -> DataFrame:
    """Return one row per shipment delivery or invoice, with its `day` and `delivered` or `invoiced` quantity."""
    deliveries = tables.receipt_history.filter(
        "txn_type IN ('DELIVER', 'CORRECT', 'RETURN') AND destination_type IN ('INVENTORY', 'EXPENSE', 'SHOP FLOOR')"
    )
    invoice_cols = (
        "invoice.accounting_date AS day",
        "round(base_qty / unit_size, 3) AS invoiced",
    )
    return union_by_name(
        [
            deliveries.selectExpr(
                "shipment_id", "CAST(txn_ts AS date) AS day", "quantity AS delivered"
            ),
            get_active_invoices(tables.po_shipments, tables).selectExpr(
                "shipment_id", *invoice_cols
            ),
        ]
    )


def match_quantities(tables: Tables) -> DataFrame:
    """Return each shipment's ordered, delivered and invoiced quantity in the order's unit, with a match `verdict`."""
    ordered_quantities = tables.po_shipments.selectExpr(
        "shipment_id", "coalesce(ordered_qty, 0) AS ordered"
    )
    quantities = union_by_name(
        [ordered_quantities, get_deliveries_and_invoices(tables)]
    )
    return (
        quantities.groupBy("shipment_id")
        .agg(
            expr("max(ordered) AS ordered_qty"),
            total("delivered", 3).alias("delivered_qty"),
            total("invoiced", 3).alias("invoiced_qty"),
        )
        .filter("ordered_qty IS NOT NULL")
        .withColumn("verdict", expr(_MATCH_STATUS))
    )
