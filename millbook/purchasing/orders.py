"""Prices, items and invoices of purchase order shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millbook.costing.unit_costs import ITEM_ORG
from millbook.functions.filters import equal_to, in_range
from millbook.operators.joins import join_skewed
from millbook.sources.tables import Tables

ORDER_RATE = "coalesce(dist_rate, header_rate, 1)"


def round_unit_price(amount: str) -> str:
    """Return SQL that rounds a unit price or cost to the five decimal places used in purchasing."""
    return f"CAST(round({amount}, 5) AS decimal(18,6))"


# The order price in base currency.
PO_PRICE = round_unit_price(f"price * {ORDER_RATE}")


def filter_shipments(
    tables: Tables,
    vendor_from: str | None = None,
    vendor_to: str | None = None,
    category_from: str | None = None,
    category_to: str | None = None,
) -> DataFrame:
    """Filter shipments by supplier name and category ranges, and add `vendor_name`."""
    shipments = tables.po_shipments.filter(
        in_range("category", category_from, category_to)
    )
    return tables.setup.with_vendor_name(shipments).filter(
        in_range("vendor_name", vendor_from, vendor_to)
    )


def with_receiving_org(
    shipments: DataFrame, tables: Tables, *columns: str
) -> DataFrame:
    """Rename `ship_to_org_id` to `org_id` and add the given org columns, which are null for unknown orgs."""
    return tables.setup.with_org(
        shipments.withColumnRenamed("ship_to_org_id", "org_id"), *columns, how="left"
    )


def with_item(df: DataFrame, tables: Tables, item_type: str | None = None) -> DataFrame:
    """Add the org-specific `item_number`, and filter by `item_type` if one is given."""
    items = tables.org_items.select(*ITEM_ORG, "item_number", "item_type")
    return join_skewed(df, items, ITEM_ORG).filter(equal_to(item_type=item_type))


def get_active_invoices(shipments: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per `invoice` that is neither cancelled nor discarded, with its shipment and `invoice_pos`.

    Invoices matched to receipts use the receipt's unit of measure (UOM). The quantity in the order's UOM is
    `base_qty / unit_size`; callers do the division at the precision they need. An unknown UOM yields null.
    """
    setup = tables.setup
    uom_sizes = setup.codes("UOM").selectExpr(
        "code", "try_cast(tag AS decimal(18,6)) AS size"
    )
    invoices = shipments.selectExpr(
        "*", "posexplode(invoices) AS (invoice_index, invoice)"
    ).filter("invoice.cancelled = 'N' AND invoice.discarded = 'N'")
    invoices = setup.look_up(
        invoices,
        "invoice.receipt_uom",
        uom_sizes.withColumnRenamed("size", "receipt_size"),
    )
    return setup.look_up(invoices, "uom", uom_sizes).withColumns(
        {
            "invoice_pos": expr("invoice_index + 1"),
            "base_qty": expr(
                "CAST(invoice.quantity * IF(match_option = 'R', receipt_size, 1) AS decimal(27,9))"
            ),
            "unit_size": expr("IF(match_option = 'R', nullif(size, 0), 1)"),
        }
    )
