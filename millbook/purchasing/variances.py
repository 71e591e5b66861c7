"""Purchasing variances against standard cost, order price or estimated landed cost."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from millbook.costing.unit_costs import ITEM_ORG, unit_costs
from millbook.functions.filters import equal_to, in_date_range
from millbook.functions.money import total
from millbook.operators.aggregates import aggregate_with_subtotals
from millbook.operators.joins import join_skewed
from millbook.operators.merge import union_by_name
from millbook.operators.ordered import rank_rows
from millbook.purchasing.orders import (
    ORDER_RATE,
    PO_PRICE,
    filter_shipments,
    get_active_invoices,
    round_unit_price,
    with_receiving_org,
)
from millbook.sources.tables import Tables

PURCHASE_SORTS = {
    "category": ("category", "item_number", "rcv_txn_id"),
    "item": ("item_number", "rcv_txn_id"),
    "supplier": ("vendor_name", "item_number", "rcv_txn_id"),
    "buyer": ("buyer", "item_number", "rcv_txn_id"),
}

# Shipment attributes included in the exported invoice report alongside the measures.
INVOICE_CONTEXT = (
    "vendor_num",
    "category",
    "item_id",
    "line_num",
    "ship_location",
    "uom",
    "currency",
    "charge_account",
    "variance_account",
)

_PO_LABEL = "IF(po_type IN ('BLANKET', 'PLANNED'), concat(po_num, ' - ', coalesce(string(release_num), '')), po_num)"
_ENTRY_TYPE = "CASE sign(invoice.quantity) WHEN 1 THEN 'ENTRY' WHEN -1 THEN 'REVERSAL' ELSE 'ADJUSTMENT' END"


def _multiply_by_quantity(unit_variance: str) -> str:
    """Return SQL that multiplies a per-unit variance by the row's quantity, rounding once to cents."""
    return f"CAST(CAST({unit_variance} AS decimal(19,6)) * quantity AS decimal(38,2))"


def compute_purchase_variances(
    tables: Tables,
    date_from: date | None = None,
    date_to: date | None = None,
    org: str | None = None,
    **range_filters: str | None,
) -> DataFrame:
    """Compare each inventory delivery's order price to standard cost. `range_filters` are passed to `filter_shipments`.

    In a process org, standard cost is the accounting cost for the delivery's period, defaulting to 0. Other
    orgs use the cost recorded on the delivery. Standard cost includes material overhead, which suppliers
    do not charge, so overhead is added back to the variance.
    """
    shipments = filter_shipments(tables, **range_filters).filter("item_id IS NOT NULL")
    shipments = with_receiving_org(
        shipments, tables, "org_code", "process_enabled"
    ).filter(equal_to(org_code=org))
    shipment_cols = (
        "po_num",
        "vendor_num",
        "vendor_name",
        "buyer",
        "category",
        "process_enabled",
    )
    shipments = shipments.selectExpr(
        "shipment_id", *ITEM_ORG, *shipment_cols, f"{PO_PRICE} AS po_price"
    )
    deliveries = tables.receipt_history.filter(
        "txn_type = 'DELIVER' AND destination_type = 'INVENTORY'"
    ).filter(in_date_range("txn_ts", date_from, date_to))
    joined_df = tables.setup.with_period(
        join_skewed(deliveries, shipments, "shipment_id", "inner"), "txn_ts"
    )
    costs = unit_costs(tables, ["accounting_cost"]).filter("NOT is_discrete")
    standard_cost = round_unit_price(
        "IF(process_enabled = 'Y', coalesce(accounting_cost, 0), std_cost)"
    )
    variance = _multiply_by_quantity(
        "po_price - standard_cost + coalesce(unit_overhead, 0)"
    )
    return (
        join_skewed(joined_df, costs, [*ITEM_ORG, "period_code"])
        .withColumn("standard_cost", expr(standard_cost))
        .withColumn("price_variance", expr(variance))
    )


def compute_invoice_variances(
    tables: Tables, period: str | None = None, **range_filters: str | None
) -> DataFrame:
    """Compare each inventory or shop floor invoice to its order. `range_filters` are passed to `filter_shipments`."""
    shipments = filter_shipments(tables, **range_filters).filter(
        "destination_type IN ('INVENTORY', 'SHOP FLOOR') AND item_id IS NOT NULL AND ship_location IS NOT NULL"
    )
    invoices = tables.setup.with_period(
        get_active_invoices(shipments, tables), "invoice.accounting_date", how="inner"
    )
    return invoices.filter(equal_to(period_code=period)).selectExpr(
        "shipment_id",
        "invoice_pos",
        "invoice.invoice_num",
        "invoice.invoice_date",
        "period_code",
        "vendor_name",
        f"{_PO_LABEL} AS po_label",
        f"{_ENTRY_TYPE} AS entry_type",
        "double(base_qty) / double(unit_size) AS qty_invoiced",
        "price AS po_price",
        f"{ORDER_RATE} AS po_rate",
        "invoice.price AS invoice_price",
        "coalesce(invoice.rate, 1) AS invoice_rate",
        "IF(invoice.rate IS NULL, invoice.price_var, invoice.base_price_var) AS price_variance",
        "invoice.rate_var AS rate_variance",
        *INVOICE_CONTEXT,
    )


def compute_invoice_totals(invoices: DataFrame) -> DataFrame:
    """Sum invoice variances by category and item, with category subtotals and a grand total."""
    grouping_sets = {
        "ITEM": ("category", "item_id"),
        "CATEGORY": ("category",),
        "TOTAL": (),
    }
    sums = [total(name, 6).alias(name) for name in ("price_variance", "rate_variance")]
    return aggregate_with_subtotals(
        invoices,
        "row_level",
        grouping_sets,
        [expr("count(invoice_pos) AS invoices"), *sums],
    )


def compute_landed_cost_variances(tables: Tables) -> DataFrame:
    """Compute the variance between current and prior landed cost for each delivery that has a landed cost."""
    deliveries = tables.receipt_history.filter(
        "txn_type = 'DELIVER' AND landed_cost IS NOT NULL"
    )
    shipments = filter_shipments(tables).select(
        "shipment_id", "po_num", "vendor_name", "item_id"
    )
    return join_skewed(deliveries, shipments, "shipment_id").selectExpr(
        "rcv_txn_id",
        "po_num",
        "vendor_name",
        "item_id",
        "quantity",
        f"{_multiply_by_quantity('landed_cost - prior_landed_cost')} AS landed_variance",
    )


def compute_outside_processing_variances(tables: Tables) -> DataFrame:
    """Compare order price to standard cost for outside processing charged at a standard rate."""
    # Transaction type 3 is outside processing; line type 6 posts a purchase price variance.
    processing_txns = tables.receipt_history.filter(
        "wip.standard_rate_flag = 1 AND wip.txn_type = 3 AND array_contains(wip.line_types, 6)"
    )
    usage_rate = (
        "IF(wip.uom_type = 'ASSEMBLY' AND NOT wip.usage_rate <=> 0, wip.usage_rate, 1)"
    )
    prices = tables.po_shipments.selectExpr("shipment_id", f"{PO_PRICE} AS po_price")
    return (
        join_skewed(processing_txns, prices, "shipment_id", "inner")
        .withColumn(
            "standard_cost", expr(round_unit_price(f"wip.standard_rate * {usage_rate}"))
        )
        .select("rcv_txn_id", "shipment_id", "quantity", "po_price", "standard_cost")
        .withColumn(
            "price_variance", expr(_multiply_by_quantity("po_price - standard_cost"))
        )
    )


def rank_suppliers(tables: Tables) -> DataFrame:
    """Rank suppliers in each period by the sum of their purchase, invoice and exchange rate variances."""
    keys = ("period_code", "vendor_num")
    purchases = compute_purchase_variances(tables).selectExpr(
        *keys, "price_variance AS on_purchase"
    )
    invoices = compute_invoice_variances(tables).selectExpr(
        *keys, "price_variance AS on_invoice", "rate_variance"
    )
    totals = (
        union_by_name([purchases, invoices])
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            total("on_purchase", 2).alias("purchase_variance"),
            total("on_invoice", 6).alias("invoice_variance"),
            total("rate_variance", 6).alias("rate_variance"),
        )
        .withColumn(
            "total_variance",
            expr("purchase_variance + invoice_variance + rate_variance"),
        )
    )
    ranked_df = rank_rows(
        totals, ["period_code"], [desc("total_variance")], "variance_rank"
    )
    return ranked_df.withColumn("variance_rank", col("variance_rank").cast("int"))
