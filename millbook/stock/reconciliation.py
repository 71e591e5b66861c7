"""Reconciliation of stock valuation to book value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millbook.accounting.lines import STOCK_LINE
from millbook.costing.unit_costs import ITEM_ORG, unit_costs
from millbook.functions.money import extended_cost, total
from millbook.sources.tables import Tables
from millbook.stock.layers import IS_PHYSICAL_MOVEMENT
from millbook.stock.valuation import is_operating, valued_items

VARIANCE_CAUSES = ("left_out", "quantity_gap", "unbooked", "cost_gap")


def book_reconciliation(tables: Tables, period: str) -> DataFrame:
    """Reconcile each org and item with movements: `report_value` plus the `VARIANCE_CAUSES` equals `book_value`.

    - `left_out`: on-hand stock excluded from the valuation, such as stock in a non-operating org
    - `quantity_gap`: the difference between net movements and the on-hand quantity in the stock layers
    - `unbooked`: movements with no stock accounting line
    - `cost_gap`: movements booked at a cost other than the period cost

    Each table is read once. Accounting lines join to movements on the unique transaction ID, and totals per item
    and org use map-side aggregation, so a high-volume item does not cause task skew.
    """
    setup = tables.setup
    book_values = (
        tables.acct_lines.filter(STOCK_LINE)
        .groupBy("txn_id")
        .agg(total("base_value", 6).alias("booked"))
    )
    movement_totals = (
        tables.material_txns.filter(IS_PHYSICAL_MOVEMENT)
        .join(book_values, "txn_id", "left")
        .groupBy(*ITEM_ORG)
        .agg(
            total("quantity", 3).alias("moved"),
            total("IF(booked IS NULL, quantity, NULL)", 3).alias("moved_unbooked"),
            total("onhand_qty", 3).alias("on_hand"),
            total("IF(subinventory IS NULL, NULL, onhand_qty)", 3).alias("in_areas"),
            total("booked", 6).cast("decimal(37,9)").alias("book_value"),
        )
    )
    reported_items = setup.in_orgs(
        valued_items(tables), is_operating(tables)
    ).selectExpr(*ITEM_ORG, "true AS reported")
    costs = unit_costs(tables, ["component_cost"], setup.checked_period(period))
    joined = movement_totals.join(reported_items, list(ITEM_ORG), "left").join(
        costs, list(ITEM_ORG), "left"
    )
    joined = joined.selectExpr(
        "*",
        "coalesce(component_cost, 0) AS unit_cost",
        "IF(reported, in_areas, 0) AS valued",
    )
    amounts = {
        "report_value": extended_cost("valued", "unit_cost"),
        "left_out": extended_cost("on_hand - valued", "unit_cost"),
        "quantity_gap": extended_cost("moved - on_hand", "unit_cost"),
        "unbooked": extended_cost("-moved_unbooked", "unit_cost"),
        "cost_gap": col("book_value")
        - extended_cost("moved - moved_unbooked", "unit_cost"),
        "book_value": col("book_value"),
    }
    amount_columns = (
        amount.cast("decimal(38,9)").alias(name) for name, amount in amounts.items()
    )
    return joined.select("org_id", "item_id", "unit_cost", *amount_columns)
