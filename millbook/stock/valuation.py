"""Valuation of on-hand stock at a period's component costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, asc_nulls_last, col, expr

from millbook.costing.unit_costs import ITEM_ORG, unit_costs
from millbook.functions.filters import equal_to, in_range
from millbook.functions.money import extended_cost, format_thousands, total
from millbook.functions.text import concat_null_as_empty
from millbook.operators.aggregates import aggregate_with_subtotals
from millbook.operators.joins import join_skewed
from millbook.sources.tables import Tables
from millbook.stock.layers import stock_layers

POSITION_KEY = ("org_code", "item_number", "subinventory")
# Descriptive columns included in the exported report.
POSITION_DETAILS = ("org_name", "description", "uom")


def is_operating(tables: Tables) -> Column:
    """Return a predicate matching operating orgs, which hold physical stock."""
    return ~col("org_code").isin(*tables.settings.non_operating_orgs)


def valued_items(tables: Tables) -> DataFrame:
    """Return items whose catalog group maps to a subinventory, with that subinventory as `item_type`."""
    catalog_groups = tables.setup.codes("SUBINV").selectExpr(
        "code AS catalog_group", "description AS item_type"
    )
    return tables.setup.attach(
        tables.org_items.drop("item_type"), catalog_groups, "catalog_group", "inner"
    )


def valued_stock(
    tables: Tables,
    period: str,
    legal_entity: str | None = None,
    org: str | None = None,
    item_from: str | None = None,
    item_to: str | None = None,
) -> DataFrame:
    """Return quantity, unit cost and unrounded value per org, item and subinventory. Missing costs default to 0.

    Excludes non-operating orgs and items whose catalog group is not mapped to a subinventory.
    """
    setup = tables.setup
    stock = (
        setup.in_orgs(
            stock_layers(tables),
            is_operating(tables) & equal_to(legal_entity=legal_entity, org_code=org),
        )
        .groupBy(*ITEM_ORG, "subinventory")
        .agg(total("onhand_qty", 3).alias("quantity"))
    )
    costs = unit_costs(tables, ["component_cost"], setup.checked_period(period))
    items = valued_items(tables).filter(in_range("item_number", item_from, item_to))
    costed_items = items.join(costs, list(ITEM_ORG), "left")
    return (
        setup.with_org(
            join_skewed(stock, costed_items, ITEM_ORG, "inner"), "org_code", "org_name"
        )
        .withColumn("unit_cost", expr("coalesce(component_cost, 0)"))
        .withColumn("total_value", extended_cost("quantity", "unit_cost"))
    )


def valuation_with_totals(stock: DataFrame) -> DataFrame:
    """Roll up valued stock, with descriptive columns, to levels 1 (org), 2 (item), 3 (subinventory) and 4 (total)."""
    org_columns = ("org_code", "org_name")
    item_columns = ("item_number", "description", "uom")
    levels = {
        1: org_columns,
        2: (*org_columns, *item_columns),
        3: (*org_columns, *item_columns, "subinventory"),
        4: (),
    }
    measures = [
        total("quantity", 3).alias("quantity"),
        expr("IF(grouping(subinventory) = 0, max(unit_cost), NULL) AS unit_cost"),
        total("total_value", 9).alias("total_value"),
    ]
    positions = stock.select(
        *POSITION_KEY, *POSITION_DETAILS, "quantity", "unit_cost", "total_value"
    )
    return aggregate_with_subtotals(positions, "row_level", levels, measures)


def totals_sort_order() -> list[Column]:
    """Return a sort order that puts subtotals before their detail rows and the grand total last."""
    return [
        asc_nulls_last("org_code"),
        asc_nulls_first("item_number"),
        asc_nulls_first("subinventory"),
    ]


def valuation_sheet(stock: DataFrame) -> DataFrame:
    """Format valued stock as a flat report with display labels and `total_value` rounded to cents."""
    return stock.select(
        *POSITION_KEY,
        concat_null_as_empty(" ", "org_code", "org_name").alias("org_label"),
        concat_null_as_empty(
            " ", "item_number", "description", "uom", format_thousands("unit_cost", 6)
        ).alias("item_label"),
        "item_type",
        "quantity",
        "unit_cost",
        col("total_value").cast("decimal(38,2)"),
    )
