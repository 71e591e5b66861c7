"""Copy item costs between process and discrete costing.

Bulk goods are made in process orgs and packed in discrete orgs, and finished goods are transferred back. Each
receiving org needs the sending org's cost to value its receipts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from millbook.costing.imports import check_item_flags
from millbook.costing.unit_costs import (
    FROZEN_COST_FILTER,
    ITEM_ORG,
    PENDING_COST_FILTER,
)
from millbook.feeds.layouts import DISCRETE_COST
from millbook.functions.filters import equal_to
from millbook.operators.joins import join_skewed
from millbook.sources.tables import Tables

# Item categories eligible for cost copies, and the cost class used for received finished goods.
BULK_GOODS_FILTER = "process_category LIKE '%_Bulk_%'"
FINISHED_GOODS_FILTER = "process_category LIKE '%Discrete_%'"
FINISHED_GOODS_CLASS = "FG_MTL"

# Maps each process cost class to its discrete resource code.
RESOURCE_BY_COST_CLASS = {
    "RMW": "Item",
    "MAT_OH": "MAT_OH",
    "RES_COST": "CON_RES",
    "RES_OH": "RES_OH",
    "YIELD_RES": "YIELD_RES",
}

# Maps each discrete cost element and resource to its process cost class.
_COST_CLASS_EXPR = """
    CASE WHEN cost_element = 'Material' AND coalesce(resource_code, 'Item') = 'Item' THEN 'RMW'
         WHEN cost_element = 'Resource' AND coalesce(resource_code, 'CON_RES') = 'CON_RES' THEN 'RES_COST'
         WHEN resource_code IS NOT NULL THEN resource_code
         WHEN cost_element = 'Material Overhead' THEN 'MAT_OH'
         WHEN cost_element = 'Overhead' THEN 'RES_OH'
         ELSE 'NONE'
    END"""


def aggregate_level_costs(
    costs: DataFrame, keys: Sequence[str], this_level: int
) -> DataFrame:
    """Compute `cost` per key as the maximum at `this_level` plus the minimum at the level below, each defaulting to 0."""
    this_level_max = f"coalesce(max(IF(cost_level = {this_level}, item_cost, NULL)), 0)"
    lower_level_min = (
        f"coalesce(min(IF(cost_level = {this_level + 1}, item_cost, NULL)), 0)"
    )
    return costs.groupBy(*keys).agg(
        expr(f"{this_level_max} + {lower_level_min} AS cost")
    )


def get_bulk_costs_for_discrete_orgs(tables: Tables, period: str) -> DataFrame:
    """Return the period's process costs for bulk items, repeated for each operating discrete org that has the item."""
    details = tables.item_costs.filter(
        equal_to(cost_kind="PROCESS", period_code=period)
    ).filter(col("cost_class").isin(*RESOURCE_BY_COST_CLASS))
    costs = (
        aggregate_level_costs(details, ["item_id", "cost_class"], this_level=0)
        .join(tables.org_items.filter(BULK_GOODS_FILTER), "item_id", "left_semi")
        .selectExpr(
            "item_id",
            "cost_class AS resource_code",
            "CAST(cost AS decimal(38,6)) AS cost",
        )
        .replace(RESOURCE_BY_COST_CLASS, subset="resource_code")
    )
    receiving_org_filter = expr("process_enabled = 'N'") & ~col("org_code").isin(
        *tables.settings.non_operating_orgs
    )
    copied_costs = tables.setup.in_orgs(tables.org_items, receiving_org_filter).join(
        costs, "item_id"
    )
    return check_item_flags(copied_costs, DISCRETE_COST).select(
        *ITEM_ORG, "resource_code", "cost", "status", "errors", "error_text"
    )


def _get_process_costed_items(tables: Tables, org: str | None = None) -> DataFrame:
    items = tables.org_items.filter("process_costed = 'Y'")
    return tables.setup.in_orgs(items, equal_to(process_enabled="Y", org_code=org))


def get_finished_goods_totals(tables: Tables) -> DataFrame:
    """Return each finished good's highest total pending cost as `new_cost` for the process orgs that only receive it.

    An org that has its own process costs for the item, none of them FG_MTL, is a producing org and is excluded.
    """
    pending_totals = (
        tables.item_costs.filter(PENDING_COST_FILTER)
        .distinct()
        .groupBy(*ITEM_ORG)
        .agg(expr("sum(item_cost) AS org_total"))
        .groupBy("item_id")
        .agg(expr("CAST(max(org_total) AS decimal(18,6)) AS new_cost"))
        .filter("new_cost > 0")
        .join(tables.org_items.filter(FINISHED_GOODS_FILTER), "item_id", "left_semi")
    )
    producing_orgs = (
        tables.item_costs.filter("cost_kind = 'PROCESS'")
        .groupBy(*ITEM_ORG)
        .agg(expr(f"bool_or(cost_class <=> '{FINISHED_GOODS_CLASS}') AS receives"))
        .filter("NOT receives")
    )
    return (
        _get_process_costed_items(tables)
        .join(pending_totals, "item_id")
        .join(producing_orgs, list(ITEM_ORG), "left_anti")
        .selectExpr(*ITEM_ORG, f"'{FINISHED_GOODS_CLASS}' AS cost_class", "new_cost")
    )


def get_finished_goods_element_costs(
    tables: Tables, org: str | None = None, item: str | None = None
) -> DataFrame:
    """Return each finished good's frozen costs as `new_cost` per process org and class, with a `known_class` flag."""
    details = tables.item_costs.filter(f"{FROZEN_COST_FILTER} AND item_cost <> 0")
    costs = (
        aggregate_level_costs(
            details, ["item_id", "cost_element", "resource_code"], this_level=1
        )
        .groupBy("item_id", expr(f"{_COST_CLASS_EXPR} AS cost_class"))
        .agg(expr("CAST(sum(cost) AS decimal(18,6)) AS new_cost"))
    )
    target_items = (
        _get_process_costed_items(tables, org)
        .filter(FINISHED_GOODS_FILTER)
        .filter(equal_to(item_number=item))
    )
    copied_costs = join_skewed(
        costs, target_items.select(*ITEM_ORG), "item_id", "inner"
    )
    cost_classes = tables.setup.codes("COST_CLASS").selectExpr(
        "code AS cost_class", "true AS listed"
    )
    return tables.setup.attach(copied_costs, cost_classes, "cost_class").selectExpr(
        *ITEM_ORG, "cost_class", "new_cost", "listed IS NOT NULL AS known_class"
    )
