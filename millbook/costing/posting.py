"""Change detection for posting new process costs to the cost table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from millbook.costing.unit_costs import ITEM_ORG, ACTIVE_PROCESS_COST_FILTER
from millbook.functions.filters import equal_to
from millbook.operators.joins import join_skewed
from millbook.sources.overlays import POSTED_COSTS, POSTING_SLOT

COST_KEY = (*ITEM_ORG, "cost_class")


def compare_with_current(
    new_costs: DataFrame, item_costs: DataFrame, period: str
) -> DataFrame:
    """Compare new costs with the current ones, adding `action` (UPDATED or INSERTED), `old_cost` and `differs`.

    `old_cost` is the maximum cost among the rows to be replaced. `differs` is true unless exactly one row is
    replaced and its cost is unchanged.
    """
    current_costs = (
        item_costs.filter(equal_to(period_code=period, **POSTING_SLOT))
        .groupBy(*COST_KEY)
        .agg(
            expr("max(item_cost) AS old_cost"),
            expr("'UPDATED' AS action"),
            expr("count(*) AS replaced"),
        )
    )
    changes = new_costs.join(current_costs, list(COST_KEY), "left").fillna(
        {"action": "INSERTED"}
    )
    is_changed = expr("NOT (replaced = 1 AND old_cost = new_cost) <=> true")
    return changes.withColumn("differs", is_changed).drop("replaced")


def get_active_costs_with_actions(
    item_costs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return active process costs with the `action` of the matching change, or KEPT if there is none."""
    actions = changes.select(
        *POSTED_COSTS.keys,
        lit(POSTING_SLOT["cost_level"]).alias("cost_level"),
        "action",
    )
    active_costs = join_skewed(
        item_costs.filter(ACTIVE_PROCESS_COST_FILTER),
        actions,
        [*POSTED_COSTS.keys, "cost_level"],
    )
    return active_costs.fillna({"action": "KEPT"}).select(
        *POSTED_COSTS.keys, "cost_level", "item_cost", "action"
    )
