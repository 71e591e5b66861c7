"""Multilevel rollup of purchased material costs, based on actual batch consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from millbook.costing.unit_costs import unit_costs
from millbook.functions.money import total
from millbook.manufacturing.batches import get_batch_txns
from millbook.operators.joins import join_skewed
from millbook.plans.scratch import materialize
from millbook.sources.tables import Tables


def _compute_batch_flows(tables: Tables) -> DataFrame:
    """Return the positive net `quantity` produced (`is_output`) or consumed per batch and item."""
    return (
        get_batch_txns(tables, "WIP ISSUE", "WIP COMP")
        .withColumn("is_output", expr("txn_class = 'WIP COMP'"))
        .groupBy("batch_id", "item_id", "is_output")
        .agg(expr("sum(IF(is_output, quantity, -quantity)) AS quantity"))
        .filter("quantity > 0")
    )


def _roll_up_one_level(
    input_costs: DataFrame, inputs: DataFrame, allocation_shares: DataFrame
) -> DataFrame:
    """Propagate the unit costs of input items to the items produced directly from them.

    Input value is aggregated per batch and then allocated to the batch's outputs, which avoids a many-to-many
    join between inputs and outputs.
    """
    batch_values = (
        join_skewed(inputs, input_costs, "item_id", "inner")
        .groupBy("batch_id")
        .agg(expr("sum(quantity * cost) AS batch_value"))
    )
    return (
        join_skewed(allocation_shares, batch_values, "batch_id", "inner")
        .groupBy("item_id")
        .agg(expr("sum(batch_value * share) AS cost"))
    )


def roll_up_costs(tables: Tables, period: str, levels: int = 10) -> DataFrame:
    """Return `output_qty` and `rolled_cost` (purchased material cost per unit) for each manufactured item.

    Cost is linear, so the total is the sum of the contributions from each production level. Each iteration
    processes only the items reached by the previous one, and the loop exits early if there are none. `levels`
    limits the depth, which guarantees termination when rework makes an item its own input.
    """
    flows = materialize(_compute_batch_flows(tables))
    outputs = flows.filter("is_output")
    inputs = flows.filter("NOT is_output").selectExpr(
        "batch_id", "item_id", "double(quantity) AS quantity"
    )
    manufactured_items = outputs.groupBy("item_id").agg(
        total("quantity", 3).alias("output_qty")
    )
    batch_totals = outputs.groupBy("batch_id").agg(expr("sum(quantity) AS batch_qty"))
    allocation_shares = materialize(
        join_skewed(
            join_skewed(outputs, batch_totals, "batch_id"),
            manufactured_items,
            "item_id",
        ).selectExpr(
            "batch_id",
            "item_id",
            "double(quantity) / double(batch_qty) / double(output_qty) AS share",
        )
    )
    level_costs = (
        unit_costs(tables, ["component_cost"], period)
        .groupBy("item_id")
        .agg(expr("double(max(component_cost)) AS cost"))
        .join(manufactured_items, "item_id", "left_anti")
    )
    manufactured_inputs = materialize(
        join_skewed(inputs, manufactured_items, "item_id", "left_semi")
    )
    contributions = manufactured_items.withColumn("cost", lit(0.0))
    for level in range(levels):
        level_costs = materialize(
            _roll_up_one_level(
                level_costs.filter("cost <> 0"),
                manufactured_inputs if level else inputs,
                allocation_shares,
            )
        )
        if level_costs.isEmpty():
            break
        contributions = contributions.unionByName(level_costs, allowMissingColumns=True)
    return contributions.groupBy("item_id").agg(
        expr("max(output_qty) AS output_qty"), expr("sum(cost) AS rolled_cost")
    )
