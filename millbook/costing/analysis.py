"""Item cost analysis reports for cost accountants."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, least, lit, when

from millbook.costing.unit_costs import (
    FROZEN_COST_FILTER,
    ITEM_ORG,
    ACTIVE_PROCESS_COST_FILTER,
    PENDING_COST_FILTER,
    unit_costs,
    with_unit_cost,
)
from millbook.functions.money import extended_cost, total
from millbook.operators.distinct import apply_by_key_size, first_per_key
from millbook.sources.tables import Tables
from millbook.stock.layers import stock_layers

COST_SHEET_CLASSES = ("RMW", "MAT_OH", "RES_COST", "RES_OH", "YIELD_RES", "FG_MTL")


def compute_txn_values(tables: Tables) -> DataFrame:
    """Value each inventory transaction at the accounting cost of its transaction period, even if posted later."""
    txns = tables.setup.with_period(tables.material_txns, "txn_ts")
    txns = tables.setup.with_period(txns, "updated_ts", name="posted")
    return (
        with_unit_cost(txns, tables, "accounting_cost")
        .withColumn("unit_cost", expr("IF(period_code IS NULL, NULL, unit_cost)"))
        .selectExpr(
            "txn_id",
            "period_code",
            "posted_code AS posted_period",
            "unit_cost",
            "CAST(quantity * unit_cost AS decimal(38,9)) AS txn_value",
        )
    )


def build_cost_sheet(tables: Tables) -> DataFrame:
    """Pivot process costs by cost class for each item, org and period, with the change from the previous costed period.

    Periods with a null start date sort last.
    """
    periods = tables.setup.codes("PERIOD").selectExpr(
        "code AS period_code",
        "dense_rank() OVER (PARTITION BY lookup_type ORDER BY start_date NULLS LAST, code) AS period_no",
    )
    details = tables.setup.attach(
        tables.item_costs.filter(ACTIVE_PROCESS_COST_FILTER),
        periods,
        "period_code",
        "inner",
    )
    return apply_by_key_size(
        details.select(
            *ITEM_ORG, "period_no", "period_code", "cost_class", "item_cost"
        ),
        ITEM_ORG,
        gathered=lambda df: _build_cost_sheet_rows(first_per_key(df, df.columns)),
        spread=lambda df: _build_cost_sheet_rows(df.distinct()),
    )


def _build_cost_sheet_rows(details: DataFrame) -> DataFrame:
    class_totals = (
        expr(
            f"CAST(sum(IF(cost_class = '{name}', item_cost, NULL)) AS decimal(38,6)) AS {name.lower()}"
        )
        for name in COST_SHEET_CLASSES
    )
    # Grouping by `period_no` lets the aggregation and the window reuse the sort from deduplication.
    cost_sheet = details.groupBy(*ITEM_ORG, "period_no").agg(
        expr("any_value(period_code) AS period_code"),
        *class_totals,
        total("item_cost", 6).alias("total_cost"),
    )
    # Each window partition has at most one row per period.
    previous_cost_expr = (
        "lag(total_cost) OVER (PARTITION BY item_id, org_id ORDER BY period_no)"
    )
    return cost_sheet.withColumn(
        "cost_change", expr(f"total_cost - {previous_cost_expr}")
    ).drop("period_no")


def compute_cost_method_gaps(
    tables: Tables, period: str, tolerance: Decimal = Decimal("0.05")
) -> DataFrame:
    """Compute the largest gap between each item's process and discrete costs.

    An item is marked DRIFTED if the gap exceeds `tolerance` times its lowest cost.
    """
    cost_ranges = (
        unit_costs(tables, ["component_cost"], period)
        .filter("component_cost > 0")
        .groupBy("item_id")
        .agg(
            expr("min(IF(is_discrete, NULL, component_cost)) AS process_min"),
            expr("max(IF(is_discrete, NULL, component_cost)) AS process_max"),
            expr("min(IF(is_discrete, component_cost, NULL)) AS discrete_min"),
            expr("max(IF(is_discrete, component_cost, NULL)) AS discrete_max"),
        )
    )
    gap = expr(
        "CAST(greatest(process_max - discrete_min, discrete_max - process_min) AS decimal(18,6))"
    )
    gap_status = (
        when(isnull("discrete_min"), "ONLY_PROCESS")
        .when(isnull("process_min"), "ONLY_DISCRETE")
        .when(gap > least("process_min", "discrete_min") * lit(tolerance), "DRIFTED")
        .otherwise("ALIGNED")
    )
    return cost_ranges.withColumns({"gap": gap, "verdict": gap_status})


def compute_pending_revaluation(tables: Tables) -> DataFrame:
    """Compute the change in stock value for discrete orgs if pending costs replaced their frozen costs."""
    discrete_org_filter = "process_enabled = 'N'"
    costs = (
        tables.setup.in_orgs(
            tables.item_costs.filter(
                f"({FROZEN_COST_FILTER}) OR ({PENDING_COST_FILTER})"
            ),
            discrete_org_filter,
        )
        .selectExpr(
            *ITEM_ORG,
            f"{PENDING_COST_FILTER} AS pending",
            "cost_element",
            "resource_code",
            "rate",
            "item_cost",
        )
        .distinct()
        .groupBy(*ITEM_ORG)
        .agg(
            expr(
                "CAST(coalesce(sum(IF(pending, NULL, item_cost)), 0) AS decimal(18,6)) AS frozen_cost"
            ),
            expr(
                "CAST(coalesce(sum(IF(pending, item_cost, NULL)), 0) AS decimal(18,6)) AS pending_cost"
            ),
            expr("bool_or(pending) AS has_pending"),
        )
        .filter("has_pending")
    )
    stock = tables.setup.in_orgs(stock_layers(tables), discrete_org_filter)
    stock = stock.groupBy(*ITEM_ORG).agg(total("onhand_qty", 3).alias("quantity"))
    value_change = extended_cost("quantity", "pending_cost - frozen_cost").cast(
        "decimal(38,9)"
    )
    return stock.join(costs, list(ITEM_ORG)).select(
        *ITEM_ORG,
        "quantity",
        "frozen_cost",
        "pending_cost",
        value_change.alias("value_change"),
    )
