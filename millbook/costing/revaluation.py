"""Periodic cost update and stock revaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from millbook.costing import jobs
from millbook.costing.unit_costs import ITEM_ORG, unit_costs
from millbook.feeds.intake import prepare_drop_folders
from millbook.feeds.layouts import PROCESS_COST
from millbook.functions.money import extended_cost
from millbook.operators.joins import join_skewed
from millbook.settings import RunContext
from millbook.sources.store import Store
from millbook.sources.tables import Tables
from millbook.stock.valuation import valued_stock

REVALUATION_SCHEMA = """
    org_code string, item_number string, subinventory string, period_code string, org_name string,
    description string, uom string, quantity decimal(38,3), old_cost decimal(18,6), new_cost decimal(18,6),
    new_value decimal(38,9), value_change decimal(38,9)"""


def update_and_revalue(
    store: Store,
    tables: Tables,
    context: RunContext,
    source: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Import process costs, then copy finished-goods costs, both into the run date's period.

    Returns each stock position with its original cost from `tables` and its current cost. Each step is a separate
    job run, so the copy reads the costs posted by the import and a restart resumes from the interrupted step.
    """
    period = tables.setup.period_on(context.run_date)
    folders = prepare_drop_folders(tables, PROCESS_COST, source=source, archive=archive)
    store.execute(jobs.import_process_costs, tables, context, **folders)
    store.execute(jobs.copy_discrete_to_process, tables, context)

    old_costs = unit_costs(tables, ["component_cost"], period).selectExpr(
        *ITEM_ORG, "component_cost AS old_cost"
    )
    stock = valued_stock(store.current(tables), period)
    return (
        join_skewed(stock, old_costs, ITEM_ORG)
        .withColumnsRenamed({"unit_cost": "new_cost", "total_value": "new_value"})
        .withColumn("old_cost", expr("coalesce(old_cost, 0)"))
        .withColumns(
            {
                "period_code": lit(period),
                "value_change": extended_cost("quantity", "new_cost - old_cost"),
            }
        )
        .to(StructType.fromDDL(REVALUATION_SCHEMA))
    )
