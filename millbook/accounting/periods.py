"""Inventory period opening for process orgs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from millbook.sources.tables import Tables

_PERIOD_ACTION_EXPR = """
    CASE WHEN NOT process_enabled <=> 'Y' THEN NULL
         WHEN status_before <> 'Future' THEN 'UNCHANGED'
         WHEN datediff(start_date, last_close) <= 1 THEN 'OPENED'
         ELSE 'NOT_READY'
    END"""


def plan_period_opening(tables: Tables, period: str) -> DataFrame:
    """Return every org with the `action` to take, which is null for discrete orgs.

    A future period can be opened only if it leaves no gap after the org's last scheduled close.
    """
    orgs = tables.orgs.withColumn("wanted", lit(period))
    target_period = tables.setup.codes("PERIOD").filter(col("code") == period)
    period_bounds = {
        name: target_period.select(name).scalar() for name in ("start_date", "end_date")
    }
    return (
        orgs.withColumns(period_bounds)
        .selectExpr(
            "*",
            "coalesce(get(filter(org_periods, p -> p.period_code = wanted), 0).status, 'Future') AS status_before",
            "array_max(org_periods.scheduled_close) AS last_close",
        )
        .withColumn("action", expr(_PERIOD_ACTION_EXPR))
    )


def build_opening_report(plan: DataFrame) -> DataFrame:
    """Return each process org's period status before and after the planned action."""
    return plan.filter("action IS NOT NULL").selectExpr(
        "org_code",
        "status_before",
        "last_close",
        "action",
        "IF(action = 'OPENED', 'Open', status_before) AS status_after",
    )


def get_opened_periods(plan: DataFrame) -> DataFrame:
    """Return one row per org where the period is opened, with the period end date as its scheduled close."""
    return plan.filter("action = 'OPENED'").selectExpr(
        "org_id", "wanted AS period_code", "end_date AS scheduled_close"
    )
