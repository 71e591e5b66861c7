"""Month-end close summary. Each metric reuses the code of its detail report, so the two always reconcile."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millbook.functions.dates import get_month_bounds
from millbook.functions.filters import in_date_range
from millbook.functions.money import total
from millbook.inventory.validation import validate_new_rows
from millbook.manufacturing.batches import (
    compute_batch_variances,
    compute_batch_yields,
    get_wip_activity,
)
from millbook.operators.merge import union_by_name
from millbook.plans.scratch import materialize
from millbook.purchasing.variances import compute_purchase_variances
from millbook.sources.tables import Tables
from millbook.stock.valuation import valued_stock


def build_close_summary(
    tables: Tables, month: str, sign_offs_from: date | None = None
) -> DataFrame:
    """Summarize a month's stock value, batch variances, purchase variance and rejected transactions by org.

    `sign_offs_from` is the start date of the yield report that the batch metrics must reconcile with.
    """
    month_start, month_end = get_month_bounds(month)
    yields = materialize(compute_batch_yields(tables, sign_offs_from, month_end))
    batch_variances = (
        compute_batch_variances(yields, get_wip_activity(tables, yields))
        .filter(in_date_range("completed_ts", month_start, month_end))
        .groupBy("org_id", "batch_id")
        .agg(
            expr("sum(yield_var) AS yield_var"),
            expr("sum(usage_var) AS usage_var"),
            expr("bool_or(status = 'ERROR') AS error_batch"),
        )
    )
    staged_txns = tables.inv_staging.filter(
        in_date_range("transaction_date", month_start, month_end)
    )
    metrics = union_by_name(
        [
            tables.orgs.select("org_id"),
            valued_stock(tables, month).select("org_id", "total_value"),
            batch_variances.drop("batch_id"),
            compute_purchase_variances(tables, month_start, month_end).select(
                "org_id", "price_variance"
            ),
            validate_new_rows(staged_txns, tables).selectExpr(
                "org_id", "status = 'ERROR' AS rejected"
            ),
        ]
    )
    org_totals = metrics.groupBy("org_id").agg(
        total("total_value", 9).alias("stock_value"),
        total("yield_var", 9).alias("yield_var"),
        expr("coalesce(sum(usage_var), 0) AS usage_var"),
        expr("count_if(error_batch) AS error_batches"),
        total("price_variance", 2).alias("purchase_variance"),
        expr("count_if(rejected) AS rejected_txns"),
    )
    return tables.setup.with_org(org_totals, "org_code").select(
        "org_code", *org_totals.columns[1:]
    )
