"""General ledger reports for inventory: WIP entries and subledger reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, trunc

from millbook.accounting.lines import FINAL_JOURNAL, STOCK_LINE
from millbook.functions.accounts import format_account
from millbook.functions.dates import get_month_bounds, format_month_label
from millbook.functions.filters import in_date_range
from millbook.functions.money import total
from millbook.manufacturing.batches import get_batch_txns
from millbook.operators.joins import join_skewed
from millbook.sources.tables import Tables

_WIP_POSTING_FILTER = """
    costing = 'DISCRETE'
    OR (costing = 'PROCESS' AND line_type = 'IVA' AND accounting_class = 'IVA' AND transferred = 'Y')"""

_JOURNAL_STATE_EXPR = """
    CASE WHEN journal_status IS NULL THEN 'NO_JOURNAL'
         WHEN journal_status <> 'F' THEN 'DRAFT'
         WHEN NOT transferred <=> 'Y' THEN 'NOT_TRANSFERRED'
         WHEN booked_code = period_code THEN 'POSTED'
         ELSE 'OTHER_PERIOD'
    END"""


def get_wip_entries(tables: Tables, month: str) -> DataFrame:
    """Sum debits and credits on work-in-process accounts for batches signed off in `month` (e.g. MAY-24).

    `month` filters only the batches. All their issues and completions are included, regardless of accounting date.
    """
    sign_offs = get_batch_txns(tables, "BATCH COMP").filter(
        in_date_range("txn_ts", *get_month_bounds(month))
    )
    wip_txns = get_batch_txns(tables, "WIP ISSUE", "WIP COMP")
    wip_txns = join_skewed(
        wip_txns, sign_offs.select("batch_id").distinct(), "batch_id", "left_semi"
    )
    lines = tables.acct_lines.filter(
        f"{FINAL_JOURNAL} AND ({_WIP_POSTING_FILTER})"
    ).filter(col("account.segment4").isin(*tables.settings.wip_accounts))
    lines = lines.select(
        "txn_id",
        format_account().alias("account"),
        "accounting_date",
        "debit",
        "credit",
    )
    return (
        join_skewed(lines, wip_txns.select("txn_id"), "txn_id", "left_semi")
        .groupBy("account", trunc("accounting_date", "MM").alias("accounting_month"))
        .agg(
            total("debit", 2).alias("debit"),
            total("credit", 2).alias("credit"),
            total("coalesce(debit, 0) - coalesce(credit, 0)", 6).alias("net"),
        )
        .withColumn("accounting_month", format_month_label("accounting_month"))
    )


def reconcile_journals(tables: Tables) -> DataFrame:
    """Compare the subledger and journal values of stock lines by org, period and journal `state`."""
    setup = tables.setup
    txn_dates = tables.material_txns.selectExpr(
        "txn_id", "CAST(txn_ts AS date) AS txn_day"
    )
    lines = join_skewed(
        tables.acct_lines.filter(STOCK_LINE), txn_dates, "txn_id", "inner"
    )
    lines = setup.with_period(
        setup.with_period(lines, "txn_day"), "accounting_date", name="booked"
    )
    subledger_expr = "coalesce(base_value, 0)"
    journal_expr = "coalesce(debit, 0) - coalesce(credit, 0)"
    return lines.groupBy(
        "org_id",
        expr("coalesce(period_code, 'NONE') AS period_code"),
        expr(f"{_JOURNAL_STATE_EXPR} AS state"),
    ).agg(
        expr("count(*) AS line_count"),
        total(subledger_expr, 6).alias("subledger_value"),
        total(journal_expr, 6).alias("journal_value"),
        expr(f"count_if({subledger_expr} <> {journal_expr}) AS differing_lines"),
    )
