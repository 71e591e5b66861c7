"""Absorption report: labor, overhead and yield loss earned by each batch transaction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, expr, lit

from millbook.accounting.lines import DISCRETE_STOCK_LINE
from millbook.costing.unit_costs import ITEM_ORG
from millbook.functions.accounts import format_account
from millbook.functions.filters import equal_to, in_date_range
from millbook.functions.money import format_dollars, total
from millbook.functions.text import quote_csv_field
from millbook.manufacturing.batches import get_batch_txns
from millbook.operators.aggregates import aggregate_with_subtotals
from millbook.operators.joins import join_skewed
from millbook.operators.ordered import nulls_last, rank_rows
from millbook.sources.tables import Tables

ABSORPTION_ORDER = ("org_code", "item_form", "item_number", "batch_id", "txn_id")

_AMOUNT_COLUMNS = ("labor", "overhead", "total_loh", "yield_loss", "total_earned")
_ACCOUNT_COLUMN_BY_AMOUNT = {
    "labor": "labor_account",
    "overhead": "overhead_account",
    "yield_loss": "yield_account",
}
_COST_COLUMNS = (
    "labor",
    "labor_account",
    "overhead",
    "overhead_account",
    "total_loh",
    "yield_loss",
    "yield_account",
    "total_earned",
)
CSV_FIELDS = (
    "org_code",
    "item_form",
    "item_number",
    "description",
    "batch_id",
    *_COST_COLUMNS,
)

# Process costing posts earned costs to offset lines by cost class. Discrete costing posts them to stock
# lines by cost element, with the opposite sign.
_PROCESS_LINE = "valuation_type = 'STD' AND line_type = 'IVA' AND cost_class IN ('RES_COST', 'RES_OH', 'YIELD_RES')"
_DISCRETE_LINE = f"{DISCRETE_STOCK_LINE} AND element_id IN (3, 5)"
_PROCESS_EARNED_COST_TYPE = f"""
    IF({_PROCESS_LINE},
       CASE cost_class WHEN 'RES_COST' THEN 'labor' WHEN 'RES_OH' THEN 'overhead' ELSE 'yield_loss' END, NULL)"""
_DISCRETE_EARNED_COST_TYPE = (
    f"IF({_DISCRETE_LINE}, IF(element_id = 3, 'labor', 'overhead'), NULL)"
)

# Posted amounts must not net to zero. Labor is always required; process orgs also require overhead.
_HAS_QUALIFYING_AMOUNTS = """
    labor <> 0 AND NOT overhead <=> 0 AND NOT yield_loss <=> 0
    AND (process_enabled = 'N' OR overhead IS NOT NULL)"""


def compute_earned_costs(
    tables: Tables,
    date_from: date | None = None,
    date_to: date | None = None,
    legal_entity: str | None = None,
    org: str | None = None,
    item: str | None = None,
) -> DataFrame:
    """Return one row per issue or completion that earns labor, with each earned amount and its account."""
    setup = tables.setup
    resource_costs = tables.item_costs.filter(
        "cost_kind = 'DISCRETE' AND resource_code IS NOT NULL"
    )
    items = (
        setup.with_org(tables.org_items, "org_code", "process_enabled", "legal_entity")
        .filter(equal_to(legal_entity=legal_entity, org_code=org, item_number=item))
        .join(
            resource_costs.selectExpr(*ITEM_ORG, "true AS has_resource").distinct(),
            list(ITEM_ORG),
            "left",
        )
        .filter("process_enabled = 'Y' OR has_resource")
        .select(*ITEM_ORG, "org_code", "item_form", "item_number", "description")
    )
    txns = get_batch_txns(tables, "WIP ISSUE", "WIP COMP").filter(
        in_date_range("txn_ts", date_from, date_to)
    )
    orgs = setup.orgs.filter(equal_to(legal_entity=legal_entity, org_code=org)).select(
        "org_id", "process_enabled"
    )
    txns = setup.attach(txns, orgs, "org_id", "inner")
    if item is not None:
        txns = join_skewed(txns, items, ITEM_ORG, "left_semi")
    return (
        join_skewed(
            _with_earned_amounts(txns, tables.acct_lines), items, ITEM_ORG, "inner"
        )
        .withColumns(
            {
                name: expr(f"CAST(coalesce({name}, 0) AS decimal(38,6))")
                for name in _ACCOUNT_COLUMN_BY_AMOUNT
            }
        )
        .selectExpr(
            "*",
            "labor + overhead AS total_loh",
            "labor + overhead + yield_loss AS total_earned",
        )
        .select(
            "txn_id",
            "org_code",
            "item_form",
            "item_number",
            "description",
            "batch_id",
            "quantity",
            *_COST_COLUMNS,
        )
    )


def _with_earned_amounts(txns: DataFrame, acct_lines: DataFrame) -> DataFrame:
    """Add earned amounts and accounts, keeping only transactions that qualify under their org's costing method."""
    txns = txns.select("txn_id", *ITEM_ORG, "batch_id", "quantity", "process_enabled")
    candidate_lines = acct_lines.filter(
        f"({_PROCESS_LINE}) OR ({_DISCRETE_LINE})"
    ).select(
        "txn_id",
        "base_value",
        expr(f"{_PROCESS_EARNED_COST_TYPE} AS in_process"),
        expr(f"{_DISCRETE_EARNED_COST_TYPE} AS in_discrete"),
        format_account().alias("account"),
    )
    lines = join_skewed(candidate_lines, txns, "txn_id", "inner").selectExpr(
        "*",
        "CASE process_enabled WHEN 'Y' THEN in_process WHEN 'N' THEN in_discrete END AS earned_as",
        "IF(process_enabled = 'Y', base_value, -base_value) AS amount",
    )
    measures = []
    for amount_col, account_col in _ACCOUNT_COLUMN_BY_AMOUNT.items():
        measures.append(
            expr(f"sum(IF(earned_as = '{amount_col}', amount, NULL)) AS {amount_col}")
        )
        measures.append(
            expr(f"min(IF(earned_as = '{amount_col}', account, NULL)) AS {account_col}")
        )
    return lines.groupBy(*txns.columns).agg(*measures).filter(_HAS_QUALIFYING_AMOUNTS)


def compute_earned_totals(earned_costs: DataFrame) -> DataFrame:
    """Aggregate earned costs into per-org subtotals and a grand total."""
    measures = [
        expr("count(txn_id) AS txns"),
        *(total(name, 6).alias(name) for name in _AMOUNT_COLUMNS),
    ]
    return aggregate_with_subtotals(
        earned_costs, "row_level", {"ORG": ["org_code"], "TOTAL": []}, measures
    )


def format_spreadsheet_lines(earned_costs: DataFrame) -> DataFrame:
    """Format each row as a `csv_line` and assign its `row_no` in report order.

    Each line starts with an equals sign so that spreadsheets preserve the org code's leading zeros.
    """
    fields = (
        quote_csv_field(format_dollars(name, 8) if name in _AMOUNT_COLUMNS else name)
        for name in CSV_FIELDS
    )
    numbered = rank_rows(earned_costs, [], nulls_last(*ABSORPTION_ORDER), "row_no")
    return numbered.select(
        "row_no", "txn_id", concat(lit("="), concat_ws(",", *fields)).alias("csv_line")
    )
