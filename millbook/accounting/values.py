"""Booked values of inventory transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx

from millbook.accounting.lines import STOCK_LINE
from millbook.costing.unit_costs import ITEM_ORG
from millbook.functions.filters import equal_to, in_date_range
from millbook.operators.joins import join_skewed
from millbook.plans.scratch import materialize
from millbook.sources.tables import Tables

VALUE_SORT_KEYS = {
    "date": ("txn_ts", "line_id"),
    "batch": ("batch_id", "line_id"),
    "item": ("item_number", "line_id"),
    "type": ("type_name", "line_id"),
    "operating_unit": ("operating_unit", "line_id"),
    "org": ("org_code", "line_id"),
}

# Extra descriptive columns included in the exported report.
VALUE_DETAIL_COLUMNS = (
    "operating_unit",
    "uom",
    "item_type",
    "reason_code",
    "batch_size",
)

_COST_ELEMENT_EXPR = """
    CASE WHEN element_id = 1 THEN 'Material'
         WHEN element_id = 3 THEN 'Resource'
         WHEN element_id = 2 OR (element_id = 5 AND costing = 'DISCRETE') THEN 'Overhead'
    END"""

# Miscellaneous transactions are sometimes booked with the wrong sign, so derive it from the transaction type.
_SIGNED_VALUE_EXPR = """
    CASE direction WHEN 'MISCELLANEOUS ISSUE' THEN -abs(base_value)
                   WHEN 'MISCELLANEOUS RECEIPT' THEN abs(base_value)
                   ELSE base_value END"""

_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def get_values_by_cost_element(
    tables: Tables,
    date_from: date | None = None,
    date_to: date | None = None,
    batch: str | None = None,
    lot: str | None = None,
    txn_type: str | None = None,
    item: str | None = None,
    org: str | None = None,
    operating_unit: str | None = None,
    legal_entity: str | None = None,
) -> DataFrame:
    """Return one row per stock line matching its org's costing method, for items costed by that method in the org."""
    setup = tables.setup
    orgs = tables.orgs.filter(
        equal_to(org_code=org, operating_unit=operating_unit, legal_entity=legal_entity)
    )
    costing_methods = orgs.selectExpr(
        "org_id",
        "CASE process_enabled WHEN 'Y' THEN 'PROCESS' WHEN 'N' THEN 'DISCRETE' END AS costing",
    )
    costed_items = tables.item_costs.selectExpr(*ITEM_ORG, "cost_kind AS costing")
    costed_items = setup.attach(
        costed_items, costing_methods, ["org_id", "costing"], "left_semi"
    ).distinct()
    items = tables.org_items.filter(equal_to(item_number=item)).select(
        *ITEM_ORG, "item_number", "item_type"
    )
    txn_types = (
        setup.codes("TXN_TYPE")
        .filter(equal_to(description=txn_type))
        .selectExpr(
            "code AS type_code",
            "description AS type_name",
            "reason_code",
            "upper(description) AS direction",
        )
    )
    txns = tables.material_txns.filter(
        in_date_range("txn_ts", date_from, date_to) & equal_to(batch_id=batch, lot=lot)
    )
    txns = join_skewed(
        txns, items.join(costed_items, list(ITEM_ORG)), ITEM_ORG, "inner"
    )
    lines = tables.acct_lines.filter(STOCK_LINE).select(
        "line_id", "txn_id", "costing", "element_id", "base_value"
    )
    # Join the name lookups last to keep their columns out of the shuffles.
    txn_lines = setup.attach(
        join_skewed(lines, txns, ["txn_id", "costing"], "inner"),
        txn_types,
        "type_code",
        "inner",
    )
    return setup.with_org(
        txn_lines, "legal_entity", "operating_unit", "org_code"
    ).selectExpr(
        "line_id",
        "txn_id",
        "txn_ts",
        "legal_entity",
        "org_code",
        "item_number",
        "type_name",
        "batch_id",
        "lot",
        "subinventory",
        f"{_COST_ELEMENT_EXPR} AS cost_element",
        "quantity",
        f"{_SIGNED_VALUE_EXPR} AS total_value",
        *VALUE_DETAIL_COLUMNS,
    )


def compute_value_percentiles(tables: Tables, accuracy: int = 1000) -> DataFrame:
    """Compute the approximate median and upper percentiles of absolute transaction value by org and type.

    Each percentile is an actual value from the group, with a rank error of at most group size / `accuracy`. The
    sketch uses doubles, so each estimate is joined back to its group to recover the exact decimal value.
    """
    values = (
        tables.acct_lines.filter(f"{STOCK_LINE} AND base_value IS NOT NULL")
        .groupBy("txn_id")
        .agg(expr("CAST(abs(sum(base_value)) AS decimal(38,6)) AS txn_value"))
    )
    group_keys = ["org_id", "type_code"]
    txn_values = materialize(
        tables.material_txns.join(values, "txn_id").select(*group_keys, "txn_value")
    )
    sketch = percentile_approx(
        col("txn_value").cast("double"), list(_PERCENTILES.values()), accuracy
    )
    estimates = txn_values.groupBy(*group_keys).agg(sketch.alias("estimates"))
    decimal_percentiles = (
        expr(
            f"min(IF(double(txn_value) = estimates[{index}], txn_value, NULL)) AS {name}"
        )
        for index, name in enumerate(_PERCENTILES)
    )
    return (
        join_skewed(txn_values, estimates, group_keys, "inner")
        .groupBy(*group_keys)
        .agg(expr("count(*) AS txns"), *decimal_percentiles)
    )
