"""Validation rules for staged stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, struct, upper

from millbook.costing.unit_costs import compute_cost_coverage, is_costed
from millbook.functions.rules import Rule, failed_rule_codes, error_text
from millbook.functions.text import trim_to_null
from millbook.inventory.derivation import IS_NEW, LOOKUP_COLUMNS, derive_fields
from millbook.sources.tables import Tables

# Legacy codes. Reasons: TI transfer in, TO transfer out, RB, RS and PA production. Codes: A add, D deduct.
IS_TRANSFER_IN = "(reason_code = 'TI' AND transaction_code = 'A')"
IS_TRANSFER_OUT = "(reason_code = 'TO' AND transaction_code = 'D')"
TRANSFER = f"({IS_TRANSFER_IN} OR {IS_TRANSFER_OUT})"
IS_PRODUCTION_OUTPUT = "(reason_code IN ('RB', 'RS', 'PA') AND transaction_code = 'A')"

PRECHECKS = (
    Rule(
        "ITEM_ORG",
        "item_id IS NULL",
        "The item is not set up in the org of the source warehouse",
    ),
    Rule(
        "DEST_REQUIRED",
        f"{IS_TRANSFER_IN} AND dest_warehouse IS NULL",
        "An arrival needs a destination warehouse",
    ),
)

RULES = (
    Rule(
        "TYPE",
        "type_code IS NULL",
        "Reason, code and status select no single transaction type",
    ),
    Rule("QUANTITY", "transaction_quantity < 0", "The quantity is negative"),
    Rule(
        "PRODUCING_ORG",
        f"type_code IS NOT NULL AND {IS_PRODUCTION_OUTPUT} AND producing_org IS NULL",
        "Production output needs a producing org",
    ),
    Rule(
        "SUBINVENTORY",
        "subinventory IS NULL",
        "The item's catalog group has no single subinventory",
    ),
    Rule(
        "COST",
        f"NOT {is_costed('item.coverage')}",
        "The item has no cost in the source org on that day",
    ),
    Rule("ACCOUNT", "account_segments IS NULL", "The reason has no account"),
    Rule(
        "DEST_ORG",
        "dest_warehouse IS NOT NULL AND dest_org_id IS NULL",
        "The destination warehouse belongs to no single org",
    ),
    Rule(
        "DEST_SUBINVENTORY",
        "dest_org_id IS NOT NULL AND dest_subinventory IS NULL",
        "The item has no subinventory in the destination org",
    ),
    Rule(
        "DEST_COST",
        f"dest_org_id IS NOT NULL AND {TRANSFER} AND NOT {is_costed('dest_item.coverage')}",
        "The item has no cost in the destination org on that day",
    ),
)


def requeue_errors(staging: DataFrame) -> DataFrame:
    """Reset rejected rows to NEW so they are revalidated with their current values."""
    return staging.withColumn(
        "status_flag", expr("IF(status_flag = 'ERROR', 'NEW', status_flag)")
    )


def prune_lookup_tables(staging: DataFrame, tables: Tables) -> Tables:
    """Filter the item and cost tables to the items in `staging`, so validating a small batch shuffles few cost rows."""
    tables = tables.narrowed(
        staging.select(trim_to_null("item_segment1").alias("item_number")), "org_items"
    )
    return tables.narrowed(tables.org_items.select("item_id"), "item_costs")


def validate_new_rows(staging: DataFrame, tables: Tables) -> DataFrame:
    """Validate each new row and return its lookup columns, `errors` and `status` (PROCESSED or ERROR).

    The original row is preserved in the `staged` struct to avoid a join downstream.
    """
    new_rows = staging.filter(IS_NEW).withColumn("staged", struct("*"))
    item_numbers = tables.org_items.select("item_id", "item_number").distinct()
    cost_coverage = (
        compute_cost_coverage(tables).join(item_numbers, "item_id").drop("item_id")
    )
    # A destination org may have a cost for an item that isn't set up there; such rows have a null item_id.
    items = tables.org_items.join(cost_coverage, ["org_id", "item_number"], "full")
    derived = derive_fields(new_rows, tables.setup, items, "coverage")
    return (
        tables.setup.with_period(derived, "transaction_date")
        .withColumn("errors", failed_rule_codes(RULES, PRECHECKS))
        .withColumn("status", expr("IF(size(errors) = 0, 'PROCESSED', 'ERROR')"))
        .select("staged", *LOOKUP_COLUMNS, "errors", "status")
    )


def to_staging_rows(validated: DataFrame) -> DataFrame:
    """Convert validation results back to staging rows with the new status, error text and error codes."""
    return (
        validated.select("staged.*", "status", "errors")
        .withColumns(
            {
                "status_flag": col("status"),
                "error_description": error_text("errors", PRECHECKS + RULES),
            }
        )
        .drop("status")
    )


def summarize_rejects_by_rule(validated: DataFrame) -> DataFrame:
    """Return the reject count and oldest transaction date per source warehouse and failed rule.

    `only_error` counts the movements that fail only this rule and would post once it passes.
    """
    return (
        validated.withColumn("rule", explode("errors"))
        .groupBy(
            upper(trim_to_null("staged.source_warehouse")).alias("source_warehouse"),
            "rule",
        )
        .agg(
            expr("count(*) AS rejected"),
            expr("count_if(size(errors) = 1) AS only_error"),
            expr("min(staged.transaction_date) AS oldest_ts"),
        )
    )
