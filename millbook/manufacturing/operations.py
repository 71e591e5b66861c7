"""Transformations for creating production operations and updating their resource usage.

Operations have no item key. An operation matches an item when its number contains the item number as a substring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, isnull, lit, when

from millbook.costing.unit_costs import ITEM_ORG, ACTIVE_PROCESS_COST_FILTER
from millbook.feeds.parsing import FILE_ORDER
from millbook.functions.filters import equal_to
from millbook.functions.rules import Rule, failed_rule_codes, error_text
from millbook.operators.aggregates import last_per_key
from millbook.operators.joins import (
    join_on_substring,
    join_skewed,
    unique_value_or_null,
)
from millbook.operators.merge import union_by_name
from millbook.plans.scratch import materialize
from millbook.sources.tables import Tables

RESOURCE_KEY = ("oprn_no", "activity", "resource_code")

# The resource code for an operation's yield loss, and the host system's status code for an approved operation.
YIELD_RESOURCE = "YIELD_RES"
APPROVED_FOR_USE = 700

_RULES = (
    Rule(
        "NAME",
        "oprn_no IS NULL OR activity IS NULL",
        "The operation number or activity is missing",
    ),
    Rule("ORG", "org_id IS NULL", "The org is unknown"),
    Rule("UOM", "uom IS NULL", "The item is unknown or has no single unit of measure"),
    Rule(
        "CLASS",
        "cost_class IS NULL",
        "The resource is unknown or has no single cost class",
    ),
)
_DUPLICATE_RULE = Rule(
    "DUPLICATE",
    "size(errors) = 0 AND (resource.in_table OR resource.first_record <> struct(file_name, line_no))",
    "The operation already has this resource in this activity",
)


def _summarize_key_occurrences(
    valid_records: DataFrame,
    resources: DataFrame,
    keys: tuple[str, ...],
    output_col: str,
) -> DataFrame:
    """Return a struct per incoming key: whether it exists in `resources`, its max status there, and its first valid record."""
    existing = resources.selectExpr(*keys, "true AS in_table", "oprn_status")
    incoming = valid_records.selectExpr(
        *keys, "false AS in_table", "struct(file_name, line_no) AS record"
    )
    summary_fields = "bool_or(in_table) AS in_table, max(oprn_status) AS status, min(record) AS first_record"
    summaries = (
        union_by_name([existing, incoming])
        .groupBy(*keys)
        .agg(expr(f"struct({summary_fields}) AS {output_col}"))
    )
    return summaries.filter(f"{output_col}.first_record IS NOT NULL")


def validate_new_resources(records: DataFrame, tables: Tables) -> DataFrame:
    """Look up each record's org, unit of measure and cost class, and add its validation `errors`.

    The first valid record of a new operation becomes its primary resource, and the operation is approved for use.
    """
    resources = tables.operation_resources
    item_uoms = tables.org_items.groupBy("item_number").agg(
        unique_value_or_null("uom").alias("uom")
    )
    cost_classes = resources.groupBy("resource_code").agg(
        unique_value_or_null("cost_class").alias("cost_class")
    )
    df = tables.setup.attach(
        records, tables.orgs.select("org_code", "org_id"), "org_code"
    )
    df = join_skewed(
        join_skewed(df, item_uoms, "item_number"), cost_classes, "resource_code"
    )
    df = materialize(df.withColumn("errors", failed_rule_codes(_RULES)))
    valid_records = df.filter("size(errors) = 0")
    df = join_skewed(
        df,
        _summarize_key_occurrences(valid_records, resources, RESOURCE_KEY, "resource"),
        RESOURCE_KEY,
    )
    df = join_skewed(
        df,
        _summarize_key_occurrences(valid_records, resources, ("oprn_no",), "operation"),
        "oprn_no",
    )
    creates_operation = (
        "NOT operation.in_table AND operation.first_record = struct(file_name, line_no)"
    )
    return (
        df.withColumn("errors", concat("errors", failed_rule_codes([_DUPLICATE_RULE])))
        .withColumns(
            {
                "is_primary": expr(
                    f"IF(size(errors) = 0, int({creates_operation}), NULL)"
                ),
                "oprn_status": expr(
                    f"IF(operation.in_table, operation.status, {APPROVED_FOR_USE})"
                ),
                "error_text": error_text("errors", (*_RULES, _DUPLICATE_RULE)),
            }
        )
        .drop("resource", "operation")
    )


def match_usage_updates(resources: DataFrame, updates: DataFrame) -> DataFrame:
    """Join updates to resource rows on resource code where the operation number contains the item number.

    Updates are first deduplicated to the latest per item and resource; `matches` holds the original record count.
    """
    keys = ("resource_code", "item_number")
    latest = last_per_key(
        updates.select(*keys, *FILE_ORDER, "new_value"),
        keys,
        FILE_ORDER,
        matches=count("*"),
    )
    return join_on_substring(
        resources.select(*RESOURCE_KEY),
        "oprn_no",
        latest,
        "item_number",
        on=["resource_code"],
    )


def get_latest_updates(matched: DataFrame) -> DataFrame:
    """Return the latest update for each resource row, with the total number of matching updates in `matches`."""
    return last_per_key(
        matched.drop("item_number"), RESOURCE_KEY, FILE_ORDER, matches=F.sum("matches")
    )


def validate_usage_updates(updates: DataFrame, matched: DataFrame) -> DataFrame:
    """Add an `error_text` column, populated for updates that match no operation."""
    join_keys = ("resource_code", "item_number")
    return (
        join_skewed(
            updates,
            matched.selectExpr(*join_keys, "true AS applies").distinct(),
            join_keys,
        )
        .withColumn(
            "error_text",
            when(isnull("applies"), "No operation for this item has the resource"),
        )
        .drop("applies")
    )


def compute_yield_usages(tables: Tables, period: str) -> DataFrame:
    """Compute `new_value` as yield factor times lower-level material cost for each item with a yield factor.

    A missing cost defaults to 0. Items whose cost differs across rows or orgs are flagged as `ambiguous`.
    """
    process_items = tables.org_items.filter("process_category IS NOT NULL").select(
        *ITEM_ORG
    )
    material_filter = equal_to(period_code=period, cost_class="RMW", cost_level=1)
    costs = (
        join_skewed(
            tables.item_costs.filter(ACTIVE_PROCESS_COST_FILTER).filter(
                material_filter
            ),
            process_items,
            ITEM_ORG,
            "left_semi",
        )
        .groupBy("item_id")
        .agg(
            expr("min(item_cost) AS lowest_cost"),
            expr("max(item_cost) AS highest_cost"),
        )
    )
    items = tables.master_items.filter("yield_factor IS NOT NULL")
    return items.join(costs, "item_id", "left").selectExpr(
        "item_number",
        "lowest_cost",
        "highest_cost",
        "NOT lowest_cost <=> highest_cost AS ambiguous",
        "CAST(round(coalesce(lowest_cost, 0) * yield_factor, 5) AS decimal(18,6)) AS new_value",
    )


def find_ambiguous_items(usages: DataFrame) -> DataFrame:
    """Return the items skipped because of ambiguous costs, with their lowest and highest cost."""
    return usages.filter("ambiguous").select(
        "item_number", "lowest_cost", "highest_cost"
    )


def resolve_yield_usages(resources: DataFrame, usages: DataFrame) -> DataFrame:
    """Return the `new_value` for each yield-loss resource. If several items match, use the greatest `item_number`."""
    yield_resources = resources.filter(equal_to(resource_code=YIELD_RESOURCE)).select(
        *RESOURCE_KEY
    )
    valid_usages = usages.filter("NOT ambiguous").select("item_number", "new_value")
    return last_per_key(
        join_on_substring(yield_resources, "oprn_no", valid_usages, "item_number"),
        RESOURCE_KEY,
        ["item_number"],
    )


def with_old_usage(updates: DataFrame, resources: DataFrame) -> DataFrame:
    """Add the `old_usage` that each update replaces."""
    return updates.join(
        resources.selectExpr(*RESOURCE_KEY, "resource_usage AS old_usage"),
        list(RESOURCE_KEY),
    )


def with_usage_changes(resources: DataFrame, changes: DataFrame) -> DataFrame:
    """Left join resource rows to a run's changes, adding `updated`, `old_usage` and `new_usage`."""
    joined = resources.join(
        changes.withColumn("updated", lit(True)), list(RESOURCE_KEY), "left"
    )
    usage_cols = {
        "old_usage": expr("IF(updated, old_usage, resource_usage)"),
        "new_usage": col("resource_usage"),
    }
    return joined.withColumns(usage_cols).fillna({"updated": False})
