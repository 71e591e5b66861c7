"""Validation of cost records from file feeds, and conversion of valid records into costs to post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, count, expr

from millbook.costing.unit_costs import ITEM_ORG
from millbook.feeds.layouts import DISCRETE_COST, PROCESS_COST, Layout
from millbook.feeds.parsing import FILE_ORDER
from millbook.functions.rules import Rule, failed_rule_codes, error_text
from millbook.functions.text import concat_null_as_empty
from millbook.operators.aggregates import last_per_key
from millbook.operators.joins import join_skewed
from millbook.operators.ordered import rank_rows
from millbook.sources.tables import Tables

UNKNOWN_ITEM_RULE = Rule(
    "NO_ITEM_ORG", "item_id IS NULL", "The item is not set up in this org"
)

# Validation rules for the item flags required by each costing method.
FLAG_RULES = {
    DISCRETE_COST.feed: (
        Rule(
            "NOT_COSTED",
            "NOT costing_enabled <=> 'Y'",
            "Costing is switched off for the item",
        ),
        Rule(
            "NOT_IN_ROLLUP",
            "NOT in_rollup <=> 'Y'",
            "The item is left out of the cost roll-up",
        ),
        Rule("NOT_ASSET", "NOT asset <=> 'Y'", "The item is not carried as an asset"),
    ),
    PROCESS_COST.feed: (
        Rule(
            "NOT_PROCESS_COSTED",
            "NOT process_costed <=> 'Y'",
            "The item is not under process costing",
        ),
        Rule(
            "NOT_RECIPE",
            "NOT recipe_enabled <=> 'Y'",
            "The item may not be used in recipes",
        ),
    ),
}
_FLAG_COLUMNS = (
    "costing_enabled",
    "in_rollup",
    "asset",
    "process_costed",
    "recipe_enabled",
)

NO_SHAPE = "NO_SHAPE"

# The combination of non-null cost columns determines which cost elements a record maps to.
_COST_ELEMENTS_EXPR = f"""
    CASE WHEN material_cost IS NOT NULL AND overhead_pct IS NOT NULL AND coalesce(resource_cost, overhead) IS NULL
         THEN array(('Item', material_cost * 1),
                    ('MAT_OH', round(material_cost * CAST(overhead_pct * 0.01 AS decimal(18,8)), 6)))
         WHEN resource_cost IS NOT NULL AND overhead IS NOT NULL AND coalesce(material_cost, overhead_pct) IS NULL
         THEN array(('CON_RES', resource_cost * 1), ('RES_OH', round(resource_cost * overhead, 6)))
         WHEN yield_cost IS NOT NULL AND coalesce(material_cost, overhead_pct, resource_cost, overhead) IS NULL
         THEN array(('YIELD_RES', yield_cost * 1))
         ELSE array(('{NO_SHAPE}', NULL))
    END"""


def check_item_flags(df: DataFrame, layout: Layout) -> DataFrame:
    """Validate the item flag columns in `df`, adding `errors`, `status` (VALID or ERROR) and `error_text`."""
    rules = FLAG_RULES[layout.feed]
    return (
        df.withColumn("errors", failed_rule_codes(rules, screens=[UNKNOWN_ITEM_RULE]))
        .withColumn("status", expr("IF(size(errors) = 0, 'VALID', 'ERROR')"))
        .withColumn("error_text", error_text("errors", (UNKNOWN_ITEM_RULE, *rules)))
        .drop(*_FLAG_COLUMNS)
    )


def validate_cost_records(
    records: DataFrame, tables: Tables, layout: Layout
) -> DataFrame:
    """Look up each record's `item_id` and `org_id`, then validate it with `check_item_flags`."""
    items = tables.setup.with_org(tables.org_items, "org_code").select(
        "org_code", "item_number", *ITEM_ORG, *_FLAG_COLUMNS
    )
    return check_item_flags(
        join_skewed(records, items, ["org_code", "item_number"]), layout
    )


def expand_cost_elements(validated_records: DataFrame) -> DataFrame:
    """Explode each valid discrete record into one row per cost element.

    A record with an unrecognized combination of cost columns yields one NO_SHAPE row, so that it is reported
    rather than silently dropped.
    """
    return (
        validated_records.filter("status = 'VALID'")
        .selectExpr(
            *FILE_ORDER,
            *ITEM_ORG,
            f"inline({_COST_ELEMENTS_EXPR}) AS (resource_code, cost)",
        )
        .selectExpr(
            *FILE_ORDER,
            "resource_code",
            *ITEM_ORG,
            "CAST(cost AS decimal(38,6)) AS cost",
        )
    )


def get_latest_material_costs(validated_records: DataFrame) -> DataFrame:
    """Return the last valid process record with a material cost for each item and org, by file order.

    `versions` is the number of such records before deduplication.
    """
    valid_costs = validated_records.filter(
        "status = 'VALID' AND material_cost IS NOT NULL"
    )
    return last_per_key(
        valid_costs.select(*ITEM_ORG, *FILE_ORDER, "material_cost"),
        ITEM_ORG,
        FILE_ORDER,
        versions=count("*"),
    )


def build_error_list(validated_records: DataFrame) -> DataFrame:
    """Format invalid records as `org-item=codes`, numbered per feed in file order."""
    entry = concat_null_as_empty(
        "=",
        concat_null_as_empty("-", "org_code", "item_number"),
        array_join("errors", ";"),
    )
    invalid_records = validated_records.filter("status = 'ERROR'").select(
        "feed", *FILE_ORDER, entry.alias("entry")
    )
    return rank_rows(invalid_records, ["feed"], FILE_ORDER, "error_no").select(
        "feed", "error_no", *FILE_ORDER, "entry"
    )
