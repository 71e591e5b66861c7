"""Unit costs per item and org, calculated with each org's costing method.

Discrete orgs have a single frozen cost that applies to all dates. Process orgs have one cost per period.
Cost details have no unique key and may contain duplicates, so they are deduplicated regardless of cost level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull

from millbook.operators.distinct import apply_by_key_size, first_per_key
from millbook.operators.joins import join_skewed
from millbook.sources.tables import Tables

ALL_PERIODS = "ALL"
ITEM_ORG = ("item_id", "org_id")

FROZEN_COST_FILTER = "cost_kind = 'DISCRETE' AND cost_type = 'Frozen'"
PENDING_COST_FILTER = "cost_kind = 'DISCRETE' AND cost_type = 'Pending'"
ACTIVE_PROCESS_COST_FILTER = "cost_kind = 'PROCESS' AND delete_mark = 0"
ACTIVE_ACCOUNTING_COST_FILTER = "cost_kind = 'ACCOUNTING' AND delete_mark = 0"

# Filters that select the cost details summed for each cost basis.
COST_BASIS_FILTERS = {
    "accounting_cost": f"({FROZEN_COST_FILTER}) OR ({ACTIVE_ACCOUNTING_COST_FILTER})",
    "component_cost": f"({FROZEN_COST_FILTER}) OR ({ACTIVE_PROCESS_COST_FILTER})",
    "lower_cost": f"({FROZEN_COST_FILTER} AND cost_level = 2) OR ({ACTIVE_PROCESS_COST_FILTER} AND cost_level = 1)",
}

_COST_KEY = (*ITEM_ORG, "period_code", "is_discrete")
# Deduplication key for cost details.
_DETAIL_KEY = (*_COST_KEY, "component", "resource_code", "rate", "item_cost")


def unit_costs(
    tables: Tables,
    bases: Sequence[str] = tuple(COST_BASIS_FILTERS),
    period: str | None = None,
    *,
    gather: bool = False,
) -> DataFrame:
    """Return one row per item, org and period (ALL for discrete orgs), with `is_discrete` and a column per basis.

    `accounting_cost` is the ledger total, `component_cost` is the sum of the cost components, and
    `lower_cost` is the portion of that sum from lower production levels.

    Setting `gather` produces the same result with one shuffle instead of two, but needs an extra scan to count
    rows per key. This is worthwhile when reading the whole table.
    """
    details = tables.item_costs.filter(
        " OR ".join(COST_BASIS_FILTERS[basis] for basis in bases)
    )
    period_filter = (
        isnotnull("period_code") if period is None else col("period_code") == period
    )
    details = (
        tables.setup.with_org(details, "process_enabled")
        .withColumn("is_discrete", expr("cost_kind = 'DISCRETE'"))
        .filter("process_enabled = IF(is_discrete, 'N', 'Y')")
        .filter(col("is_discrete") | period_filter)
    )
    details = details.selectExpr(
        *ITEM_ORG,
        f"IF(is_discrete, '{ALL_PERIODS}', period_code) AS period_code",
        "is_discrete",
        "CASE cost_kind WHEN 'DISCRETE' THEN cost_element WHEN 'PROCESS' THEN cost_class END AS component",
        "IF(is_discrete, resource_code, NULL) AS resource_code",
        "IF(is_discrete, rate, NULL) AS rate",
        "item_cost",
        *(f"{COST_BASIS_FILTERS[basis]} AS in_{basis}" for basis in bases),
    )
    if not gather:
        return _sum_costs_multi_stage(details, bases)
    return apply_by_key_size(
        details,
        ITEM_ORG,
        gathered=lambda df: _sum_costs_single_sort(df, bases),
        spread=lambda df: _sum_costs_multi_stage(df, bases),
    )


def _sum_costs_multi_stage(details: DataFrame, bases: Sequence[str]) -> DataFrame:
    deduplicated = details.groupBy(*_DETAIL_KEY).agg(
        *(expr(f"bool_or(in_{basis}) AS in_{basis}") for basis in bases)
    )
    return deduplicated.groupBy(*_COST_KEY).agg(*map(_sum_for_basis, bases))


def _sum_costs_single_sort(details: DataFrame, bases: Sequence[str]) -> DataFrame:
    # Only `lower_cost` depends on cost level. Among duplicates of the same cost kind, prefer a row included in it.
    cost_kind_flags = [f"in_{basis}" for basis in bases if basis != "lower_cost"]
    deduplicated = first_per_key(
        details,
        [*_DETAIL_KEY, *cost_kind_flags],
        *(desc(f"in_{basis}") for basis in bases),
    )
    # A string aggregate forces sort-based aggregation, which reuses the sort above instead of building two hash tables.
    return (
        deduplicated.groupBy(*_COST_KEY)
        .agg(expr("any_value(period_code) AS period"), *map(_sum_for_basis, bases))
        .selectExpr(*ITEM_ORG, "period AS period_code", "is_discrete", *bases)
    )


def _sum_for_basis(basis: str) -> Column:
    return expr(
        f"CAST(sum(IF(in_{basis}, item_cost, NULL)) AS decimal(18,6)) AS {basis}"
    )


def with_unit_cost(
    df: DataFrame, tables: Tables, basis: str, *, gather: bool = False
) -> DataFrame:
    """Add `unit_cost` for each row's item, org and `period_code`, or null if no cost matches.

    See `unit_costs` for `gather`.
    """
    costing_methods = tables.orgs.selectExpr(
        "org_id", "process_enabled = 'N' AS _is_discrete"
    )
    keyed_df = tables.setup.attach(df, costing_methods, "org_id").withColumn(
        "_cost_period", expr(f"IF(_is_discrete, '{ALL_PERIODS}', period_code)")
    )
    costs = unit_costs(tables, [basis], gather=gather).selectExpr(
        *ITEM_ORG, "period_code AS _cost_period", f"{basis} AS unit_cost"
    )
    return join_skewed(keyed_df, costs, [*ITEM_ORG, "_cost_period"]).drop(
        "_is_discrete", "_cost_period"
    )


def compute_cost_coverage(tables: Tables) -> DataFrame:
    """Return a `coverage` struct of the periods with a non-zero accounting cost per item and org. See `is_costed`.

    Attaching it to the item lets the interfaces validate both item and cost in a single join. The size of the
    periods array is bounded by the number of calendar periods.
    """
    calendar = tables.setup.codes("PERIOD").selectExpr(
        "code AS period_code", "code AS calendar_period"
    )
    costs = unit_costs(tables, ["accounting_cost"]).filter("accounting_cost <> 0")
    return (
        tables.setup.attach(costs, calendar, "period_code")
        .groupBy(*ITEM_ORG)
        .agg(
            expr(
                "struct(bool_or(is_discrete) AS always, collect_set(calendar_period) AS periods) AS coverage"
            )
        )
    )


def is_costed(coverage_col: str) -> str:
    """Return a non-nullable SQL predicate that checks `period_code` is set and included in `coverage_col`."""
    covered_expr = (
        f"{coverage_col}.always OR array_contains({coverage_col}.periods, period_code)"
    )
    return f"(period_code IS NOT NULL AND coalesce({covered_expr}, false))"
