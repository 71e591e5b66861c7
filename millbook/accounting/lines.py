"""SQL predicates for accounting line types. Each stock line is balanced by an offset line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from millbook.operators.joins import join_skewed

PROCESS_STOCK_LINE = (
    "(costing = 'PROCESS' AND valuation_type = 'STD' AND line_type = 'INV')"
)
DISCRETE_STOCK_LINE = "(costing = 'DISCRETE' AND line_type <> '2')"
STOCK_LINE = f"({PROCESS_STOCK_LINE} OR {DISCRETE_STOCK_LINE})"

FINAL_JOURNAL = "journal_status = 'F'"


def get_lines_for_txns(
    lines: DataFrame, txns: DataFrame, **measures: Column
) -> DataFrame:
    """Return `txn_id` and the given measures for the accounting lines that belong to `txns`.

    Accounting lines are the largest table, so they are projected and filtered before any aggregation.
    An inner join keeps the projection before the shuffle, and cannot duplicate lines because `txn_id` is unique.
    """
    projected_lines = lines.select(
        "txn_id", *(measure.alias(name) for name, measure in measures.items())
    )
    return join_skewed(projected_lines, txns.select("txn_id"), "txn_id", "inner")
