"""Parse numbered text lines into typed records. Malformed lines are flagged and never fail the load."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millbook.feeds.layouts import LAYOUTS, Layout
from millbook.operators.merge import union_by_name

FILE_ORDER = ("file_name", "line_no")
QUARANTINE_COLUMNS = (*FILE_ORDER, "feed", "problem", "field_no", "line_text")

# Split on commas outside quotes. Unquoting removes each pair of quotes and keeps one literal
# quote where two pairs are adjacent. Unbalanced quotes yield null.
_SPLIT_FIELDS_EXPR = """
    CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',')
         WHEN (octet_length(line_text) - octet_length(replace(line_text, '"'))) % 2 = 0 THEN transform(
             regexp_extract_all(line_text || ',', '((?:[^,"]++|"[^"]*+")*+),'),
             cell -> regexp_replace(cell, '"([^"]*)"(?=("?))', '$1$2'))
    END"""


def parse_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse each line into a record, skipping headers and blank lines.

    Fields are mapped by position: missing ones are null and extra ones are ignored. `problem` is null for a valid
    record. Otherwise it is QUOTES, or the error code of the first invalid field, whose position is `field_no`.
    """
    fields = list(enumerate(layout.fields.items(), start=1))
    cells = (
        lines.filter("line_no <> 1 AND trim(line_text) <> ''")
        .selectExpr(*FILE_ORDER, "line_text", f"{_SPLIT_FIELDS_EXPR} AS cells")
        .selectExpr(
            "*",
            *(
                f"nullif(trim(get(cells, {pos - 1})), '') AS cell{pos}"
                for pos, _ in fields
            ),
        )
    )
    typed = cells.withColumns(
        {name: field_type.read(f"cell{pos}") for pos, (name, field_type) in fields}
    )
    error_cases = " ".join(
        f"WHEN cell{pos} IS NOT NULL AND {name} IS NULL THEN struct('{field_type.problem}', {pos})"
        for pos, (name, field_type) in fields
    )
    error_expr = (
        f"CASE WHEN cells IS NULL THEN struct('QUOTES', NULL) {error_cases} END"
    )
    # The `inline` generator blocks predicate pushdown on `problem`, which would repeat the split for every field.
    return typed.selectExpr(
        *FILE_ORDER,
        f"'{layout.feed}' AS feed",
        f"inline(array({error_expr})) AS (problem, field_no)",
        "line_text",
        *layout.fields,
    )


def feed_records(lines: DataFrame, layout: Layout) -> DataFrame:
    """Apply `parse_records` to the lines whose file belongs to the feed."""
    return parse_records(lines.filter(layout.owns_file()), layout)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records that conform to their layout."""
    return records.filter("problem IS NULL").drop("problem", "field_no", "line_text")


def quarantined(records: DataFrame) -> DataFrame:
    """Return the malformed records with their raw line and error code."""
    return records.filter("problem IS NOT NULL").select(*QUARANTINE_COLUMNS)


def build_load_summary(
    lines: DataFrame, layouts: Iterable[Layout] = LAYOUTS
) -> DataFrame:
    """Count the records selected, loaded and rejected per file. Files without records have zero counts."""
    outcomes = []
    for layout in layouts:
        feed_lines = lines.filter(layout.owns_file())
        outcomes.append(
            parse_records(feed_lines, layout).selectExpr(
                "file_name", "feed", "problem IS NULL AS loads"
            )
        )
        outcomes.append(feed_lines.selectExpr("file_name", f"'{layout.feed}' AS feed"))
    return (
        union_by_name(outcomes)
        .groupBy("file_name", "feed")
        .agg(
            expr("count(loads) AS selected"),
            expr("count_if(loads) AS loaded"),
            expr("count_if(NOT loads) AS rejected"),
        )
    )
