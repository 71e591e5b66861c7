"""Manual corrections to rejected staging rows. They are persisted in the store, so input files need no rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from millbook.sources.schemas import FIXABLE_STAGING_FIELDS

# Schema of a single correction to a staging row. A null leaves the field unchanged.
STAGING_FIX_SCHEMA = f"fix_id bigint, source_header_id bigint, {FIXABLE_STAGING_FIELDS}"


def get_effective_staging_fixes(
    rejected: DataFrame, fixes: DataFrame, applied: DataFrame
) -> DataFrame:
    """Return one merged fix for each rejected row whose corrected values differ from those already `applied`.

    Each field takes its latest non-null value by fix_id. Fixes may omit fields. Fixes for other rows are ignored.
    """
    fields = applied.drop("source_header_id").columns
    latest_values = (
        expr(f"max_by({name}, fix_id) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in fields
    )
    return (
        fixes.unionByName(applied.limit(0), allowMissingColumns=True)
        .groupBy("source_header_id")
        .agg(*latest_values)
        .join(rejected, "source_header_id", "left_semi")
        .join(
            applied.select("source_header_id", struct(*fields).alias("before")),
            "source_header_id",
            "left",
        )
        .withColumns(
            {
                name: coalesce(name, f"before.{name}").cast(
                    applied.schema[name].dataType
                )
                for name in fields
            }
        )
        .filter(" OR ".join(f"NOT {name} <=> before.{name}" for name in fields))
        .drop("before")
    )
