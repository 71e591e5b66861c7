"""Ingestion of landed stock movements into staging, enforcing required columns and key uniqueness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    current_timestamp,
    expr,
    isnull,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from millbook.operators.joins import join_skewed
from millbook.operators.merge import union_by_name
from millbook.plans.scratch import materialize
from millbook.sources.overlays import ADMITTED_ROWS
from millbook.sources.store import Run, Store
from millbook.sources.tables import Tables
from millbook.streaming.runner import for_each_batch

QUARANTINE = "staging_quarantine"

KEY = "source_header_id"
REQUIRED_COLUMNS = (
    KEY,
    "transaction_quantity",
    "transaction_uom",
    "transaction_date",
    "transaction_code",
    "source_warehouse",
)

_OUTCOME = "CASE WHEN size(missing) > 0 THEN 'INCOMPLETE' WHEN arrival = holder THEN 'ADMITTED' ELSE 'DUPLICATE' END"


def staging_intake_stream(
    landed: DataFrame, store: Store, tables: Tables
) -> DataStreamWriter:
    """Load a stream of landed rows into staging, quarantining incomplete rows and duplicates.

    Deduplication keeps the first complete row per key. Spark's state store tracks these first arrivals, and each
    micro-batch receives the ones for its keys alongside its rows, so previously staged rows are never read.
    Later jobs on the same store see the accepted rows as part of `inv_staging`.
    """
    missing_columns = array_compact(
        array(*(when(isnull(name), name) for name in REQUIRED_COLUMNS))
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across replays.
    arrival_order = struct(current_timestamp().alias("batch_time"), "row_no")
    records = landed.withColumns({"missing": missing_columns, "arrival": arrival_order})
    first_arrivals = (
        records.filter("size(missing) = 0")
        .groupBy(KEY)
        .agg(F.min("arrival").alias("holder"))
    )
    return for_each_batch(
        union_by_name([records, first_arrivals]), admit_batch, store, tables
    )


def admit_batch(run: Run, *, batch: DataFrame) -> None:
    """Route each landed row in a micro-batch to staging or quarantine."""
    records = batch.filter("holder IS NULL").drop("holder")
    first_arrivals = batch.filter("holder IS NOT NULL").select(KEY, "holder")
    validated = (
        join_skewed(records, first_arrivals, KEY)
        .withColumn("outcome", expr(_OUTCOME))
        .withColumn(
            "kept_row_no", expr("IF(outcome = 'DUPLICATE', holder.row_no, NULL)")
        )
        .drop("arrival", "holder")
    )
    is_valid = "outcome = 'ADMITTED'"
    validated = materialize(
        run.counted(
            validated, landed="true", admitted=is_valid, quarantined=f"NOT {is_valid}"
        )
    )
    run.append(
        ADMITTED_ROWS.name,
        run.stamp(validated.filter(is_valid).drop("outcome", "missing", "kept_row_no")),
    )
    run.append(QUARANTINE, run.stamp(validated.filter(f"NOT {is_valid}")))


def intake_outcomes(store: Store) -> DataFrame:
    """Return each landed row's outcome, with its missing columns or, for a duplicate, the retained row's number."""
    accepted = store.read(ADMITTED_ROWS.name).selectExpr(
        "row_no", KEY, "'ADMITTED' AS outcome", "array() AS missing"
    )
    return union_by_name(
        [
            store.read(QUARANTINE).select(
                "row_no", KEY, "outcome", "missing", "kept_row_no"
            ),
            accepted,
        ]
    )
