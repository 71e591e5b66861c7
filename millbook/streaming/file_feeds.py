"""Streaming ingestion from drop folders. Each file version is processed exactly once, regardless of arrival time."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from millbook.costing.imports import get_latest_material_costs, validate_cost_records
from millbook.costing.unit_costs import ITEM_ORG
from millbook.feeds.folders import read_folder_stream, with_positions
from millbook.feeds.intake import INGESTED_FILES, DropFolderSnapshot
from millbook.feeds.layouts import (
    CREATE_OPERATION,
    PROCESS_COST,
    UPDATE_OPERATION,
    Layout,
)
from millbook.operators.aggregates import last_per_key
from millbook.operators.joins import join_skewed
from millbook.plans.scratch import materialize
from millbook.sources.keyed import KeyedTable
from millbook.sources.store import Run, Store
from millbook.sources.tables import Tables
from millbook.streaming.runner import for_each_batch, with_clock

OPERATION_FEEDS = (CREATE_OPERATION, UPDATE_OPERATION)
OPERATION_RECORDS = "operation_records"
INVALID_COSTS = "process_cost_invalid"
MATERIAL_COSTS = KeyedTable(
    "process_material_costs",
    ITEM_ORG,
    "item_id bigint, org_id bigint, file_name string, line_no bigint, material_cost decimal(18,6), versions bigint",
    # Order by file name so a late-arriving file can't overwrite a newer cost. The latest revision breaks ties.
    lambda costs: last_per_key(
        costs,
        ITEM_ORG,
        ["file_name", "revision", "line_no"],
        versions=F.sum("versions"),
    ),
)


def _build_feed_stream_writer(
    job: Callable[..., None],
    layouts: Sequence[Layout],
    source: str,
    store: Store,
    tables: Tables,
    max_bytes: int | None,
    archive: str | None,
) -> DataStreamWriter:
    """Build a feed's stream writer. The file source only detects new paths, so each trigger checks for overwrites."""
    stream = with_clock(
        read_folder_stream(
            store.spark, source, [layout.file_pattern for layout in layouts], max_bytes
        )
    )
    return for_each_batch(
        stream,
        job,
        store,
        tables,
        prepare=with_positions,
        source=source,
        archive=archive,
    )


def operation_file_stream(
    source: str,
    store: Store,
    tables: Tables,
    max_bytes: int | None = None,
    *,
    archive: str | None = None,
) -> DataStreamWriter:
    """Ingest operation files arriving in `source` into typed staging and archive them."""
    return _build_feed_stream_writer(
        stage_operation_batch,
        OPERATION_FEEDS,
        source,
        store,
        tables,
        max_bytes,
        archive,
    )


def stage_operation_batch(
    run: Run, *, batch: DataFrame, source: str, archive: str | None
) -> None:
    """Stage records from new file versions that match their feed layout, and quarantine the rest."""
    snapshot = DropFolderSnapshot(run, OPERATION_FEEDS, source, archive, streamed=batch)
    if snapshot.is_empty():
        return
    for layout in OPERATION_FEEDS:
        run.append(
            OPERATION_RECORDS,
            run.stamp(
                snapshot.records(layout).withColumn("loaded_in", lit(run.version))
            ),
        )


def operation_records(store: Store) -> DataFrame:
    """Return the staged records from each file's latest version, with the fields of both layouts."""
    fields = CREATE_OPERATION.fields | UPDATE_OPERATION.fields
    fields_ddl = ", ".join(
        f"{name} {field_type.sql_type}" for name, field_type in fields.items()
    )
    schema = (
        f"file_name string, line_no bigint, feed string, {fields_ddl}, loaded_in int"
    )
    latest = INGESTED_FILES.read(store).filter(
        col("reader") == stage_operation_batch.__name__
    )
    return join_skewed(
        store.read_or_empty(OPERATION_RECORDS, schema),
        latest,
        ["file_name", "loaded_in"],
        "left_semi",
    )


def process_cost_stream(
    source: str,
    store: Store,
    tables: Tables,
    max_bytes: int | None = None,
    *,
    archive: str | None = None,
) -> DataStreamWriter:
    """Keep `MATERIAL_COSTS` up to date from the process cost files that arrive in `source`."""
    return _build_feed_stream_writer(
        upsert_cost_batch, [PROCESS_COST], source, store, tables, max_bytes, archive
    )


def upsert_cost_batch(
    run: Run, *, batch: DataFrame, source: str, archive: str | None
) -> None:
    """Upsert the latest costs from new file versions and resubmitted rejects without reading the target table."""
    snapshot = DropFolderSnapshot(run, [PROCESS_COST], source, archive, streamed=batch)
    if snapshot.is_empty():
        return
    records, pending_rejects = snapshot.delivery(PROCESS_COST)
    validated = validate_cost_records(records, run.tables, PROCESS_COST)
    validated = materialize(
        run.counted(validated, valid="status = 'VALID'", errors="status = 'ERROR'")
    )
    run.append(INVALID_COSTS, run.stamp(validated.filter("status = 'ERROR'")))
    snapshot.hold_back(
        PROCESS_COST, validated.filter("status = 'ERROR'"), pending_rejects
    )
    MATERIAL_COSTS.upsert(run, get_latest_material_costs(validated))
