"""Incremental runs on an existing store must process only new work and match the results of a full scan."""

import random
import re
from datetime import date

import pytest

from millbook import RunContext, Tables
from millbook.housekeeping import compact_store
from millbook.inventory import jobs as inventory
from millbook.inventory.fates import get_row_outcomes
from millbook.inventory.fixes import STAGING_FIX_SCHEMA
from millbook.receipts.queries import dedupe_receipts_nightly
from millbook.streaming.intake import staging_intake_stream
from tests.company import (
    make_run_context,
    collect_sorted_rows,
    shipment,
    staged,
    write_rows,
)
from tests.plans import explain_plan, corrupt_file, written_frames


@pytest.fixture
def land(spark, company_dir, tmp_path):
    """Provide a function that writes or overwrites one file of a table and returns Tables pointing to that table."""
    data_dir = company_dir(po_shipments=[shipment()])

    def write_table_file(table, file_stem, *rows):
        write_rows(table, list(rows), tmp_path / table / f"{file_stem}.parquet")
        return Tables(spark, data_dir, **{table: str(tmp_path / table)})

    return write_table_file


def row(source_header_id, **overrides):
    return staged(source_header_id=source_header_id, **overrides)


def test_incremental_run_skips_processed_files_and_applies_all_fix_types(
    spark, store, land, tmp_path
):
    failed_outbox = dict(request_id=1, process_flag=3)
    rows = (
        row(1),
        row(2, transaction_quantity=-2),
        row(3, status_flag="ERROR"),
        row(4, outbox=failed_outbox),
    )
    land("inv_staging", "a", *rows)
    tables = land("inv_staging", "b", row(5), row(6, item_segment1="typo"))
    store.execute(
        inventory.post_inventory, tables, RunContext("first", date(2024, 6, 20))
    )
    corrupt_file(tmp_path / "inv_staging/a.parquet")

    tables = land("inv_staging", "c", row(7), row(8, reason_code="XX"))
    assert store.execute(
        inventory.post_inventory, tables, make_run_context()
    ).counts == {"total": 2, "valid": 1, "errors": 1}

    fixes = [(1, 2, 9), (2, 2, 3), (3, 2, None), (4, 1, 100), (5, 77, 1)]
    fixes = spark.createDataFrame(
        fixes, "fix_id long, source_header_id long, transaction_quantity int"
    )
    fixes.to(spark.createDataFrame([], STAGING_FIX_SCHEMA).schema).write.parquet(
        str(tmp_path / "fixes")
    )
    fix_counts = [
        store.execute(
            inventory.fix_staging, tables, fixes=str(tmp_path / "fixes")
        ).counts
        for _ in range(2)
    ]
    assert fix_counts == [{"fixed": 1}, {"fixed": 0}]
    tables = land("inv_staging", "b", row(5), row(6))
    reprocess_result = store.execute(
        inventory.post_inventory, tables, make_run_context("again"), reprocess=True
    )
    assert reprocess_result.counts == {"total": 4, "valid": 3, "errors": 1}
    assert collect_sorted_rows(
        store.read("inv_staging_open_rows"), "source_header_id", "waits_as"
    ) == [(8, "ERROR")]
    assert collect_sorted_rows(store.read("requeued_failures"), "source_header_id") == [
        (4,)
    ]

    outcomes_df = get_row_outcomes(
        store,
        land(
            "inv_staging", "a", row(1), row(2), row(3), row(4), row(9, status_flag=None)
        ),
    )
    assert collect_sorted_rows(
        outcomes_df,
        "source_header_id",
        "judged",
        "errors",
        "day(posted_on)",
        "quantity",
        "archived",
    ) == [
        (1, 1, [], 20, 7, False),
        (2, 2, [], 30, 3, True),
        (3, 1, [], 30, 7, True),
        (4, 1, [], 20, 7, False),
        (5, 1, [], 20, 7, False),
        (6, 2, [], 30, 7, True),
        (7, 1, [], 30, 7, True),
        (8, 2, ["TYPE", "ACCOUNT"], None, None, False),
        (9, 0, None, None, None, False),
    ]


def test_switching_source_paths_does_not_post_duplicates(company, store):
    original_tables, relocated_tables = (
        company(inv_staging=[row(1), row(2, status_flag="ERROR")]) for _ in range(2)
    )
    for tables in (original_tables, relocated_tables, original_tables):
        store.execute(inventory.post_inventory, tables)
    assert (
        store.execute(inventory.post_inventory, original_tables, reprocess=True).counts[
            "total"
        ]
        == 1
    )
    assert collect_sorted_rows(store.read(inventory.OUTBOX), "source_header_id") == [
        (1,),
        (2,),
    ]


def test_open_rows_scan_prunes_partitions_by_status(spark, store, land):
    tables = land(
        "inv_staging",
        "a",
        row(1, reason_code="XX"),
        row(2, outbox=dict(process_flag=3)),
    )
    store.execute(inventory.post_inventory, tables)
    with written_frames(spark) as written_dfs:
        store.execute(
            inventory.record_staging_fixes,
            tables,
            fixes=spark.createDataFrame([], STAGING_FIX_SCHEMA),
        )
    plans = [
        explain_plan(df, "formatted")
        for df in written_dfs
        if any("_open_rows/" in f for f in df.inputFiles())
    ]
    assert plans and all(
        re.search(r"PartitionFilters: \[.*waits_as#\d+ = ERROR", plan) for plan in plans
    )
