import os
from datetime import date, datetime

import pytest

from millbook import RunContext, Tables
from millbook.inventory import jobs, queries
from millbook.inventory.posting import outbox_rows
from millbook.inventory.validation import validate_new_rows
from millbook.sources.overlays import STAGING_VALIDATION_RESULTS
from tests.company import (
    DEPOT,
    JUNE,
    PLANT,
    write_feed_file,
    item,
    make_run_context,
    with_sequential_ids,
    collect_sorted_rows,
    staged,
    txn,
)


def make_staging_rows(*rows):
    return with_sequential_ids("source_header_id", *rows)


def test_each_rule_rejects_only_violating_rows(company):
    cases = [
        (
            staged(transaction_quantity=0, source_warehouse=" 0a1 ", status_flag="new"),
            [],
        ),
        (staged(source_warehouse="0B1"), []),
        (staged(transaction_date=datetime(2024, 6, 30, 23, 59, 59)), []),
        (staged(source_warehouse="0Z1", transaction_quantity=-1), ["ITEM_ORG"]),
        (staged(reason_code="TI", dest_warehouse=" "), ["DEST_REQUIRED"]),
        (
            staged(reason_code="XX", transaction_quantity=-1),
            ["TYPE", "QUANTITY", "ACCOUNT"],
        ),
        (staged(reason_code="RB"), ["PRODUCING_ORG"]),
        (staged(transaction_date=datetime(2024, 5, 31)), ["COST"]),
        (
            staged(source_warehouse="0B1", transaction_date=datetime(2024, 7, 1)),
            ["COST"],
        ),
        (staged(dest_warehouse="0Z1"), ["DEST_ORG"]),
    ]
    tables = company(inv_staging=make_staging_rows(*(row for row, _ in cases)))
    validated = collect_sorted_rows(
        validate_new_rows(tables.inv_staging, tables),
        "staged.source_header_id",
        "errors",
    )
    assert [errors for _, errors in validated] == [errors for _, errors in cases]


def test_destination_may_have_cost_for_unassigned_item(spark, company_dir, tmp_path):
    rows = make_staging_rows(staged(reason_code="TI", dest_warehouse="0B1"), staged())
    data_dir = company_dir(org_items=[item()], inv_staging=rows)
    validated = queries.validate_inventory_txns(spark, data_dir, output=f"{tmp_path}/t")
    assert collect_sorted_rows(validated) == [
        (1, "ERROR", ["DEST_SUBINVENTORY"]),
        (2, "PROCESSED", []),
    ]
    assert sorted(part.name for part in tmp_path.glob("t/status*")) == [
        "status_flag=ERROR",
        "status_flag=PROCESSED",
    ]


def test_transfers_are_mirrored_in_the_sending_org(company):
    tables = company(
        inv_staging=make_staging_rows(
            staged(reason_code="TI", dest_warehouse="0B1"),
            staged(reason_code="TO", transaction_code="D", dest_warehouse="0B1"),
            staged(reason_code="BC", dst_segment5="0042", batch_size="n/a"),
        )
    )
    outbox = outbox_rows(validate_new_rows(tables.inv_staging, tables), tables.setup)
    assert collect_sorted_rows(
        outbox,
        "source_header_id",
        "leg",
        "org_id",
        "subinventory",
        "type_code",
        "quantity",
    ) == [
        (1, "MAIN", DEPOT, "BULK", "TIA", 7),
        (1, "MIRROR", PLANT, "INTRANSIT", "TID", -7),
        (2, "MAIN", PLANT, "BULK", "TOD", -7),
        (2, "MIRROR", PLANT, "INTRANSIT", "TOA", 7),
        (3, "MAIN", PLANT, "YIELD COMP", "SIGNOFF", 7),
    ]
    columns = ("batch_complete", "pallet", "batch_size", "segment3", "segment4")
    assert collect_sorted_rows(outbox.filter("source_header_id = 3"), *columns) == [
        ("Y", 42, None, "58", None)
    ]


def test_incremental_runs_post_only_new_or_corrected_rows(company, store):
    first_run = store.execute(
        jobs.post_inventory,
        company(inv_staging=make_staging_rows(staged(), staged(item_segment1="typo"))),
    )
    assert (first_run.counts, first_run.return_code) == (
        {"total": 2, "valid": 1, "errors": 1},
        1,
    )
    assert collect_sorted_rows(
        store.read(jobs.ERRORS_TABLE), "source_header_id", "error_description"
    ) == [(2, "The item is not set up in the org of the source warehouse")]

    updated_tables = company(
        inv_staging=make_staging_rows(staged(), staged(), staged())
    )
    assert store.execute(jobs.post_inventory, updated_tables).counts == {
        "total": 1,
        "valid": 1,
        "errors": 0,
    }
    assert (
        store.execute(jobs.post_inventory, updated_tables, reprocess=True).counts[
            "valid"
        ]
        == 1
    )
    for table in (jobs.OUTBOX, jobs.ARCHIVE_TABLE):
        assert collect_sorted_rows(store.read(table), "source_header_id") == [
            (1,),
            (2,),
            (3,),
        ]
    current = store.current(updated_tables).inv_staging
    assert (
        collect_sorted_rows(current, "status_flag", "error_description")
        == [("PROCESSED", None)] * 3
    )
    assert store.read(jobs.ERRORS_TABLE).isEmpty()


def test_archive_retention_is_seven_days(spark, store):
    for day in (22, 23, 30, 30):
        context = RunContext(f"day-{day}", date(2024, 6, day))
        store.execute(
            jobs.archive_rows, Tables(spark), context, rows=spark.range(day, day + 1)
        )
    assert collect_sorted_rows(store.read(jobs.ARCHIVE_TABLE), "id") == [(23,), (30,)]


def test_opening_balances_load_once_alongside_regular_postings(
    company, store, tmp_path
):
    tables = company(inv_staging=make_staging_rows(staged()))
    source = write_feed_file(
        tmp_path / "drop",
        "onhand_1.csv",
        "KG,01-JAN-24,OPENING,1,99" + "," * 11 + "-3",
        "KILO",
    )
    store.execute(jobs.post_inventory, tables)
    first_run = store.execute(
        jobs.load_opening_balances, tables, make_run_context(), source=source
    )
    no_corrections = {"unchanged": 0, "restored": 0, "reversed": 0, "unreversed": 0}
    assert (
        first_run.counts
        == {"files": 1, "skipped_files": 0, "records": 2, "quarantined": 1}
        | no_corrections
    )
    assert (
        store.execute(
            jobs.load_opening_balances, tables, make_run_context("run-2"), source=source
        ).counts["records"]
        == 0
    )
    assert collect_sorted_rows(
        store.read(jobs.OUTBOX),
        "source_header_id",
        "year(transaction_date)",
        "quantity",
        "txn_mode",
    ) == [
        (1, 2024, 7, 3),
        (99, 2024, -3, None),
    ]
    assert store.read(jobs.OPENING_STAGING_TABLE).isEmpty()


def test_host_failure_reported_after_run_is_detected_and_requeued(
    spark, company_dir, store
):
    def write_failure_data(request_id):
        return company_dir(
            inv_staging=make_staging_rows(
                staged(outbox=dict(request_id=request_id, process_flag=3)), staged()
            )
        )

    store.execute(
        jobs.post_inventory,
        Tables(spark, company_dir(inv_staging=make_staging_rows(staged()))),
    )
    state = queries.inventory_reprocess_errors(
        spark, write_failure_data(1), output=store.root.uri
    )
    assert collect_sorted_rows(state) == [
        (1, "PROCESSED", "PROCESSED", None, 1),
        (2, "NEW", "PROCESSED", [], None),
    ]
    store.refresh()
    assert collect_sorted_rows(
        store.read(STAGING_VALIDATION_RESULTS.name), "revision", "source_header_id"
    ) == [(1, 1), (2, 2)]
    assert collect_sorted_rows(
        store.current(Tables(spark, write_failure_data(2))).inv_staging,
        "outbox.process_flag",
    ) == [(None,), (3,)]


def test_archive_expiry_does_not_rewrite_retained_rows(spark, store):
    rows = [(1, date(2024, 6, 22)), (2, date(2024, 6, 23)), (3, None)]
    store.execute(
        jobs.adopt_archive,
        Tables(spark),
        rows=spark.createDataFrame(rows, "id long, archived_on date"),
    )
    files_before = set(store.read(jobs.ARCHIVE_TABLE).inputFiles())
    store.execute(
        jobs.archive_rows, Tables(spark), make_run_context(), rows=spark.range(4, 5)
    )
    files_after = set(store.read(jobs.ARCHIVE_TABLE).inputFiles())

    def read_ids(paths):
        return collect_sorted_rows(
            spark.read.parquet(*paths, recursiveFileLookup=True), "id"
        )

    assert (
        read_ids(files_after & files_before),
        read_ids(files_after - files_before),
    ) == ([(2,), (3,)], [(4,)])
    assert read_ids(store.unused_folders()) == [(1,)]


def test_touched_or_moved_file_is_skipped_and_changed_file_loads(
    company, store, tmp_path
):
    def load(folder, quantity, mtime):
        source = write_feed_file(
            tmp_path / folder, "onhand_1.csv", "KG" + "," * 15 + quantity
        )
        os.utime(tmp_path / folder / "onhand_1.csv", (mtime, mtime))
        return store.execute(
            jobs.load_opening_balances, company(), source=source
        ).counts["records"]

    assert [
        load("a", "3", 100),
        load("a", "3", 200),
        load("b", "3", 100),
        load("a", "4", 300),
    ] == [1, 0, 0, 1]
    assert collect_sorted_rows(store.read(jobs.OUTBOX), "quantity") == [(3,), (4,)]


def test_files_are_archived_unmodified_and_only_on_success(company, store, tmp_path):
    def load_then_fail(run, **folders):
        jobs.load_opening_balances(run, **folders)
        raise RuntimeError("power cut")

    content = b"HEADER\r\nKG\n\nLB\r\n"
    (tmp_path / "onhand_1.csv").write_bytes(content)
    folders = dict(source=str(tmp_path), archive=str(tmp_path / "archive"))
    with pytest.raises(RuntimeError):
        store.execute(load_then_fail, company(), **folders)
    store.execute(jobs.load_opening_balances, company(), **folders)
    assert [
        file.read_bytes() for file in tmp_path.glob("archive/[!.]*/*/*/part-*")
    ] == [content]


def test_run_extracts_are_idempotent_on_restart(spark, company_dir, store):
    # The synthetic host error message contains every character that requires CSV quoting.
    failed_entry = dict(
        request_id=5166, process_flag=3, error_code=" E1 ", error_text='0, "x"\ny'
    )
    rows = [
        staged(status_flag="ERROR", outbox=failed_entry),
        staged(reason_code="XX"),
        staged(outbox=dict(request_id=5165)),
    ]
    data_dir = company_dir(inv_staging=make_staging_rows(*rows))
    for _ in range(2):
        extracts = queries.inventory_run_extracts(
            spark, data_dir, run_id="night", output=store.root.uri
        )
        assert collect_sorted_rows(
            extracts,
            "extract_name",
            "source_header_id",
            "error_codes",
            "process_flag",
            "error_text",
        ) == [
            ("OUTBOX", 1, "E1", 1, failed_entry["error_text"]),
            ("STAGING", 2, "TYPE;ACCOUNT", None, None),
        ]
    store.refresh()
    assert collect_sorted_rows(store.read(jobs.OUTBOX), "source_header_id") == [
        (1,),
        (3,),
    ]


def test_rejects_are_counted_by_warehouse_and_rule(spark, company_dir):
    rows = make_staging_rows(
        staged(transaction_quantity=-1),
        staged(transaction_quantity=-1, reason_code="RB"),
        staged(),
    )
    assert collect_sorted_rows(
        queries.inventory_rejects_by_rule(spark, company_dir(inv_staging=rows))
    ) == [
        ("0A1", "PRODUCING_ORG", 1, 0, JUNE),
        ("0A1", "QUANTITY", 2, 1, JUNE),
    ]


def test_resends_are_grouped_by_source_code_and_line_id(spark, company_dir):
    records = [
        ("WMS", 1, 7),
        (" WMS ", 1, 8),
        ("wms", 1, 7),
        ("WMS", 2, 7),
        ("WMS", 2, 7),
        (" ", 3, 7),
        (None, 3, 7),
    ]
    rows = [
        staged(source_code=code, source_line_id=id_, transaction_quantity=qty)
        for code, id_, qty in records
    ]
    rows[0]["status_flag"] = "processed"
    assert collect_sorted_rows(
        queries.staging_resends(
            spark, company_dir(inv_staging=make_staging_rows(*rows))
        )
    ) == [
        ("WMS", 1, 2, 1, 2, 1, True),
        ("WMS", 2, 2, 4, 5, 0, False),
    ]


def test_posting_reconciliation_assigns_each_status(spark, company_dir):
    processed = staged(status_flag="Processed", transaction_code=" D")
    postings = [
        (1, -7, None),
        (1, 7, "INTRANSIT"),
        (2, 7, "BULK"),
        (3, -7, "BULK"),
        (3, -7, "BULK"),
        (6, 1, "BULK"),
    ]
    txns = [
        txn(source_header_id=id_, quantity=qty, subinventory=subinventory)
        for id_, qty, subinventory in postings
    ]
    rows = make_staging_rows(
        processed, processed, processed, processed, processed | {"outbox": {}}, staged()
    )
    data_dir = company_dir(
        inv_staging=rows, material_txns=with_sequential_ids("txn_id", *txns)
    )
    assert collect_sorted_rows(
        queries.staging_posting_reconciliation(spark, data_dir)
    ) == [
        (1, -7, 1, -7, "OK"),
        (2, -7, 1, 7, "QTY_DIFFERS"),
        (3, -7, 2, -14, "POSTED_TWICE"),
        (4, -7, 0, None, "LOST"),
        (5, -7, 0, None, "IN_OUTBOX"),
        (6, None, 1, 1, "NOT_STAGED"),
    ]


def test_outbox_extract_starts_after_given_request_id(spark, company_dir):
    later_entry = dict(
        request_id=5166, process_flag=1, error_code=" ", error_text=" 007 "
    )
    outbox_entries = [dict(request_id=5165), later_entry, {}, None]
    data_dir = company_dir(
        inv_staging=make_staging_rows(
            *(staged(outbox=entry) for entry in outbox_entries)
        )
    )
    assert collect_sorted_rows(queries.outbox_error_extract(spark, data_dir)) == [
        (2, 5166, 1, None, "007", "007", 7, JUNE)
    ]
