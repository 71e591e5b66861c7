import json
from datetime import date

import pytest

from millbook import RunContext, Tables
from millbook.catalog import JOBS, QUERIES, STREAMS
from millbook.cli import main
from millbook.inventory.jobs import ERRORS_TABLE, OUTBOX, archive_rows
from millbook.streaming.registers import STOCK_BALANCES
from tests.company import (
    with_sequential_ids,
    collect_sorted_rows,
    staged,
    txn,
    write_rows,
)


@pytest.mark.parametrize(
    ("kind", "names"), [("run", JOBS), ("query", QUERIES), ("stream", STREAMS)]
)
def test_help_lists_all_catalog_entries(capsys, kind, names):
    with pytest.raises(SystemExit):
        main([kind, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())


def test_job_prints_totals_and_returns_warning_code_on_rejects(
    company_dir, tmp_path, capsys
):
    rows = with_sequential_ids(
        "source_header_id", staged(status_flag="ERROR"), staged(transaction_quantity=-1)
    )
    path_args = ["--data", company_dir(inv_staging=rows), "--store", str(tmp_path)]
    assert (
        main(
            [
                "run",
                "post_inventory",
                *path_args,
                "--reprocess",
                "--run-id",
                "night",
                "--run-date",
                "2024-06-30",
            ]
        )
        == 1
    )
    totals = {"total": 2, "valid": 1, "errors": 1}
    assert json.loads(capsys.readouterr().out) == {
        "run_id": "night",
        "return_code": 1,
        **totals,
    }


def test_query_parses_typed_options_and_saves_result(spark, company_dir, tmp_path):
    data_dir = company_dir(material_txns=[txn(txn_id=1, subinventory="INTRANSIT")])
    output_path = str(tmp_path / "saved")
    assert (
        main(
            [
                "query",
                "intransit_aging",
                "--data",
                data_dir,
                "--run-date",
                "2024-06-12",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "age_days") == [(2,)]


def test_failed_job_returns_exit_code_two(company_dir, tmp_path):
    path_args = ["--data", company_dir(), "--store", str(tmp_path)]
    assert (
        main(
            [
                "run",
                "import_discrete_costs",
                *path_args,
                "--source",
                str(tmp_path / "missing"),
            ]
        )
        == 2
    )


def test_stream_processes_available_files_exactly_once(company_dir, store, tmp_path):
    rows = with_sequential_ids("source_header_id", staged(), staged(reason_code=None))
    write_rows("inv_staging", rows, tmp_path / "landing/first.parquet")
    path_args = [
        "--data",
        company_dir(),
        "--store",
        store.root.uri,
        "--source",
        str(tmp_path / "landing"),
    ]
    assert [main(["stream", "inventory_stream", *path_args]) for _ in range(2)] == [
        0,
        0,
    ]
    store.refresh()
    assert [
        collect_sorted_rows(store.read(table), "source_header_id")
        for table in (OUTBOX, ERRORS_TABLE)
    ] == [[(1,)], [(2,)]]


def test_max_bytes_splits_backlog_into_micro_batches(company_dir, store, tmp_path):
    for txn_id in (1, 2):
        write_rows(
            "material_txns",
            [txn(txn_id=txn_id)],
            tmp_path / f"landing/{txn_id}.parquet",
        )
    path_args = [
        "--data",
        company_dir(),
        "--store",
        store.root.uri,
        "--source",
        str(tmp_path / "landing"),
    ]
    assert main(["stream", "stock_balance_stream", *path_args, "--max-bytes", "1"]) == 0
    store.refresh()
    assert (store.version, collect_sorted_rows(STOCK_BALANCES.read(store), "txns")) == (
        2,
        [(2,)],
    )


def test_staging_error_extract_returns_rejects_from_previous_run(
    spark, company_dir, store, tmp_path
):
    rows = with_sequential_ids(
        "source_header_id",
        staged(),
        staged(transaction_quantity=-1, dst_segment5=" 0042 "),
    )
    path_args = ["--data", company_dir(inv_staging=rows), "--store", store.root.uri]
    output_path = str(tmp_path / "saved")
    assert main(["query", "staging_error_extract", *path_args]) == 2
    assert main(["run", "post_inventory", *path_args]) == 1
    assert (
        main(["query", "staging_error_extract", *path_args, "--save", output_path]) == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path),
        "source_header_id",
        "error_description",
        "pallet",
        "dest_warehouse",
    ) == [(2, "The quantity is negative", "0042", None)]


def test_unused_command_lists_expired_date_partitions(spark, store, capsys):
    for day in (22, 23, 30):
        store.execute(
            archive_rows,
            Tables(spark),
            RunContext(run_date=date(2024, 6, day)),
            rows=spark.range(1),
        )
    assert main(["unused", "--store", store.root.uri]) == 0
    assert [line.split("/")[-2] for line in capsys.readouterr().out.splitlines()] == [
        "scope=2024-06-22"
    ]
