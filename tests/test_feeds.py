import os
from decimal import Decimal

import pytest

from millbook.feeds.folders import (
    list_folder,
    add_line_numbers,
    scan_folder,
    write_files,
)
from millbook.feeds.layouts import PROCESS_COST, UPDATE_OPERATION
from millbook.feeds.parsing import (
    feed_records,
    build_load_summary,
    filter_valid_records,
    quarantined,
)
from millbook.plans.scratch import materialize
from tests.company import collect_sorted_rows

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"


def make_feed_lines_df(spark, file_name, *records):
    return spark.createDataFrame(
        [(file_name, n, text) for n, text in enumerate(["1,2,3", *records], start=1)],
        LINES_SCHEMA,
    )


def list_file_pieces(spark, folder, pattern="*.csv"):
    return {
        piece
        for file in list_folder(spark, str(folder), [pattern]).collect()
        for piece in file.pieces
    }


def read_feed_rows(spark, folder, ingested_pieces=frozenset()):
    lines_df = add_line_numbers(
        materialize(
            scan_folder(
                spark,
                str(folder),
                ["*.csv"],
                list_file_pieces(spark, folder) - ingested_pieces,
            )
        )
    )
    return collect_sorted_rows(lines_df, "file_name", "line_no", "line_text")


def test_fields_are_unquoted_trimmed_and_mapped_by_position(spark):
    lines_df = make_feed_lines_df(
        spark,
        "update_operation_1.csv",
        ' " 007 " ,"a ""b"", c",-.0000005,extra',
        "",
        "   ",
        '"",x',
        "+1",
    )
    assert collect_sorted_rows(
        filter_valid_records(feed_records(lines_df, UPDATE_OPERATION)),
        "line_no",
        *UPDATE_OPERATION.fields,
    ) == [
        (2, "007", 'a "b", c', Decimal("-0.000001")),
        (5, None, "x", None),
        (6, "+1", None, None),
    ]


def test_quarantined_records_report_first_invalid_field(spark):
    # Synthetic records, intentionally malformed.
    cases = {
        '1,"open': ("QUOTES", None),
        "1.0,,,LONGER": ("NUMBER", 1),
        "9223372036854775808": ("NUMBER", 1),
        ",,,éé,,oops": ("LENGTH", 4),
        ',,,,,"1,000"': ("NUMBER", 6),
        ",,,,,1e3": ("NUMBER", 6),
        ",,,,,0,999999999999.9999995": ("NUMBER", 7),
    }
    quarantined_df = quarantined(
        feed_records(
            make_feed_lines_df(spark, "process_cost.csv", *cases), PROCESS_COST
        )
    )
    assert {
        row.line_text: (row.problem, row.field_no) for row in quarantined_df.collect()
    } == cases


def test_load_summary_includes_empty_files_and_excludes_backups(spark):
    lines_df = (
        make_feed_lines_df(spark, "onhand_1.csv")
        .union(make_feed_lines_df(spark, "onhand_2.csv", "KG", "KG", "", "KILO"))
        .union(make_feed_lines_df(spark, "onhand_2.csv.bak", "KG"))
    )
    assert collect_sorted_rows(build_load_summary(lines_df)) == [
        ("onhand_1.csv", "onhand", 0, 0, 0),
        ("onhand_2.csv", "onhand", 3, 2, 1),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = ["" if n % 50 == 0 else f"line {n}" for n in range(1, 502)]
    (tmp_path / "long one+%.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "short.csv").write_text("only\n")
    (tmp_path / "short.csv.bak").write_text("not this\n")
    expected = [("long one+%.csv", n, text) for n, text in enumerate(lines, start=1)]
    assert read_feed_rows(spark, tmp_path) == [*expected, ("short.csv", 1, "only")]


def test_multipart_file_round_trip_preserves_line_numbers(spark, tmp_path):
    line_numbers = [2, 3, 4, 5, 6, 9, 10, 11, 5_000_000_000]
    rows = [
        (name, n, f" {n},é\r")
        for name in ("a.csv", "b c:%41+[x]=/é.csv")
        for n in line_numbers
    ]
    write_files(
        spark.createDataFrame(rows[::-1], LINES_SCHEMA),
        str(tmp_path),
        lines_per_piece=4,
    )
    assert [row for row in read_feed_rows(spark, tmp_path) if row[2]] == rows


def test_folder_may_be_empty_but_must_exist(spark, tmp_path):
    assert read_feed_rows(spark, tmp_path) == []
    with pytest.raises(FileNotFoundError):
        read_feed_rows(spark, tmp_path / "mistyped")


def test_ingested_files_are_skipped_unless_modified(spark, tmp_path):
    def write_file(name, text, mtime_days):
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (mtime_days * 86_400, mtime_days * 86_400))

    for name, mtime_days in [("early.csv", 1), ("rewritten.csv", 5), ("recent.csv", 6)]:
        write_file(name, "first", mtime_days)
    ingested_pieces = list_file_pieces(spark, tmp_path)
    assert read_feed_rows(spark, tmp_path, ingested_pieces) == []

    write_file("rewritten.csv", "second", 7)
    write_file("late.csv", "old but new", 2)
    assert read_feed_rows(spark, tmp_path, ingested_pieces) == [
        ("late.csv", 1, "old but new"),
        ("rewritten.csv", 1, "second"),
    ]


def test_ingested_files_are_not_opened(spark, tmp_path):
    # Intentionally invalid gzip content, so the scan fails if it opens this file.
    (tmp_path / "old.gz").write_text("junk")
    (tmp_path / "new.csv").write_text("line")
    os.utime(tmp_path / "new.csv", (86_400, 86_400))
    assert collect_sorted_rows(
        scan_folder(spark, str(tmp_path), ["*"], list_file_pieces(spark, tmp_path)),
        "value",
    ) == [("line",)]
