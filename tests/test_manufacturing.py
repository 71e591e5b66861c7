import csv
from datetime import datetime, timedelta
from decimal import Decimal

from millbook.manufacturing import jobs, queries
from millbook.manufacturing.absorption import CSV_FIELDS
from tests.company import (
    DEPOT,
    JUNE,
    MASTER,
    account,
    write_feed_file,
    frozen_cost,
    item,
    with_sequential_ids,
    process_cost,
    resource,
    collect_sorted_rows,
    stock_line,
    txn,
)


def completed_batch_txns(batch_id, quantity, batch_size, **overrides):
    """Return the completion and sign-off transactions for a batch."""
    common_fields = dict(batch_id=batch_id, quantity=quantity) | overrides
    return [
        txn(type_code="OUTPUT", **common_fields),
        txn(type_code="SIGNOFF", batch_size=batch_size, **common_fields),
    ]


def batches_dir(company_dir):
    issues = [("SIMPLE", -600), ("SIMPLE", -450), ("JOINT", -1500)]
    superseded = txn(
        batch_id="SIMPLE",
        type_code="SIGNOFF",
        quantity=1,
        updated_ts=JUNE - timedelta(hours=1),
    )
    txns = with_sequential_ids(
        "txn_id",
        *(
            txn(batch_id=batch_id, type_code="ISSUE", quantity=-1)
            for batch_id, _ in issues
        ),
        *completed_batch_txns("SIMPLE", 95, 100, batch_complete="Y"),
        superseded,
        *completed_batch_txns("JOINT", 90, 100),
        *completed_batch_txns("JOINT", 50, 50, item_id=8),
        *completed_batch_txns("UNEVEN", 95, 100)[1:],
        *completed_batch_txns("UNFINISHED", 5, 5, batch_complete="N"),
    )
    lines = [
        stock_line(line_id=n, txn_id=n, base_value=value)
        for n, (_, value) in enumerate(issues, start=1)
    ]
    costs = [process_cost(item_cost=10), process_cost(item_id=8, item_cost=4)]
    return company_dir(material_txns=txns, acct_lines=lines, item_costs=costs)


def read_part_files(folder):
    return [
        line
        for part in sorted(folder.glob("part-*"))
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def test_batch_variance_splits_into_yield_and_usage(spark, company_dir, tmp_path):
    variances = queries.yield_usage_variance(
        spark, batches_dir(company_dir), output=str(tmp_path / "report")
    )
    assert collect_sorted_rows(
        variances,
        "batch_id",
        "item_id",
        "status",
        "total_difference",
        "yield_var",
        "usage_var",
    ) == [
        ("JOINT", 7, "OK", 400, 100, 200),
        ("JOINT", 8, "OK", 400, 0, 100),
        ("SIMPLE", 7, "OK", 100, 50, 50),
        ("UNEVEN", 7, "ERROR", None, None, None),
        ("UNFINISHED", 7, "N/A", None, None, None),
    ]
    report_rows = [
        (row["batch_id"], row["section"])
        for row in csv.DictReader(read_part_files(tmp_path / "report"))
    ]
    assert report_rows[:5] == [("JOINT", "ACTIVITY")] * 3 + [("JOINT", "VARIANCE")] * 2


def test_filters_select_rows_without_changing_variances(spark, company_dir):
    data_dir = batches_dir(company_dir)
    for filters, expected in [
        (
            {"batch": "JOINT", "item": "007", "txn_class": "BATCH COMP"},
            [("JOINT", 200)],
        ),
        ({"complete": "Y"}, [("SIMPLE", 50)]),
    ]:
        assert (
            collect_sorted_rows(
                queries.yield_usage_variance(spark, data_dir, **filters),
                "batch_id",
                "usage_var",
            )
            == expected
        )


def test_absorption_export_writes_header_and_ordered_lines(spark, small_dir, tmp_path):
    lines = queries.absorption_csv_export(
        spark, small_dir, org="M01", output=str(tmp_path / "export")
    )
    expected = [line for _, line in collect_sorted_rows(lines, "row_no", "csv_line")]
    assert expected and all(line.startswith('="M01",') for line in expected)
    assert read_part_files(tmp_path / "export") == [",".join(CSV_FIELDS), *expected]
    assert '"org": "M01"' in (tmp_path / "export/_parameters.json").read_text()


def test_operations_are_created_then_updated_and_resend_is_idempotent(
    company, store, tmp_path
):
    tables = company(
        operation_resources=[
            resource(oprn_no="OLD-007", is_primary=1, resource_usage=1)
        ]
    )
    create_records = [
        "NEW-007,,007,,???,BLEND,CREW,1,2",
        "NEW-007,,007,,M01,RINSE,CREW,1,2",
        "NEW-007,,007,,M01,RINSE,CREW,1,3",
        "NEW-007,,007,,M01,BLEND,CREW,1,2",
        "OLD-007,,007,,M01,RINSE,CREW,1,2",
    ]
    for delivery, expected_created in [("first", 3), ("again", 0)]:
        source = write_feed_file(
            tmp_path / delivery, f"create_operation_{delivery}.csv", *create_records
        )
        write_feed_file(
            tmp_path / delivery,
            f"update_operation_{delivery}.csv",
            "07,CREW,8",
            "NEW,CREW,9",
            "0_7,CREW,1",
        )
        assert (
            store.execute(jobs.maintain_operations, tables, source=source).counts[
                "created"
            ]
            == expected_created
        )
        columns = ("oprn_no", "activity", "is_primary", "oprn_status", "resource_usage")
        assert collect_sorted_rows(
            store.current(tables).operation_resources, *columns
        ) == [
            ("NEW-007", "BLEND", 0, 700, 9),
            ("NEW-007", "RINSE", 1, 700, 9),
            ("OLD-007", "BLEND", 1, 100, 8),
            ("OLD-007", "RINSE", 0, 100, 8),
        ]
    assert collect_sorted_rows(
        store.read(jobs.UPDATE_STAGING).filter("error_text IS NOT NULL"), "item_number"
    ) == [("0_7",)]


def test_yield_usage_skips_and_reports_items_with_multiple_costs(company, store):
    items = [
        item(item_id=item_id, item_number=f"00{item_id}", **overrides)
        for item_id in (7, 8)
        for overrides in (
            {"org_id": MASTER, "yield_factor": 0.03},
            {"process_category": "Mix"},
        )
    ]
    costs = [
        process_cost(item_cost=12.345678),
        *(process_cost(item_id=8, item_cost=cost) for cost in (1, 2)),
    ]
    resources = [
        resource(oprn_no=name, resource_code="YIELD_RES", resource_usage=1)
        for name in ("A007", "A008")
    ]
    resources.append(resource(oprn_no="A007", resource_usage=1))
    tables = company(org_items=items, item_costs=costs, operation_resources=resources)
    store.execute(jobs.recompute_yield_usage, tables, period="JUN-24")
    assert collect_sorted_rows(
        store.current(tables).operation_resources,
        "oprn_no",
        "resource_code",
        "resource_usage",
    ) == [
        ("A007", "CREW", 1),
        ("A007", "YIELD_RES", Decimal("0.37037")),
        ("A008", "YIELD_RES", 1),
    ]
    assert collect_sorted_rows(store.read(jobs.SKIPPED_ITEMS)) == [("008", 1, 2)]


def test_absorption_for_process_and_discrete_costing(spark, company_dir):
    def make_process_line(txn_id, cost_class, value, natural_account=None):
        gl_account = natural_account and account(natural_account)
        return stock_line(
            txn_id=txn_id,
            line_type="IVA",
            cost_class=cost_class,
            base_value=value,
            account=gl_account,
        )

    def make_discrete_line(txn_id, element_id, value):
        return stock_line(
            txn_id=txn_id,
            costing="DISCRETE",
            line_type="1",
            element_id=element_id,
            base_value=value,
        )

    output_fields = dict(
        batch_id="B1", type_code="OUTPUT", txn_ts=datetime(2024, 5, 31, 23, 59, 59)
    )
    txns = [txn(**output_fields)] * 4 + [
        txn(org_id=DEPOT, **output_fields),
        txn(**output_fields | {"txn_ts": datetime(2024, 6, 1)}),
    ]
    lines = [
        make_process_line(1, "RES_COST", 6, "52"),
        make_process_line(1, "RES_COST", 4, "51"),
        make_process_line(1, "YIELD_RES", 0.5, "53"),
    ]
    lines += [make_process_line(id_, "RES_COST", 1) for id_ in (2, 3, 4, 5, 6)]
    lines += [make_process_line(id_, "RES_OH", 2) for id_ in (1, 2, 3, 6)]
    lines += [
        make_process_line(2, "YIELD_RES", None),
        make_process_line(3, "YIELD_RES", 0),
        make_discrete_line(1, 3, 99),
        make_discrete_line(5, 3, -7),
    ]
    data_dir = company_dir(
        item_costs=[frozen_cost(resource_code="CREW")],
        material_txns=with_sequential_ids("txn_id", *txns),
        acct_lines=with_sequential_ids("line_id", *lines),
    )
    columns = (
        "labor",
        "labor_account",
        "overhead",
        "total_loh",
        "yield_loss",
        "yield_account",
        "total_earned",
    )
    assert collect_sorted_rows(
        queries.absorption(spark, data_dir), "txn_id", *columns
    ) == [
        (1, 10, "01...51....", 2, 12, 0.5, "01...53....", 12.5),
        (2, 1, None, 2, 3, 0, None, 3),
        (5, 7, None, 0, 7, 0, None, 7),
    ]
    assert collect_sorted_rows(
        queries.absorption(spark, data_dir, org="K01", item="007"), "txn_id"
    ) == [(5,)]
    assert collect_sorted_rows(queries.absorption_totals(spark, data_dir)) == [
        ("ORG", "K01", 1, 7, 0, 7, 0, 7),
        ("ORG", "M01", 2, 11, 4, 15, 0.5, 15.5),
        ("TOTAL", None, 3, 18, 4, 22, 0.5, 22.5),
    ]


def test_wip_aging_reports_value_of_unsigned_batches(spark, company_dir):
    open_txns = [
        txn(batch_id="OPEN", type_code=code)
        for code in ("ISSUE", "ISSUE", "ISSUE", "OUTPUT")
    ]
    lines = [
        stock_line(txn_id=1, base_value=-30),
        stock_line(txn_id=2),
        stock_line(txn_id=4, base_value=12),
    ]
    txns = with_sequential_ids(
        "txn_id",
        *open_txns,
        *completed_batch_txns("DONE", 1, 1),
        txn(type_code="ISSUE"),
    )
    data_dir = company_dir(
        material_txns=txns, acct_lines=with_sequential_ids("line_id", *lines)
    )
    assert collect_sorted_rows(queries.open_wip_aging(spark, data_dir)) == [
        ("OPEN", 3, 1, 1, 18, JUNE, 20)
    ]
