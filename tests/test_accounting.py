from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal

import pytest

from millbook.accounting import jobs, queries
from millbook.sources.setup import UnknownPeriodError
from tests.company import (
    COMPANY,
    DEPOT,
    MASTER,
    PLANT,
    account,
    item,
    lookup,
    with_sequential_ids,
    org,
    collect_sorted_rows,
    shipment,
    stock_line,
    txn,
)
from tests.comparison import sql_connection


def test_open_period_is_idempotent_and_rejects_gaps(company, store):
    april = dict(
        period_code="APR-24", status="Closed", scheduled_close=date(2024, 4, 30)
    )
    tables = company(
        orgs=[
            org(org_id=PLANT, org_code="M01", process_enabled="Y", org_periods=[april])
        ]
    )
    runs = [
        ("JUN-24", "not_ready"),
        ("MAY-24", "opened"),
        ("MAY-24", "unchanged"),
        ("JUN-24", "opened"),
    ]
    for period, outcome in runs:
        assert (
            store.execute(jobs.open_period, tables, period=period).counts[outcome] == 1
        )
    close_dates = [date(2024, 4, 30), date(2024, 5, 31), date(2024, 6, 30)]
    assert collect_sorted_rows(
        store.current(tables).orgs, "org_periods.scheduled_close"
    ) == [(close_dates,)]

    closed_periods = [april, dict(period_code="MAY-24", status="Closed")]
    updated_tables = company(
        orgs=[
            org(org_id=PLANT, org_code="M01", org_periods=closed_periods),
            org(org_id=5, org_code="NEW"),
        ]
    )
    assert collect_sorted_rows(
        store.current(updated_tables).orgs, "org_id", "org_periods.status"
    ) == [
        (PLANT, ["Closed", "Closed", "Open"]),
        (5, None),
    ]


def test_summarize_close_raises_on_unknown_period(company, store):
    with pytest.raises(UnknownPeriodError, match="Jun-24"):
        store.execute(jobs.summarize_close, company(), month="Jun-24")


def test_summarize_close_rerun_overwrites_only_target_month(company, store):
    for month, quantity in [("MAY-24", 1), ("JUN-24", 1), ("JUN-24", 2)]:
        tables = company(
            material_txns=[txn(txn_id=1, subinventory="BULK", onhand_qty=quantity)]
        )
        store.execute(jobs.summarize_close, tables, month=month)
    plant_summary_df = store.read(jobs.CLOSE_SUMMARY_TABLE).filter("org_code = 'M01'")
    assert collect_sorted_rows(plant_summary_df, "month", "stock_value") == [
        ("JUN-24", 20),
        ("MAY-24", 0),
    ]


def test_transaction_variance_applies_filters_and_sort_order(spark, tiny_dir):
    unfiltered_df = queries.transaction_variance(spark, tiny_dir)
    filtered_df = queries.transaction_variance(
        spark, tiny_dir, org="M01", date_from=date(2024, 3, 1), sort_by="batch"
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        unfiltered_df.filter("org_code = 'M01' AND txn_ts >= '2024-03-01'")
    )
    batches = [row.batch_id for row in filtered_df.collect()]
    assert None in batches and batches == sorted(
        batches, key=lambda batch: (batch is None, batch)
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, medium_dir):
    with sql_connection(medium_dir) as connection:
        groups = connection.execute(
            """SELECT org_id, type_code, list(size ORDER BY size) FROM material_txns JOIN (
                   SELECT txn_id, abs(sum(base_value)) AS size FROM acct_lines
                   WHERE CASE costing WHEN 'PROCESS' THEN valuation_type = 'STD' AND line_type = 'INV'
                                      WHEN 'DISCRETE' THEN line_type <> '2' END
                   GROUP BY txn_id HAVING size IS NOT NULL) USING (txn_id)
               GROUP BY ALL"""
        ).fetchall()
    stats_by_group = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.approx_txn_value_percentiles(spark, medium_dir)
        )
    }
    assert len(stats_by_group) == len(groups)
    for org_id, type_code, amounts in groups:
        count, *percentiles = stats_by_group[org_id, type_code]
        assert count == len(amounts) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_percentiles_exclude_transactions_without_a_value(spark, company_dir):
    lines = [
        stock_line(txn_id=1, base_value=-3),
        stock_line(txn_id=1, base_value=1),
        stock_line(txn_id=2),
    ]
    data_dir = company_dir(
        material_txns=with_sequential_ids("txn_id", txn(), txn(), txn()),
        acct_lines=with_sequential_ids("line_id", *lines),
    )
    assert collect_sorted_rows(
        queries.approx_txn_value_percentiles(spark, data_dir)
    ) == [(PLANT, "GAIN", 1, 2, 2, 2)]


def test_percentiles_preserve_full_decimal_precision(spark, company_dir):
    amount = Decimal("123456789012.345678")
    data_dir = company_dir(
        material_txns=[txn(txn_id=1)],
        acct_lines=[stock_line(line_id=1, txn_id=1, base_value=amount)],
    )
    assert collect_sorted_rows(
        queries.approx_txn_value_percentiles(spark, data_dir), "p50", "p95", "p99"
    ) == [(amount,) * 3]


def orgs_with_subinventories():
    def make_subinventories(**accounts):
        return [
            dict(name=name.replace("_", " "), material_account_id=id_)
            for name, id_ in accounts.items()
        ]

    return [
        org(
            org_id=PLANT,
            org_code="M01",
            subinventories=make_subinventories(BULK=11, RAW_MTL=12, YARD=None, SHED=11),
        ),
        org(org_id=DEPOT, org_code="K01", subinventories=make_subinventories(BULK=21)),
        org(org_id=MASTER, org_code="ZZZ"),
    ]


def test_accounting_attributes_fall_back_to_zero_or_null(spark, company_dir):
    txns = with_sequential_ids(
        "txn_id",
        txn(org_id=DEPOT, subinventory="BULK", producing_org="M01", type_code="OUTPUT"),
        txn(subinventory="YARD", producing_org="K01"),
        txn(subinventory="bulk", producing_org="M01", type_code="UNKNOWN", item_id=8),
        txn(org_id=77),
    )
    items = [
        item(item_form="Paste"),
        item(org_id=MASTER, item_form="Liquid"),
        item(item_id=8, item_form="Powder"),
    ]
    data_dir = company_dir(
        orgs=orgs_with_subinventories(), org_items=items, material_txns=txns
    )
    assert collect_sorted_rows(queries.txn_accounting_attributes(spark, data_dir)) == [
        (1, 21, 12, "WIP COMP", "M01", "Liquid"),
        (2, 0, 0, "COUNT", "K01", "Liquid"),
        (3, 0, 12, None, None, None),
        (4, 0, 0, "COUNT", None, "Liquid"),
    ]


def test_revaluation_requires_exactly_one_stock_account(spark, company_dir):
    subinventories = {
        1: ["BULK", "SHED", "YARD", None],
        2: ["BULK", "RAW MTL"],
        3: ["YARD"],
    }
    lines = [
        stock_line(txn_id=id_, subinventory=name, valuation_type="ACT")
        for id_ in subinventories
        for name in subinventories[id_]
    ]
    lines += [
        stock_line(txn_id=4, subinventory="BULK", line_type="IVA"),
        stock_line(txn_id=5, costing="DISCRETE"),
    ]
    data_dir = company_dir(
        orgs=orgs_with_subinventories(),
        acct_lines=with_sequential_ids("line_id", *lines),
    )
    assert collect_sorted_rows(queries.revaluation_account(spark, data_dir)) == [
        (1, 1, 11),
        (2, 2, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_listed_supplier_end_date_is_inclusive(spark, company_dir):
    suppliers = [lookup("SUPPLIER", "V2"), lookup("SUPPLIER", "V3")]
    listed_suppliers = [
        lookup("LISTED_SUPPLIER", "V1", end_date=date(2024, 6, 10)),
        lookup("LISTED_SUPPLIER", "V2"),
    ]
    orders = [
        (1, "V1"),
        (1, "V1"),
        (1, None),
        (2, "V2"),
        (3, "V3"),
        (4, "V1"),
        (4, "V2"),
        (5, "V9"),
    ]
    cases = [
        (txn(po_id=1, txn_ts=datetime(2024, 6, 10, 23, 59, 59)), "V1", "Y"),
        (txn(po_id=1, txn_ts=datetime(2024, 6, 11)), "V1", "N"),
        (txn(po_id=2, txn_ts=datetime(2024, 7, 1, 12)), "V2", "Y"),
        (txn(po_id=2, txn_ts=datetime(2024, 7, 2)), "V2", "N"),
        (txn(po_id=3), "V3", "N"),
        *(
            (unmatched_txn, None, None)
            for unmatched_txn in (
                txn(po_id=4),
                txn(po_id=5),
                txn(),
                txn(po_id=1, type_code="UNKNOWN"),
            )
        ),
    ]
    data_dir = company_dir(
        lookups=COMPANY["lookups"] + suppliers + listed_suppliers,
        po_shipments=with_sequential_ids(
            "shipment_id",
            *(shipment(po_id=po_id, vendor_num=vendor) for po_id, vendor in orders),
        ),
        material_txns=with_sequential_ids("txn_id", *(case[0] for case in cases)),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(queries.listed_supplier_flag(spark, data_dir))
    ] == [case[1:] for case in cases]


def test_transaction_variance_reports_signed_values_by_cost_element(
    spark, company_dir, tmp_path
):
    discrete_fields = dict(txn_id=2, costing="DISCRETE", line_type="1")
    lines = with_sequential_ids(
        "line_id",
        stock_line(txn_id=1, element_id=1, base_value=5),
        stock_line(txn_id=1, element_id=5),
        stock_line(element_id=5, base_value=-2, **discrete_fields),
        stock_line(element_id=3, base_value=4, **discrete_fields),
        stock_line(txn_id=2, costing="DISCRETE", line_type="2", base_value=9),
        stock_line(txn_id=2, base_value=9),
        stock_line(txn_id=1, valuation_type="ACT", base_value=9),
    )
    data_dir = company_dir(
        lookups=[
            *COMPANY["lookups"],
            lookup("TXN_TYPE", "MISC", "Miscellaneous ISSUE"),
        ],
        material_txns=with_sequential_ids(
            "txn_id", txn(type_code="MISC", batch_size=40), txn(org_id=DEPOT)
        ),
        acct_lines=lines,
    )
    variance_df = queries.transaction_variance(
        spark, data_dir, output=f"{tmp_path}/report"
    )
    assert collect_sorted_rows(
        variance_df, "line_id", "org_code", "cost_element", "total_value"
    ) == [
        (1, "M01", "Material", -5),
        (2, "M01", None, None),
        (3, "K01", "Overhead", -2),
        (4, "K01", "Resource", 4),
    ]
    details_df = spark.read.parquet(f"{tmp_path}/report").select(
        "reason_code", "uom", "batch_size", "item_type"
    )
    assert collect_sorted_rows(details_df.distinct()) == [
        (None, "KG", 40, None),
        ("CY", "KG", None, None),
    ]


def test_wip_entries_include_all_lines_of_batches_signed_off_in_month(
    spark, company_dir
):
    def make_journal_line(txn_id=1, natural="13921", **overrides):
        posted_fields = dict(
            line_type="IVA", accounting_class="IVA", journal_status="F", transferred="Y"
        )
        return (
            stock_line(
                txn_id=txn_id,
                account=account(natural),
                accounting_date=date(2024, 6, 1),
                **posted_fields,
            )
            | overrides
        )

    may_signoff = txn(
        batch_id="MAY", type_code="SIGNOFF", txn_ts=datetime(2024, 5, 31, 23, 59, 59)
    )
    june_signoff = txn(
        batch_id="JUNE", type_code="SIGNOFF", txn_ts=datetime(2024, 6, 1)
    )
    issues = [txn(batch_id=batch, type_code="ISSUE") for batch in ("MAY", "JUNE")]
    included_lines = [
        make_journal_line(debit=1.0025),
        make_journal_line(debit=1.0025),
        make_journal_line(credit=0.504),
    ]
    included_lines.append(
        make_journal_line(
            natural="13927",
            costing="DISCRETE",
            transferred="N",
            accounting_date=None,
            credit=3,
        )
    )
    excluded_cases = [
        dict(txn_id=2),
        dict(txn_id=3),
        dict(natural="13000"),
        dict(journal_status="D"),
        dict(transferred=None),
    ]
    data_dir = company_dir(
        material_txns=with_sequential_ids(
            "txn_id", *issues, may_signoff, may_signoff, june_signoff
        ),
        acct_lines=with_sequential_ids(
            "line_id",
            *included_lines,
            *(make_journal_line(debit=100, **case) for case in excluded_cases),
        ),
    )
    assert collect_sorted_rows(queries.wip_ledger_entries(spark, data_dir)) == [
        (
            "01...13921....",
            "JUN-24",
            Decimal("2.01"),
            Decimal("0.50"),
            Decimal("1.501"),
        ),
        ("01...13927....", None, 0, 3, -3),
    ]


def test_journal_reconciliation_reports_first_matching_reason(spark, company_dir):
    posted_fields = dict(
        txn_id=1, base_value=5, debit=5, journal_status="F", transferred="Y"
    )
    lines = with_sequential_ids(
        "line_id",
        stock_line(txn_id=1, base_value=1),
        stock_line(**posted_fields | dict(journal_status="D", transferred=None)),
        stock_line(**posted_fields | dict(transferred=None)),
        stock_line(accounting_date=date(2024, 7, 1), **posted_fields),
        stock_line(accounting_date=date(2024, 6, 30), credit=1, **posted_fields),
        stock_line(txn_id=2),
        stock_line(txn_id=3),
    )
    data_dir = company_dir(
        material_txns=with_sequential_ids(
            "txn_id", txn(), txn(txn_ts=datetime(2020, 1, 1))
        ),
        acct_lines=lines,
    )
    assert collect_sorted_rows(
        queries.subledger_journal_reconciliation(spark, data_dir).drop("org_id")
    ) == [
        ("JUN-24", "DRAFT", 1, 5, 5, 0),
        ("JUN-24", "NOT_TRANSFERRED", 1, 5, 5, 0),
        ("JUN-24", "NO_JOURNAL", 1, 1, 0, 1),
        ("JUN-24", "OTHER_PERIOD", 1, 5, 5, 0),
        ("JUN-24", "POSTED", 1, 5, 4, 1),
        ("NONE", "NO_JOURNAL", 1, 0, 0, 0),
    ]
