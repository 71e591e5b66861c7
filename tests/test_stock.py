from datetime import date, datetime

import pytest

from millbook import Settings, Tables
from millbook.operators import distinct
from millbook.stock import queries, recall
from millbook.stock.valuation import valued_stock
from tests.company import (
    DEPOT,
    MASTER,
    PLANT,
    frozen_cost,
    with_sequential_ids,
    process_cost,
    collect_sorted_rows,
    stock_line,
    txn,
)
from tests.comparison import sql_connection


def stock_dir(company_dir):
    onhand_layers = [
        txn(subinventory="BULK", onhand_qty=3),
        txn(subinventory="FG", onhand_qty=-1),
        txn(subinventory="BULK", onhand_qty=2, org_id=DEPOT),
        txn(subinventory="YIELD COMP", onhand_qty=100),
        txn(subinventory="BULK", onhand_qty=100, org_id=MASTER),
    ]
    return company_dir(material_txns=with_sequential_ids("txn_id", *onhand_layers))


def test_valuation_returns_details_and_totals_in_report_order(spark, company_dir):
    assert [
        tuple(row)
        for row in queries.inventory_valuation(spark, stock_dir(company_dir)).collect()
    ] == [
        (1, "K01", None, None, 2, None, 24),
        (2, "K01", "007", None, 2, None, 24),
        (3, "K01", "007", "BULK", 2, 12, 24),
        (1, "M01", None, None, 2, None, 20),
        (2, "M01", "007", None, 2, None, 20),
        (3, "M01", "007", "BULK", 3, 10, 30),
        (3, "M01", "007", "FG", -1, 10, -10),
        (4, None, None, None, 4, None, 44),
    ]


def test_valuation_applies_filters_and_company_settings(spark, company_dir):
    data_dir = stock_dir(company_dir)
    tables = Tables(spark, data_dir)
    assert collect_sorted_rows(
        valued_stock(tables, "JUN-24", legal_entity="South"), "total_value"
    ) == [(24,)]
    assert collect_sorted_rows(
        valued_stock(tables, "MAY-24", org="M01", item_to="007"), "total_value"
    ) == [(0,), (0,)]
    assert valued_stock(tables, "JUN-24", item_from="008").isEmpty()
    reconfigured_tables = Tables(
        spark, data_dir, Settings(non_operating_orgs=("M01", "K01"))
    )
    assert collect_sorted_rows(
        valued_stock(reconfigured_tables, "JUN-24"), "org_code"
    ) == [("ZZZ",)]


def test_roll_forward_includes_periods_without_transactions(spark, company_dir):
    txns = with_sequential_ids(
        "txn_id",
        txn(quantity=5, txn_ts=datetime(2024, 4, 30, 23)),
        txn(quantity=-7),
        txn(quantity=1),
    )
    roll_forward_df = queries.stock_roll_forward(spark, company_dir(material_txns=txns))
    assert collect_sorted_rows(roll_forward_df.drop("item_id", "org_id")) == [
        ("APR-24", 0, 5, 0, 5, 0),
        ("JUN-24", 5, 1, -7, -1, -10),
        ("MAY-24", 5, 0, 0, 5, 0),
    ]


@pytest.mark.parametrize("hot_rows", [distinct.HOT_ROWS, 20, 0])
def test_roll_forward_keeps_null_keys_and_deduplicates_costs(
    spark, company_dir, monkeypatch, hot_rows
):
    monkeypatch.setattr(distinct, "HOT_ROWS", hot_rows)
    may_ts = datetime(2024, 5, 2)
    txns = [txn(txn_id=1, quantity=2, txn_ts=may_ts)] * 2
    txns += [
        txn(txn_id=2, org_id=DEPOT, txn_ts=may_ts),
        txn(txn_id=3, item_id=None),
        txn(txn_id=4, org_id=None),
    ]
    txns += [txn(txn_id=5, item_id=8, quantity=None), txn(txn_id=6, txn_ts=None)]
    costs = [process_cost(item_cost=cost) for cost in (1, 2, None)] * 10
    costs += [frozen_cost(item_cost=5), process_cost(item_id=None, item_cost=100)] * 2
    assert collect_sorted_rows(
        queries.stock_roll_forward(
            spark, company_dir(material_txns=txns, item_costs=costs)
        )
    ) == [
        (None, PLANT, "JUN-24", 0, 1, 0, 1, 0),
        (7, None, "JUN-24", 0, 1, 0, 1, 0),
        (7, PLANT, "JUN-24", 4, 0, 0, 4, 12),
        (7, PLANT, "MAY-24", 0, 4, 0, 4, 0),
        (7, DEPOT, "JUN-24", 1, 0, 0, 1, 5),
        (7, DEPOT, "MAY-24", 0, 1, 0, 1, 5),
        (8, PLANT, "JUN-24", 0, 0, 0, 0, 0),
    ]
    uncosted_df = queries.stock_roll_forward(
        spark, company_dir(material_txns=txns, item_costs=[])
    )
    assert collect_sorted_rows(uncosted_df, "closing_value") == [(0,)] * 7
    assert queries.stock_roll_forward(spark, company_dir(material_txns=[])).isEmpty()


def test_intransit_aging_applies_receipts_to_shipments_in_fifo_order(
    spark, company_dir
):
    movements = [(4, 20), (10, 1), (5, 10), (-12, 2)]
    txns = [
        txn(subinventory="INTRANSIT", quantity=qty, txn_ts=datetime(2024, 6, day, 23))
        for qty, day in movements
    ]
    data_dir = company_dir(material_txns=with_sequential_ids("txn_id", *txns))
    aging_df = queries.intransit_aging(spark, data_dir, run_date=date(2024, 7, 1))
    assert collect_sorted_rows(aging_df, "txn_id", "open_qty", "age_days") == [
        (1, 4, 11),
        (3, 3, 21),
    ]


def test_recall_finds_shortest_paths_and_terminates_on_cyclic_graph(
    company, monkeypatch
):
    monkeypatch.setattr(recall, "_HOPS_PER_MERGE", 2)
    txns = [txn(type_code="HOLD", lot="a")]
    for source, target in ["ab", "bc", "cd", "de", "ea", "ac", "xa"]:
        txns.append(
            txn(type_code="ISSUE", batch_id=source + target, lot=source, quantity=-1)
        )
        txns.append(txn(type_code="OUTPUT", batch_id=source + target, lot=target))
    affected_lots_df = recall.find_affected_lots(
        company(material_txns=with_sequential_ids("txn_id", *txns))
    )
    assert collect_sorted_rows(affected_lots_df, "lot", "hops") == [
        ("a", 0),
        ("b", 1),
        ("c", 1),
        ("d", 2),
        ("e", 3),
    ]


def test_approx_distinct_counts_are_within_tolerance_for_all_grouping_sets(
    spark, medium_dir
):
    with sql_connection(medium_dir) as connection:
        exact_rows = connection.execute(
            """SELECT org_id, date_trunc('month', txn_ts)::DATE AS txn_month, count(*), count(DISTINCT item_id),
                      count(DISTINCT (item_id, lot)) FILTER (lot IS NOT NULL), count(DISTINCT batch_id)
               FROM material_txns GROUP BY CUBE (org_id, txn_month)"""
        ).fetchall()
    estimates_by_group = {
        row[1:3]: row[3:]
        for row in collect_sorted_rows(queries.approx_active_lots(spark, medium_dir))
    }
    assert len(estimates_by_group) == len(exact_rows)
    for org_id, month, expected_txn_count, *exact_counts in exact_rows:
        actual_txn_count, *estimates = estimates_by_group[org_id, month]
        assert actual_txn_count == expected_txn_count
        assert all(
            abs(estimate - exact) <= max(2, 0.05 * exact)
            for estimate, exact in zip(estimates, exact_counts, strict=True)
        )


def test_approx_distinct_counts_are_zero_for_empty_or_all_null_input(
    spark, company_dir
):
    assert collect_sorted_rows(queries.approx_active_lots(spark, company_dir())) == [
        ("ALL", None, None, 0, 0, 0, 0)
    ]
    blank_lot_dir = company_dir(
        material_txns=with_sequential_ids("txn_id", txn(lot=""), txn())
    )
    assert set(
        collect_sorted_rows(
            queries.approx_active_lots(spark, blank_lot_dir),
            "txns",
            "lot_count",
            "batch_count",
        )
    ) == {(2, 1, 0)}


def test_valuation_output_includes_org_and_item_attributes(
    spark, company_dir, tmp_path
):
    queries.inventory_valuation(
        spark, stock_dir(company_dir), org="K01", output=f"{tmp_path}/report"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report"),
        "row_level",
        "org_name",
        "uom",
        "description",
    ) == [
        (1, "Works", None, None),
        (2, "Works", "KG", None),
        (3, "Works", "KG", None),
        (4, None, None, None),
    ]


def test_flat_valuation_labels_keep_separators_for_null_fields(spark, company_dir):
    valuation_df = queries.inventory_valuation_flat(
        spark, stock_dir(company_dir)
    ).filter("subinventory = 'BULK'")
    assert collect_sorted_rows(
        valuation_df, "org_label", "item_label", "item_type", "total_value"
    ) == [
        ("K01 Works", "007  KG 12.000000", "BULK", 24),
        ("M01 Works", "007  KG .000000", "BULK", 0),
    ]


def test_reconciliation_splits_valuation_to_ledger_difference_into_four_causes(
    spark, company_dir
):
    movements = [
        (10, 4, "BULK"),
        (-5, None, "BULK"),
        (3, 3, None),
        (2, 2, "BULK"),
        (100, 100, "YIELD COMP"),
    ]
    txns = [
        txn(quantity=qty, onhand_qty=onhand_qty, subinventory=subinventory)
        for qty, onhand_qty, subinventory in movements
    ]
    txns.append(
        txn(item_id=99, org_id=77, quantity=1, onhand_qty=1, subinventory="BULK")
    )
    postings = [(1, 60), (1, 30), (2, -50), (3, None), (5, 9), (6, 8)]
    acct_lines = [
        stock_line(txn_id=txn_id, base_value=value) for txn_id, value in postings
    ]
    acct_lines.append(stock_line(txn_id=4, base_value=20, line_type="IVA"))
    data_dir = company_dir(
        material_txns=with_sequential_ids("txn_id", *txns),
        acct_lines=with_sequential_ids("line_id", *acct_lines),
    )
    # At a unit cost of 10: 6 units are in the valuation, 3 have no subinventory, 1 has no on-hand layer, 2 are unposted.
    assert collect_sorted_rows(queries.stock_book_reconciliation(spark, data_dir)) == [
        (PLANT, 7, 10, 60, 30, 10, -20, -40, 40),
        (77, 99, 0, 0, 0, 0, 0, 8, 8),
    ]
