from datetime import date, datetime
from decimal import Decimal

from millbook.purchasing import queries
from tests.company import (
    DEPOT,
    JUNE,
    PLANT,
    delivery,
    with_sequential_ids,
    collect_sorted_rows,
    shipment,
)


def invoice(quantity, **overrides):
    return (
        dict(quantity=quantity, receipt_uom="KG", cancelled="N", discarded="N")
        | overrides
    )


def test_price_variance_adds_overhead_back_and_rounds_away_from_zero(
    spark, company_dir
):
    data_dir = company_dir(
        po_shipments=[
            shipment(price=10.5, ship_to_org_id=DEPOT),
            shipment(shipment_id=2, price=4.9975, dist_rate=2),
        ],
        receipt_history=with_sequential_ids(
            "rcv_txn_id",
            delivery(quantity=100, std_cost=10, unit_overhead=0.2),
            delivery(quantity=1, shipment_id=2, std_cost=999),
            delivery(quantity=1),
        ),
    )
    variances_df = queries.purchase_price_variance(spark, data_dir, sort_by="buyer")
    assert collect_sorted_rows(variances_df, "rcv_txn_id", "price_variance") == [
        (1, 70),
        (2, Decimal("-0.01")),
        (3, None),
    ]
    filtered_df = queries.purchase_price_variance(
        spark, data_dir, org="M01", vendor_from="F", date_to=date(2024, 6, 10)
    )
    assert collect_sorted_rows(filtered_df, "rcv_txn_id") == [(2,)]


def test_three_way_match_converts_receipt_matched_invoices_to_po_uom(
    spark, company_dir
):
    invoices = [
        invoice(50),
        invoice(0.012),
        invoice(7, cancelled="Y"),
        invoice(7, receipt_uom="??"),
        None,
    ]
    data_dir = company_dir(
        po_shipments=[
            shipment(uom="SK", match_option="R", ordered_qty=3, invoices=invoices)
        ],
        receipt_history=[delivery(rcv_txn_id=1, quantity=2)],
    )
    assert collect_sorted_rows(queries.three_way_match(spark, data_dir)) == [
        (1, 3, 2, 2, "OPEN")
    ]


def test_receiving_register_applies_range_filters(spark, tiny_dir):
    unfiltered_df = queries.receiving_register(
        spark, tiny_dir, date_from=None, date_to=None
    )
    filters = dict(date_to=None, txn_type="DELIVER", item_to="0000010", shipment_to=1)
    filtered_df = queries.receiving_register(spark, tiny_dir, **filters)
    predicate = "txn_ts >= '2024-02-01' AND txn_type = 'DELIVER' AND item_number <= '0000010' AND shipment_num <= 1"
    assert 0 < filtered_df.count() < unfiltered_df.count()
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        unfiltered_df.filter(predicate)
    )


def test_invoice_price_variance_filters_by_period_and_sorts_by_date_descending(
    spark, tiny_dir
):
    rows = queries.invoice_price_variance(spark, tiny_dir, period="MAY-24").collect()
    invoice_dates = [row.invoice_date for row in rows if row.invoice_date]
    assert len(set(invoice_dates)) > 1 and invoice_dates == sorted(
        invoice_dates, reverse=True
    )
    assert {row.period_code for row in rows} == {"MAY-24"}


def test_invoice_variance_details_and_totals(spark, company_dir):
    posting_fields = dict(
        accounting_date=date(2024, 6, 30), price_var=1, base_price_var=2
    )
    invoices = [
        invoice(50, rate=1.5, rate_var=4, **posting_fields),
        invoice(-25, **posting_fields),
        invoice(None, **posting_fields),
        invoice(1, discarded=None, **posting_fields),
        invoice(1, accounting_date=date(2024, 7, 1)),
    ]
    po_fields = dict(
        po_type="BLANKET",
        uom="SK",
        match_option="R",
        header_rate=3,
        category="Resins",
        invoices=invoices,
    )
    data_dir = company_dir(
        po_shipments=[
            shipment(ship_location="Dock", **po_fields),
            shipment(shipment_id=2, **po_fields),
        ]
    )
    columns = (
        "invoice_pos",
        "po_label",
        "entry_type",
        "qty_invoiced",
        "po_rate",
        "invoice_rate",
        "price_variance",
    )
    assert collect_sorted_rows(
        queries.invoice_price_variance(spark, data_dir), *columns
    ) == [
        (1, "PO1 - ", "ENTRY", 2, 3, 1.5, 2),
        (2, "PO1 - ", "REVERSAL", -1, 3, 1, 1),
        (3, "PO1 - ", "ADJUSTMENT", None, 3, 1, 1),
    ]
    assert collect_sorted_rows(queries.invoice_variance_totals(spark, data_dir)) == [
        ("CATEGORY", "Resins", None, 3, 4, 4),
        ("ITEM", "Resins", 7, 3, 4, 4),
        ("TOTAL", None, None, 3, 4, 4),
    ]


def test_suppliers_with_equal_variances_share_a_rank(spark, company_dir):
    def make_invoiced_shipment(vendor_num, **variances):
        posted_invoice = invoice(1, accounting_date=date(2024, 6, 1), **variances)
        return shipment(
            vendor_num=vendor_num,
            ship_location="Dock",
            ship_to_org_id=DEPOT,
            price=3,
            invoices=[posted_invoice],
        )

    shipments = [
        make_invoiced_shipment("V1", price_var=3),
        make_invoiced_shipment("V2", rate_var=5),
        make_invoiced_shipment("V3"),
        make_invoiced_shipment(None, price_var=9),
    ]
    receipts = [delivery(rcv_txn_id=1, quantity=2, std_cost=2)]
    data_dir = company_dir(
        po_shipments=with_sequential_ids("shipment_id", *shipments),
        receipt_history=receipts,
    )
    assert collect_sorted_rows(
        queries.supplier_variance_ranking(spark, data_dir).drop("period_code")
    ) == [
        ("V1", 2, 3, 0, 5, 1),
        ("V2", 0, 0, 5, 5, 1),
        ("V3", 0, 0, 0, 0, 3),
    ]


def test_landed_cost_variances_round_once_and_away_from_zero(spark, company_dir):
    receipts = with_sequential_ids(
        "rcv_txn_id",
        delivery(quantity=5, landed_cost=1.001, prior_landed_cost=1.002),
        delivery(quantity=4, landed_cost=1.001, prior_landed_cost=1, shipment_id=None),
        delivery(quantity=4, landed_cost=1),
        delivery(quantity=4, prior_landed_cost=1),
        delivery(quantity=4, landed_cost=2, prior_landed_cost=1, txn_type="RECEIVE"),
    )
    variances_df = queries.landed_cost_variance(
        spark, company_dir(po_shipments=[shipment()], receipt_history=receipts)
    )
    assert collect_sorted_rows(
        variances_df, "rcv_txn_id", "vendor_name", "landed_variance"
    ) == [
        (1, "First Supplier", Decimal("-0.01")),
        (2, None, 0),
        (3, "First Supplier", None),
    ]


def test_outside_processing_variance_compares_po_price_to_standard_rate(
    spark, company_dir
):
    wip_fields = dict(txn_type=3, standard_rate_flag=1, standard_rate=2, usage_rate=1.5)
    wip_fields |= dict(uom_type="ASSEMBLY", line_types=[6, 6])
    overrides = [{}, {"usage_rate": 0}, {"uom_type": None}, {"usage_rate": None}]
    overrides += [
        {"line_types": [1, None]},
        {"standard_rate_flag": 2},
        {"txn_type": None},
    ]
    receipts = with_sequential_ids(
        "rcv_txn_id",
        *(delivery(quantity=10, wip=wip_fields | override) for override in overrides)
    )
    data_dir = company_dir(
        po_shipments=[shipment(price=2, dist_rate=2, header_rate=9)],
        receipt_history=receipts,
    )
    columns = ("rcv_txn_id", "po_price", "standard_cost", "price_variance")
    assert collect_sorted_rows(
        queries.outside_processing_variance(spark, data_dir), *columns
    ) == [
        (1, 4, 3, 10),
        (2, 4, 2, 20),
        (3, 4, 2, 20),
        (4, 4, None, None),
    ]


def test_receiving_register_includes_boundary_dates_and_unmatched_receipts(
    spark, company_dir
):
    start_ts = datetime(2024, 2, 1)
    end_ts = datetime(2024, 5, 31, 23, 59, 59)
    receipts = with_sequential_ids(
        "rcv_txn_id",
        delivery(txn_ts=start_ts, quantity=3, receipt_num="A"),
        delivery(txn_ts=end_ts, shipment_id=9),
        delivery(quantity=-1, receipt_num="A"),
    )
    data_dir = company_dir(
        po_shipments=[shipment(price=0.333335)], receipt_history=receipts
    )
    assert collect_sorted_rows(
        queries.receiving_register(spark, data_dir),
        "rcv_txn_id",
        "org_code",
        "item_number",
        "vendor_name",
    ) == [
        (1, "M01", "007", "First Supplier"),
        (2, None, None, None),
    ]
    assert collect_sorted_rows(
        queries.receiving_register_summary(spark, data_dir).drop(
            "txn_type", "destination_type"
        )
    ) == [
        (None, None, None, 1, 0, 0, 0, end_ts, end_ts),
        ("M01", "V1", 7, 2, 1, 2, Decimal("0.66668"), start_ts, JUNE),
    ]


def test_receipt_accruals_stay_open_from_delivery_until_invoiced(spark, company_dir):
    invoices = [
        invoice(4, accounting_date=date(2024, 6, 1)),
        invoice(99),
        invoice(6, accounting_date=date(2024, 7, 1)),
    ]
    over_invoiced = shipment(
        price=5, invoices=[invoice(9, accounting_date=date(2024, 4, 1))]
    )
    receipts = with_sequential_ids(
        "rcv_txn_id",
        delivery(quantity=10, txn_ts=datetime(2019, 1, 1)),
        delivery(quantity=1, shipment_id=2, txn_ts=datetime(2024, 5, 31, 23, 59, 59)),
        delivery(quantity=-1, shipment_id=2, txn_type="RETURN"),
        delivery(quantity=8, shipment_id=3),
        delivery(quantity=1, shipment_id=4),
    )
    shipments = [
        shipment(price=1.0005, invoices=invoices),
        shipment(),
        over_invoiced,
        shipment(vendor_num=None),
    ]
    data_dir = company_dir(
        po_shipments=with_sequential_ids("shipment_id", *shipments),
        receipt_history=receipts,
    )
    assert collect_sorted_rows(
        queries.receipt_accruals(spark, data_dir).drop("vendor_name")
    ) == [
        ("APR-24", PLANT, "V1", 1, 0, Decimal("10.01")),
        ("JUN-24", PLANT, None, 1, 1, 0),
        ("JUN-24", PLANT, "V1", 1, 0, 6),
        ("MAY-24", PLANT, "V1", 2, 1, Decimal("10.01")),
    ]
