"""Explicit schemas for the input tables. Schema inference is never used."""

from millbook.functions.accounts import SEGMENTS
from millbook.functions.money import MONEY, QUANTITY

SCHEMAS = {
    # One row per plant or depot. process_enabled is Y for process costing and N for discrete costing.
    "orgs": """
        org_id bigint, org_code string, org_name string, process_enabled string, master_org_id bigint,
        operating_unit string, legal_entity string,
        subinventories array<struct<name: string, material_account_id: bigint>>,
        org_periods array<struct<period_code: string, status: string, scheduled_close: date>>""",
    # One row per lookup code: a period, transaction type, warehouse, unit of measure, supplier, etc.
    "lookups": """
        lookup_type string, code string, description string, tag string, enabled string,
        start_date date, end_date date,
        reason_code string, txn_code string, status_code string, txn_class string""",
    # One row per item and org.
    "org_items": f"""
        item_id bigint, org_id bigint, item_number string, description string, item_type string, uom string,
        catalog_group string, process_category string, item_form string, yield_factor {MONEY},
        start_date date, end_date date, enabled string, stocked string, costing_enabled string,
        in_rollup string, asset string, process_costed string, recipe_enabled string""",
    # One row per unit cost detail. There is no primary key, and duplicate rows are possible.
    "item_costs": f"""
        item_id bigint, org_id bigint, cost_kind string, cost_type string, cost_element string,
        resource_code string, rate {MONEY}, period_code string, cost_class string, cost_level int,
        item_cost {MONEY}, delete_mark int""",
    # One row per resource of a production operation.
    "operation_resources": f"""
        oprn_no string, org_id bigint, activity string, resource_code string, cost_class string, uom string,
        process_qty {QUANTITY}, resource_usage {MONEY}, is_primary int, oprn_status int""",
    # One row per posted stock movement, with the remaining quantity of the stock layer it created.
    "material_txns": f"""
        txn_id bigint, item_id bigint, org_id bigint, type_code string, txn_ts timestamp_ntz,
        quantity {QUANTITY}, uom string, subinventory string, batch_id string, lot string,
        batch_complete string, batch_size {QUANTITY}, producing_org string, po_id bigint,
        source_header_id bigint, updated_ts timestamp_ntz, onhand_qty {QUANTITY}""",
    # One row per accounting line of a stock movement, with its journal line once that exists.
    "acct_lines": f"""
        line_id bigint, txn_id bigint, item_id bigint, org_id bigint, costing string, valuation_type string,
        line_type string, element_id int, cost_class string, subinventory string, base_value {MONEY},
        account struct<{", ".join(f"{segment}: string" for segment in SEGMENTS)}>,
        accounting_class string, journal_status string, transferred string, accounting_date date,
        debit {MONEY}, credit {MONEY}""",
    # One row per stock movement, as received from the legacy system.
    "inv_staging": f"""
        source_header_id bigint, source_code string, source_line_id bigint, item_segment1 string,
        transaction_quantity {QUANTITY}, transaction_uom string, transaction_date timestamp_ntz,
        dsp_segment1 string, dsp_segment3 string, dsp_segment4 string,
        dst_segment1 string, dst_segment2 string, dst_segment5 string,
        transaction_reference string, vendor_lot_number string, shipment_number string, lot_number string,
        batch_complete string, batch_size string, batch_completion_date string,
        reason_code string, transaction_code string, status_code string,
        source_warehouse string, dest_warehouse string,
        status_flag string, error_description string, creation_date timestamp_ntz,
        outbox struct<request_id: bigint, process_flag: int, error_code: string, error_text: string>""",
    # One row per inbound receipt message, with its header and lines.
    "receipt_events": f"""
        event_id bigint, event_type string, status string, attempts int, created_ts timestamp_ntz,
        receipt_header struct<
            record_id: bigint, receipt_num: string, shipment_ref: string, vendor_num: string,
            site_code: string, currency: string, expected_date: string, creation_date: string,
            status: string, import_error: string>,
        receipt_lines array<struct<
            record_id: bigint, txn_type: string, txn_date: string, quantity: {QUANTITY}, uom: string,
            item_number: string, category: string, po_num: string, line_num: int, release_num: int,
            shipment_num: int, parent_receipt_num: string, status: string, import_error: string>>""",
    # One row per scheduled shipment of a purchase order line, with its invoices.
    "po_shipments": f"""
        shipment_id bigint, po_id bigint, po_num string, po_type string, approval string, vendor_num string,
        buyer string, line_num int, item_id bigint, category string, release_num int,
        release_approval string, shipment_num int, ship_to_org_id bigint, ship_location string,
        destination_type string, ordered_qty {QUANTITY}, received_qty {QUANTITY}, uom string, price {MONEY},
        currency string, header_rate {MONEY}, dist_rate {MONEY}, match_option string,
        charge_account string, variance_account string,
        invoices array<struct<
            invoice_num: string, invoice_date: date, accounting_date: date, receipt_uom: string,
            quantity: {QUANTITY}, price: {MONEY}, rate: {MONEY}, amount: {MONEY}, price_var: {MONEY},
            base_price_var: {MONEY}, rate_var: {MONEY}, cancelled: string, discarded: string>>""",
    # One row per posted receiving transaction.
    "receipt_history": f"""
        rcv_txn_id bigint, txn_ts timestamp_ntz, shipment_id bigint, shipment_line_id bigint,
        receipt_num string, legacy_receipt_num string, txn_type string, destination_type string,
        quantity {QUANTITY}, line_received {QUANTITY}, std_cost {MONEY}, unit_overhead {MONEY},
        landed_cost {MONEY}, prior_landed_cost {MONEY},
        wip struct<
            txn_type: int, standard_rate_flag: int, standard_rate: {MONEY}, usage_rate: {MONEY},
            uom_type: string, line_types: array<int>>""",
    # One row per raw text line of an inbound CSV file.
    "feed_lines": "file_name string, line_no bigint, line_text string, arrived_ts timestamp_ntz",
    # One row per host system rejection of a receipt line (or header, at line_pos 0) sent in a numbered run.
    "host_refusals": "event_id bigint, run_no int, line_pos int, import_error string",
    # One row per manual correction of a receipt line (or header, at line_pos 0). Nulls leave a field unchanged.
    "receipt_fixes": f"""
        fix_id bigint, event_id bigint, line_pos int, vendor_num string, currency string, expected_date string,
        creation_date string, txn_date string, quantity {QUANTITY}, uom string""",
}

# Landing rows awaiting ingestion into a table. row_no is a unique sequence number in arrival order.
LANDING_SCHEMAS = {"inv_landing": f"row_no bigint, {SCHEMAS['inv_staging']}"}

# Fields a user may correct in a rejected staging row: all validation inputs, plus those that identify the goods.
FIXABLE_STAGING_FIELDS = f"""
    item_segment1 string, transaction_quantity {QUANTITY}, transaction_uom string, transaction_date timestamp_ntz,
    dsp_segment3 string, transaction_reference string, lot_number string,
    reason_code string, transaction_code string, status_code string, source_warehouse string, dest_warehouse string"""
