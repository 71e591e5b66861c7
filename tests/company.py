"""Test data for a small fictional company: one process plant, one discrete depot and one item."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millbook import RunContext
from millbook.sources.schemas import LANDING_SCHEMAS, SCHEMAS

PLANT, DEPOT, MASTER = 1, 2, 9
ITEM = 7
JUNE = datetime(2024, 6, 10, 12)


def make_run_context(run_id: str = "run-1") -> RunContext:
    return RunContext(run_id, date(2024, 6, 30))


def collect_sorted_rows(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the given SQL expressions, or all columns by default, as sorted tuples."""
    rows = (df.selectExpr(*exprs) if exprs else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _row_factory(**defaults):
    return lambda **overrides: defaults | overrides


def lookup(
    lookup_type: str, code: str, description: str | None = None, **overrides
) -> dict:
    return (
        dict(lookup_type=lookup_type, code=code, description=description, enabled="Y")
        | overrides
    )


def _txn_type(code: str, reason: str, direction: str, txn_class: str) -> dict:
    return lookup(
        "TXN_TYPE",
        code,
        code.title(),
        reason_code=reason,
        txn_code=direction,
        txn_class=txn_class,
    )


_FLAGS = (
    "enabled",
    "stocked",
    "costing_enabled",
    "in_rollup",
    "asset",
    "process_costed",
    "recipe_enabled",
)

org = _row_factory(
    org_name="Works", master_org_id=MASTER, process_enabled="N", legal_entity="North"
)
item = _row_factory(
    item_id=ITEM,
    org_id=PLANT,
    item_number="007",
    uom="KG",
    catalog_group="Resin",
    **dict.fromkeys(_FLAGS, "Y"),
)
process_cost = _row_factory(
    item_id=ITEM,
    org_id=PLANT,
    cost_kind="PROCESS",
    period_code="JUN-24",
    cost_class="RMW",
    cost_level=1,
    delete_mark=0,
)
frozen_cost = _row_factory(
    item_id=ITEM,
    org_id=DEPOT,
    cost_kind="DISCRETE",
    cost_type="Frozen",
    cost_element="Material",
    cost_level=1,
)
txn = _row_factory(
    item_id=ITEM,
    org_id=PLANT,
    type_code="GAIN",
    txn_ts=JUNE,
    updated_ts=JUNE,
    quantity=1,
    uom="KG",
)
stock_line = _row_factory(
    item_id=ITEM, org_id=PLANT, costing="PROCESS", valuation_type="STD", line_type="INV"
)
staged = _row_factory(
    item_segment1="007",
    transaction_quantity=7,
    transaction_uom="KG",
    transaction_date=JUNE,
    reason_code="CY",
    transaction_code="A",
    source_warehouse="0A1",
    status_flag="NEW",
)
shipment = _row_factory(
    shipment_id=1,
    po_id=1,
    po_num="PO1",
    po_type="STANDARD",
    approval="APPROVED",
    vendor_num="V1",
    line_num=1,
    shipment_num=1,
    item_id=ITEM,
    ship_to_org_id=PLANT,
    destination_type="INVENTORY",
    uom="KG",
)
delivery = _row_factory(
    txn_ts=JUNE,
    shipment_id=1,
    shipment_line_id=1,
    txn_type="DELIVER",
    destination_type="INVENTORY",
)
line = _row_factory(
    record_id=1,
    txn_type="DELIVER",
    txn_date="10-JUN-24",
    quantity=5,
    uom="KG",
    po_num="PO1",
    line_num=1,
    shipment_num=1,
)
resource = _row_factory(
    org_id=PLANT,
    activity="BLEND",
    resource_code="CREW",
    cost_class="RES_COST",
    oprn_status=100,
)


def event(
    event_id: int,
    *lines: dict,
    status: str = "U",
    number: str | None = None,
    **overrides,
) -> dict:
    """Build a receipt event. The header inherits `status`, as do lines that don't set their own."""
    header = dict(
        record_id=1,
        receipt_num=number or f"R{event_id}",
        vendor_num="V1",
        currency="USD",
        status=status,
    )
    header |= dict(expected_date="11-JUN-2024", creation_date="09-Jun-24")
    receipt_lines = [{"status": status} | receipt_line for receipt_line in lines]
    event_fields = dict(
        event_id=event_id, event_type="RECEIPT", status=status, created_ts=JUNE
    )
    return (
        event_fields
        | dict(receipt_header=header, receipt_lines=receipt_lines)
        | overrides
    )


def correction(quantity: int, **overrides) -> dict:
    return line(txn_type="CORRECT", quantity=quantity, **overrides)


def account(natural_account: str) -> dict:
    """Build the segments of an account formatted as `01...<natural_account>....`."""
    return {"segment1": "01", "segment4": natural_account}


def make_receiving_history(*quantities: int) -> list[dict]:
    """Build receiving history, oldest first. Receipt n has RECEIVE ID 10n, DELIVER ID 10n + 1 and legacy number Gn."""
    history = []
    for number, quantity in enumerate(quantities, start=1):
        shared = dict(shipment_line_id=number, legacy_receipt_num=f"G{number}")
        shared |= dict(quantity=quantity, line_received=quantity)
        history.append(
            delivery(
                rcv_txn_id=10 * number,
                txn_type="RECEIVE",
                destination_type="RECEIVING",
                **shared,
            )
        )
        history.append(delivery(rcv_txn_id=10 * number + 1, **shared))
    return history


def with_sequential_ids(id_column: str, *rows: dict) -> list[dict]:
    """Return the rows with sequential IDs in `id_column`, starting at 1."""
    return [row | {id_column: row_id} for row_id, row in enumerate(rows, start=1)]


COMPANY = {
    "orgs": [
        org(org_id=PLANT, org_code="M01", process_enabled="Y"),
        org(org_id=DEPOT, org_code="K01", legal_entity="South"),
        org(org_id=MASTER, org_code="ZZZ"),
    ],
    "lookups": [
        lookup(
            "PERIOD",
            "APR-24",
            tag="Closed",
            start_date=date(2024, 4, 1),
            end_date=date(2024, 4, 30),
        ),
        lookup(
            "PERIOD",
            "MAY-24",
            tag="Closed",
            start_date=date(2024, 5, 1),
            end_date=date(2024, 5, 31),
        ),
        lookup(
            "PERIOD",
            "JUN-24",
            tag="Open",
            start_date=date(2024, 6, 1),
            end_date=date(2024, 6, 30),
        ),
        _txn_type("GAIN", "CY", "A", "COUNT"),
        _txn_type("ISSUE", "WI", "D", "WIP ISSUE"),
        _txn_type("OUTPUT", "RB", "A", "WIP COMP"),
        _txn_type("SIGNOFF", "BC", "A", "BATCH COMP"),
        _txn_type("HOLD", "QH", "D", "QUALITY HOLD"),
        *(
            _txn_type(reason + direction, reason, direction, "TRANSFER")
            for reason in ("TI", "TO")
            for direction in "AD"
        ),
        *(
            lookup("REASON", reason, "70.03..58")
            for reason in ("CY", "WI", "RB", "BC", "TI", "TO")
        ),
        lookup("WAREHOUSE", "0A1", "M01"),
        lookup("WAREHOUSE", "0B1", "K01", enabled="N"),
        lookup("WAREHOUSE", "0Z1", "M01"),
        lookup("WAREHOUSE", "0z1", "K01"),
        lookup("SUBINV", "Resin", "BULK"),
        lookup("UOM", "KG", "Kilogram", tag="1"),
        lookup("UOM", "SK", "Sack", tag="25"),
        lookup("SUPPLIER", "V1", "First Supplier", tag="MAIN"),
        lookup("CURRENCY", "USD"),
        lookup("COST_CLASS", "RMW"),
    ],
    "org_items": [item(org_id=org_id) for org_id in (PLANT, DEPOT, MASTER)],
    "item_costs": [
        process_cost(item_cost=10),
        process_cost(cost_kind="ACCOUNTING", item_cost=10),
        frozen_cost(item_cost=12),
    ],
}


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL((SCHEMAS | LANDING_SCHEMAS)[table]))


def _float_to_decimal(value: object) -> object:
    if isinstance(value, dict):
        return {
            name: _float_to_decimal(field_value) for name, field_value in value.items()
        }
    if isinstance(value, list):
        return [_float_to_decimal(element) for element in value]
    return Decimal(str(value)) if isinstance(value, float) else value


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    """Write rows to Parquet using the table's schema. Missing fields are null."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(_float_to_decimal(rows), _arrow_schema(table)), path
    )


def write_company(folder: Path, overrides: dict[str, list[dict]]) -> str:
    for table in SCHEMAS:
        write_rows(
            table, (COMPANY | overrides).get(table, []), folder / f"{table}.parquet"
        )
    return str(folder)


def write_feed_file(folder: Path, file_name: str, *records: str) -> str:
    """Write a feed file with a header and the given records to a drop folder, and return the folder path."""
    folder.mkdir(exist_ok=True)
    (folder / file_name).write_text(
        "\n".join(["HEADER", *records]) + "\n", encoding="utf-8"
    )
    return str(folder)
