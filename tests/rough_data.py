"""Generate deliberately corrupted copies of the input tables as synthetic test data.

Only key and NOT NULL constraints are preserved. Any other value, struct, list or list element may be
set to null, replaced with one from another row, negated, case-swapped or padded.
"""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SETUP_TABLES = ("orgs", "lookups")

# Table name -> (columns that are never modified, columns that may be modified but are never null).
_PROTECTED_COLUMNS = {
    "orgs": ("org_id org_code org_name master_org_id name period_code", ""),
    "lookups": ("lookup_type code", "enabled"),
    "org_items": ("item_id org_id item_number", ""),
    "item_costs": ("", "item_id org_id cost_kind"),
    "operation_resources": ("oprn_no activity resource_code cost_class", "org_id"),
    "material_txns": (
        "txn_id",
        "item_id org_id type_code txn_ts quantity uom updated_ts",
    ),
    "acct_lines": ("line_id", "txn_id item_id org_id costing"),
    "inv_staging": (
        "source_header_id",
        "source_warehouse transaction_code transaction_date transaction_quantity transaction_uom",
    ),
    "receipt_events": ("event_id", ""),
    "po_shipments": ("shipment_id", "po_id po_num po_type line_num"),
    "receipt_history": ("rcv_txn_id", "txn_ts shipment_line_id txn_type"),
    "feed_lines": ("file_name line_no", "line_text arrived_ts"),
    "host_refusals": ("", "event_id run_no line_pos import_error"),
    "receipt_fixes": ("fix_id", "event_id line_pos"),
}

_EDGE_CASE_CELLS = (
    *("", " ", '"', '""', '""""', ' "a,b" ', 'x"y,z"w', "é" * 20, "\t"),
    *(
        "+5",
        "-.5",
        "7.",
        ".",
        "1e3",
        "1.2.3",
        "0.0000005",
        "999999999999.9999995",
        "9223372036854775808",
    ),
    *("29-feb-23", "29-Feb-00", "1-JAN-24", "01-JAN-024", "01-JAN-50"),
)


class _DataCorruptor:
    def __init__(self, table: str, rate: float, seed: int) -> None:
        self.fixed, self.required = (
            set(names.split()) for names in _PROTECTED_COLUMNS[table]
        )
        self.rate = rate
        self.random = random.Random(f"{table}/{seed}")
        self.seen: dict[str, list] = defaultdict(list)

    def record(self, record: dict, path: str = "") -> dict:
        if record.get("lookup_type") == "PERIOD":
            return record
        return {
            name: self.value(value, f"{path}/{name}", name)
            for name, value in record.items()
        }

    def value(self, value: object, path: str, name: str) -> object:
        if name in self.fixed:
            return value
        self.seen[path].append(value)
        if self.random.random() < self.rate:
            mutation = self.random.choice(
                ["borrow", "alter"]
                if name in self.required
                else ["borrow", "alter", "null"]
            )
            if mutation == "null":
                return None
            if mutation == "alter":
                return self.altered(value, name)
            if not (isinstance(value, dict) and self.fixed & value.keys()):
                return self.random.choice(self.seen[path][-20:])
        if isinstance(value, dict):
            return self.record(value, path)
        if isinstance(value, list):
            return [self.value(element, f"{path}[]", "") for element in value]
        return value

    def altered(self, value: object, name: str) -> object:
        if name == "line_text":
            cells = value.split(",")
            cells[self.random.randrange(len(cells))] = self.random.choice(
                _EDGE_CASE_CELLS
            )
            return ",".join(cells)
        if isinstance(value, str):
            return self.random.choice(
                ["", f" {value} ", value.swapcase(), f'{value},"\\\r\n青']
            )
        if isinstance(value, Decimal):
            return self.random.choice([-value, value * 0])
        return value


def write_corrupted_copy(
    source_dir: str, target_dir: Path, rate: float = 0.06, seed: int = 0
) -> str:
    """Copy all tables, corrupting each value with probability `rate` (three times that for `feed_lines`)."""
    for name in _PROTECTED_COLUMNS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        corruptor = _DataCorruptor(
            name, rate * 3 if name == "feed_lines" else rate, seed
        )
        rows = [corruptor.record(row) for row in table.to_pylist()]
        if name not in SETUP_TABLES:
            rows = corruptor.random.sample(rows, len(rows) - len(rows) // 50)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    """Copy the setup tables and write all others as empty tables with the same schema."""
    for name in _PROTECTED_COLUMNS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in SETUP_TABLES else table.slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
