"""Record layouts for each feed, with fields in positional order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from millbook.functions.accounts import SEGMENTS
from millbook.functions.dates import parse_legacy_date
from millbook.functions.money import MONEY, QUANTITY


@dataclass(frozen=True)
class Text:
    """A string field of at most `max_bytes` in UTF-8."""

    max_bytes: int
    sql_type = "string"
    problem = "LENGTH"

    def read(self, col_name: str) -> Column:
        return expr(
            f"IF(octet_length({col_name}) <= {self.max_bytes}, {col_name}, NULL)"
        )


@dataclass(frozen=True)
class NumberField:
    """A numeric field that matches `pattern` and fits `sql_type` once rounded to its scale."""

    sql_type: str
    pattern: str = r"[+-]?(\d++\.?\d*|\.\d+)"
    problem = "NUMBER"

    def read(self, col_name: str) -> Column:
        return expr(
            rf"IF({col_name} RLIKE r'^{self.pattern}\z', try_cast({col_name} AS {self.sql_type}), NULL)"
        )


@dataclass(frozen=True)
class DateField:
    """A date field in DD-MON-YYYY or DD-MON-YY format."""

    sql_type = "date"
    problem = "DATE"

    def read(self, col_name: str) -> Column:
        return parse_legacy_date(col_name)


@dataclass(frozen=True)
class Layout:
    """A feed's schema. Each field's `read` returns the typed value, or null if the text is invalid for the type."""

    feed: str
    fields: dict[str, Text | NumberField | DateField]

    @property
    def file_pattern(self) -> str:
        """The glob that the feed's file names match."""
        return f"{self.feed}*.csv"

    def owns_file(self) -> Column:
        """Return a predicate on the `file_name` column that is equivalent to `file_pattern`."""
        return expr(
            f"startswith(file_name, '{self.feed}') AND endswith(file_name, '.csv')"
        )


INTEGER_FIELD = NumberField("bigint", r"[+-]?\d+")
QUANTITY_FIELD = NumberField(QUANTITY)
AMOUNT_FIELD = NumberField(MONEY)
DAY = DateField()

PROCESS_COST = Layout(
    "process_cost",
    {
        "legacy_number": INTEGER_FIELD,
        "item_status": Text(32),
        "item_number": Text(32),
        "org_code": Text(3),
        "category": Text(240),
        "material_cost": AMOUNT_FIELD,
        "overhead_pct": AMOUNT_FIELD,
        "resource_cost": AMOUNT_FIELD,
        "overhead": AMOUNT_FIELD,
    },
)

DISCRETE_COST = Layout(
    "discrete_cost", {**PROCESS_COST.fields, "yield_cost": AMOUNT_FIELD}
)

CREATE_OPERATION = Layout(
    "create_operation",
    {
        "oprn_no": Text(240),
        "oprn_desc": Text(240),
        "item_number": Text(240),
        "start_date": DAY,
        "org_code": Text(100),
        "activity": Text(240),
        "resource_code": Text(240),
        "process_qty": QUANTITY_FIELD,
        "resource_usage": AMOUNT_FIELD,
    },
)

UPDATE_OPERATION = Layout(
    "update_operation",
    {"item_number": Text(100), "resource_code": Text(100), "new_value": AMOUNT_FIELD},
)

ONHAND = Layout(
    "onhand",
    {
        "uom": Text(3),
        "txn_date": DAY,
        "source_code": Text(30),
        "source_line_id": INTEGER_FIELD,
        "source_header_id": INTEGER_FIELD,
        "process_flag": INTEGER_FIELD,
        "txn_mode": INTEGER_FIELD,
        "lock_flag": INTEGER_FIELD,
        "updated_date": DAY,
        "updated_by": INTEGER_FIELD,
        "created_date": DAY,
        "created_by": INTEGER_FIELD,
        "item_number": Text(40),
        "subinventory": Text(10),
        "org_id": INTEGER_FIELD,
        "quantity": QUANTITY_FIELD,
        "primary_qty": QUANTITY_FIELD,
        "type_id": INTEGER_FIELD,
        **dict.fromkeys(SEGMENTS, Text(25)),
        "interface_id": INTEGER_FIELD,
        "lot": Text(200),
    },
)

LAYOUTS = (DISCRETE_COST, PROCESS_COST, CREATE_OPERATION, UPDATE_OPERATION, ONHAND)
