"""Stateful streaming aggregations. Results are independent of arrival order and micro-batch boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from millbook.functions.money import total
from millbook.manufacturing.batches import PRODUCT_LOT_KEY
from millbook.operators.aggregates import last_per_key
from millbook.receipts.resends import RESEND_KEY
from millbook.sources.keyed import KeyedTable
from millbook.sources.store import Run, Store
from millbook.sources.tables import Tables
from millbook.stock.layers import IS_PHYSICAL_MOVEMENT
from millbook.streaming.runner import for_each_batch


def _quantity_aggregates() -> list[Column]:
    completed_qty = total("completed_qty", 3).alias("completed_qty")
    return [completed_qty, expr("CAST(sum(yield_qty) AS decimal(38,3)) AS yield_qty")]


STOCK_BALANCES = KeyedTable(
    "stock_balances",
    ("org_id", "item_id", "subinventory"),
    "org_id bigint, item_id bigint, subinventory string, balance decimal(38,3), txns bigint, last_txn_ts timestamp_ntz",
)
RESEND_REGISTER = KeyedTable(
    "receipt_line_register",
    RESEND_KEY,
    """receipt_num string, po_num string, line_num int, shipment_num int,
       copies bigint, imported boolean, kept_event_id bigint""",
)
# Each lot has one row for its total completed quantity and one row per sign-off timestamp.
BATCH_LOTS = KeyedTable(
    "batch_lots",
    (*PRODUCT_LOT_KEY, "signed_ts"),
    """batch_id string, item_id bigint, lot string,
       signed_ts timestamp_ntz, yield_qty decimal(38,3), completed_qty decimal(38,3)""",
)

_BATCH_STATE = """
    CASE WHEN yield_qty IS NULL THEN 'UNSIGNED'
         WHEN yield_qty = completed_qty THEN 'BALANCED'
         ELSE 'MISMATCH'
    END"""


def stock_balance_stream(
    txns: DataFrame, store: Store, tables: Tables
) -> DataStreamWriter:
    """Keep `STOCK_BALANCES` up to date from a stream of stock movements."""
    balances = (
        txns.filter(IS_PHYSICAL_MOVEMENT)
        .groupBy(
            "org_id", "item_id", expr("coalesce(subinventory, 'NONE') AS subinventory")
        )
        .agg(
            total("quantity", 3).alias("balance"),
            expr("count(*) AS txns"),
            expr("max(txn_ts) AS last_txn_ts"),
        )
    )
    return for_each_batch(balances, save_stock_balances, store, tables)


def save_stock_balances(run: Run, *, batch: DataFrame) -> None:
    """Upsert the balances updated in a micro-batch."""
    STOCK_BALANCES.upsert(run, batch)


def resend_register_stream(
    events: DataFrame, store: Store, tables: Tables
) -> DataStreamWriter:
    """Keep `RESEND_REGISTER` up to date with the event count and retained event for each receipt line key."""
    sorted_lines = """
        sort_array(transform(
            filter(receipt_lines, line -> line.status IN ('U', 'E', 'I')),
            line -> struct(struct(line.po_num, line.line_num, line.shipment_num) AS key,
                           (status = 'I' AND receipt_header.status <=> 'I' AND line.status = 'I') AS imported)))"""
    # Deduplicate lines by key within each event. Imported lines sort last, so one is retained if present.
    last_line_per_key = (
        "filter(copies, (copy, i) -> NOT copy.key <=> get(copies, i + 1).key)"
    )
    register = (
        events.filter("status IN ('U', 'E', 'I')")
        .selectExpr(
            "event_id", "receipt_header.receipt_num", f"{sorted_lines} AS copies"
        )
        .selectExpr("event_id", "receipt_num", f"inline({last_line_per_key})")
        .select("event_id", "receipt_num", "key.*", "imported")
        .dropna(subset=RESEND_KEY)
        .groupBy(*RESEND_KEY)
        .agg(
            expr("count(*) AS copies"),
            expr("bool_or(imported) AS imported"),
            expr(
                "coalesce(max(IF(imported, event_id, NULL)), max(event_id)) AS kept_event_id"
            ),
        )
    )
    return for_each_batch(register, save_resend_register, store, tables)


def save_resend_register(run: Run, *, batch: DataFrame) -> None:
    """Upsert the register entries updated in a micro-batch."""
    RESEND_REGISTER.upsert(run, batch)


def batch_status_stream(
    txns: DataFrame, store: Store, tables: Tables
) -> DataStreamWriter:
    """Keep `BATCH_LOTS` up to date so `batch_status` can reconcile each production batch's sign-offs and output."""
    movements = tables.setup.of_class(
        txns.filter("batch_id IS NOT NULL"), "WIP COMP", "BATCH COMP"
    ).selectExpr(
        *PRODUCT_LOT_KEY,
        "IF(txn_class = 'WIP COMP', quantity, NULL) AS completed_qty",
        "IF(txn_class = 'BATCH COMP', updated_ts, NULL) AS signed_ts",
        "IF(txn_class = 'BATCH COMP', quantity, NULL) AS yield_qty",
    )
    return for_each_batch(
        movements.groupBy(*BATCH_LOTS.keys).agg(*_quantity_aggregates()),
        update_batch_status,
        store,
        tables,
    )


def update_batch_status(run: Run, *, batch: DataFrame) -> None:
    """Upsert the completions and sign-offs updated in a micro-batch."""
    BATCH_LOTS.upsert(run, batch)


def batch_status(store: Store) -> DataFrame:
    """Return each production batch's completed quantity, signed-off yield and `state` as of the last micro-batch."""
    lots = last_per_key(
        BATCH_LOTS.read(store),
        PRODUCT_LOT_KEY,
        ["signed_ts"],
        completed_qty=total("completed_qty", 3),
    )
    return (
        lots.groupBy("batch_id")
        .agg(*_quantity_aggregates())
        .withColumn("state", expr(_BATCH_STATE))
    )
