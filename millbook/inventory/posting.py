"""Build outbox rows from accepted stock movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millbook.functions.accounts import SEGMENTS
from millbook.inventory.derivation import (
    LOOKUP_COLUMNS,
    clean_text,
    get_wildcard_status_types,
    with_batch_details,
)
from millbook.inventory.validation import IS_TRANSFER_IN, IS_TRANSFER_OUT
from millbook.sources.overlays import WAITING
from millbook.sources.setup import Setup
from millbook.stock.layers import IN_TRANSIT, YIELD_MEMO

# Key and measure columns of a posting.
POSTING_COLUMNS = (
    "source_header_id",
    "leg",
    "item_number",
    "org_id",
    "subinventory",
    "type_code",
    "reason_code",
    "transaction_code",
    "transaction_date",
    "quantity",
)

# Additional columns sent to the host. txn_mode 3 requests background posting.
_DETAIL_COLUMNS = (
    f"bigint({WAITING}) AS process_flag",
    "bigint(3) AS txn_mode",
    "item_id",
    "transaction_uom",
    "source_code",
    "source_line_id",
    "transaction_reference AS batch_id",
    "lot_number",
    "vendor_lot_number",
    "shipment_number",
    "batch_complete",
    "batch_size",
    "completion_date",
    "producing_org",
    "legacy_type",
    "legacy_reason",
    "sending_warehouse",
    "receiving_warehouse",
    "pallet",
    *(
        f"get(account_segments, {index}) AS {segment}"
        for index, segment in enumerate(SEGMENTS)
    ),
)

# Legacy reason codes that report a yield without moving stock.
_YIELD_REASONS = ("WC", "BC")

_OFFSETTING_CODE_EXPR = (
    f"CASE WHEN {IS_TRANSFER_IN} THEN 'D' WHEN {IS_TRANSFER_OUT} THEN 'A' END"
)


def outbox_rows(validated: DataFrame, setup: Setup) -> DataFrame:
    """Build a MAIN row for each accepted movement and an offsetting MIRROR row for each transfer.

    In-transit stock belongs to the sending org: a transfer out adds it to that org's in-transit subinventory,
    and a transfer in deducts it from there while the MAIN row adds it to the destination.
    """
    mirror_types = get_wildcard_status_types(setup).selectExpr(
        "reason_code", "transaction_code AS mirror_code", "type_code AS mirror_type"
    )
    accepted = validated.filter("status = 'PROCESSED'").select(
        "staged.*", *LOOKUP_COLUMNS
    )
    accepted = with_batch_details(clean_text(accepted)).withColumn(
        "mirror_code", expr(_OFFSETTING_CODE_EXPR)
    )
    subinventory_expr = f"""
        CASE WHEN leg = 'MIRROR' THEN '{IN_TRANSIT}'
             WHEN reason_code IN {_YIELD_REASONS} THEN '{YIELD_MEMO}'
             ELSE subinventory END"""
    return (
        setup.attach(accepted, mirror_types, ["reason_code", "mirror_code"])
        .withColumn(
            "leg",
            expr(
                "explode(IF(mirror_code IS NULL, array('MAIN'), array('MAIN', 'MIRROR')))"
            ),
        )
        .withColumns(
            {
                "org_id": expr(
                    f"IF(leg = 'MAIN' AND {IS_TRANSFER_IN}, dest_org_id, org_id)"
                ),
                "subinventory": expr(subinventory_expr),
                "type_code": expr("IF(leg = 'MAIN', type_code, mirror_type)"),
                "transaction_code": expr(
                    "IF(leg = 'MAIN', transaction_code, mirror_code)"
                ),
            }
        )
        .withColumn(
            "quantity",
            expr(
                "IF(transaction_code = 'D', -transaction_quantity, transaction_quantity)"
            ),
        )
        .selectExpr(*POSTING_COLUMNS, *_DETAIL_COLUMNS)
    )
