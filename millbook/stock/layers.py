"""Special-purpose subinventories, and the layers that make up on-hand stock."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millbook.sources.tables import Tables

RAW_MATERIALS = "RAW MTL"
IN_TRANSIT = "INTRANSIT"
# Batch completions are posted to this subinventory. They record a yield without any physical movement.
YIELD_MEMO = "YIELD COMP"

IS_PHYSICAL_MOVEMENT = f"NOT subinventory <=> '{YIELD_MEMO}'"


def stock_layers(tables: Tables) -> DataFrame:
    """Return transactions in a physical subinventory with a non-null `onhand_qty`, which may be negative."""
    return tables.material_txns.filter(
        f"onhand_qty IS NOT NULL AND subinventory <> '{YIELD_MEMO}'"
    )
