"""Store compaction to keep reads fast. No other job or batch ever rewrites the results of earlier runs."""

from __future__ import annotations

from millbook.feeds.intake import INGESTED_FILES
from millbook.receipts.backlog import compact_imported_keys
from millbook.sources.overlays import OVERLAYS
from millbook.sources.store import Run
from millbook.streaming.file_feeds import MATERIAL_COSTS
from millbook.streaming.registers import BATCH_LOTS, RESEND_REGISTER, STOCK_BALANCES

KEYED_TABLES = (
    *(table for overlays in OVERLAYS.values() for table in overlays),
    INGESTED_FILES,
    MATERIAL_COSTS,
    BATCH_LOTS,
    RESEND_REGISTER,
    STOCK_BALANCES,
)


def compact_store(run: Run) -> None:
    """Compact each keyed table to its current rows. Run periodically between other jobs; results are unaffected."""
    for table in KEYED_TABLES:
        table.compact(run)
    compact_imported_keys(run)
