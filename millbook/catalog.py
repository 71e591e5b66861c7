"""Registry of the predefined queries, jobs and streams that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from millbook import housekeeping
from millbook.accounting import jobs as accounting
from millbook.costing import jobs as costing
from millbook.inventory import jobs as inventory
from millbook.manufacturing import jobs as manufacturing
from millbook.models import jobs as models
from millbook.receipts import jobs as receipts
from millbook.streaming import file_feeds, intake, interfaces, registers

DOMAINS = (
    "stock",
    "purchasing",
    "feeds",
    "costing",
    "manufacturing",
    "inventory",
    "receipts",
    "accounting",
    "streaming",
    "models",
)


def _get_public_functions(module_name: str) -> dict[str, Callable[..., DataFrame]]:
    members = vars(import_module(module_name)).items()
    return {
        name: member
        for name, member in members
        if inspect.isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
    }


# Each query takes a SparkSession and a data directory, and returns a DataFrame.
QUERIES = {
    name: query
    for domain in DOMAINS
    for name, query in _get_public_functions(f"millbook.{domain}.queries").items()
}

# Jobs are run with `Store.execute`.
JOBS = {
    job.__name__: job
    for job in (
        inventory.post_inventory,
        inventory.fix_staging,
        inventory.load_opening_balances,
        inventory.settle_withdrawals,
        receipts.post_receipts,
        receipts.reconcile_receipts,
        receipts.fix_receipts,
        receipts.audit_receipts,
        receipts.try_receipts,
        receipts.try_corrections,
        receipts.fail_orphan_receipts,
        receipts.retire_resent_receipts,
        receipts.backfill_receipts,
        interfaces.reconcile_streamed_receipts,
        interfaces.fix_streamed_receipts,
        costing.stage_cost_files,
        costing.import_process_costs,
        costing.import_discrete_costs,
        costing.copy_process_to_discrete,
        costing.copy_discrete_to_process,
        costing.copy_discrete_by_element,
        manufacturing.maintain_operations,
        manufacturing.recompute_yield_usage,
        accounting.open_period,
        accounting.summarize_close,
        models.learn_yields,
        models.learn_receipt_risk,
        housekeeping.compact_store,
    )
}

# Source table of each stream, or None if the stream reads CSV files from a landing directory.
STREAM_INPUTS = {
    intake.staging_intake_stream: "inv_landing",
    interfaces.inventory_stream: "inv_staging",
    interfaces.receipt_stream: "receipt_events",
    registers.resend_register_stream: "receipt_events",
    registers.stock_balance_stream: "material_txns",
    registers.batch_status_stream: "material_txns",
    file_feeds.operation_file_stream: None,
    file_feeds.process_cost_stream: None,
}
STREAMS = {stream.__name__: stream for stream in STREAM_INPUTS}
