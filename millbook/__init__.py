"""Inventory, purchasing and cost accounting for manufacturers, on Apache Spark."""

from millbook.settings import RunContext, Settings
from millbook.sources.store import RunResult, Store
from millbook.sources.tables import Tables

__all__ = ["RunContext", "RunResult", "Settings", "Store", "Tables"]
