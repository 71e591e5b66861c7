"""Predefined streaming queries. Each replays a full table through its stream and returns the final state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millbook.costing.unit_costs import ITEM_ORG
from millbook.feeds.layouts import PROCESS_COST
from millbook.feeds.parsing import FILE_ORDER
from millbook.inventory.jobs import OUTBOX
from millbook.inventory.posting import POSTING_COLUMNS
from millbook.plans.scratch import new_scratch_path
from millbook.settings import BOOKS_DATE
from millbook.sources.tables import Data, Tables
from millbook.streaming import file_feeds, registers
