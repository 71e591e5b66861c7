"""Predefined queries on the feed file log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millbook.feeds.intake import quarantine_table_name
from millbook.feeds.layouts import LAYOUTS
from millbook.feeds.parsing import (
    QUARANTINE_COLUMNS,
    feed_records,
    build_load_summary,
    quarantined,
)
from millbook.operators.merge import union_by_name
from millbook.sources.store import Run, Store
from millbook.sources.tables import Data, Tables


def _quarantine_logged_records(run: Run) -> None:
    for layout in LAYOUTS:
        malformed = quarantined(feed_records(run.tables.feed_lines, layout))
        run.replace(quarantine_table_name(layout), run.stamp(malformed), scope="log")


def quarantine_feed_records(
    spark: SparkSession, data: Data, *, output: str | None = None
) -> DataFrame:
    """Quarantine the malformed records of all feeds and return them with their raw line and error code."""
    store = Store(spark, output)
    store.execute(_quarantine_logged_records, Tables.of(spark, data))
    return union_by_name(
        store.read(quarantine_table_name(layout)) for layout in LAYOUTS
    ).select(*QUARANTINE_COLUMNS)


def feed_load_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Return control totals for each feed file: records selected, loaded and rejected."""
    return build_load_summary(Tables.of(spark, data).feed_lines)
