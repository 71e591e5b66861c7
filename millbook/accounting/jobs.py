"""Period opening and close summary jobs. Run them with `Store.execute`."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import lit

from millbook.accounting.close import build_close_summary
from millbook.accounting.periods import (
    build_opening_report,
    get_opened_periods,
    plan_period_opening,
)
from millbook.plans.scratch import materialize
from millbook.sources.overlays import OPENED_PERIODS
from millbook.sources.store import Run

PERIOD_OPENINGS_TABLE = "period_openings"
CLOSE_SUMMARY_TABLE = "period_close_summary"


def open_period(run: Run, *, period: str) -> None:
    """Open the given inventory period in every eligible process org."""
    count_conditions = {
        action.lower(): f"action = '{action}'"
        for action in ("OPENED", "NOT_READY", "UNCHANGED")
    }
    plan = materialize(
        run.counted(plan_period_opening(run.tables, period), **count_conditions)
    )
    OPENED_PERIODS.upsert(run, get_opened_periods(plan))
    run.append(
        PERIOD_OPENINGS_TABLE,
        run.stamp(build_opening_report(plan).withColumn("period_code", lit(period))),
    )


def summarize_close(
    run: Run, *, month: str, sign_offs_from: date | None = None
) -> None:
    """Write the close summary for the given month. A rerun overwrites only that month."""
    summary = build_close_summary(run.tables, run.period(month), sign_offs_from)
    run.replace(
        CLOSE_SUMMARY_TABLE, summary.withColumn("month", lit(month)), scope=month
    )
