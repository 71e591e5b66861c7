"""Incremental deduplication of resent receipts, in nightly batches by arrival date rather than in one full pass."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, to_date, when

from millbook.operators.aggregates import last_per_key
from millbook.operators.merge import union_by_name
from millbook.plans.scratch import new_scratch_path
from millbook.receipts.jobs import RESENDS, retire_resent_receipts
from millbook.settings import RunContext
from millbook.sources.store import Store
from millbook.sources.tables import Tables


def simulate_nightly_retirement(
    events: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return each pending event's `landed_on` date, latest status and, if retired, retirement reason and date.

    An event lands on the first run date on or after its creation date, falling back to the last run date. Each run
    reads only its newly landed files, and only the imported keys that its receipts could duplicate.
    """
    spark = events.sparkSession
    store = Store(spark)
    landing_path = new_scratch_path(spark, "landing")
    snapshots = []
    landing_date = coalesce(
        *(when(to_date("created_ts") <= day, day) for day in run_dates),
        lit(run_dates[-1]),
    )
    for day in run_dates:
        events.filter(landing_date == day).write.mode("append").parquet(landing_path)
        store.execute(
            retire_resent_receipts,
            Tables(spark, receipt_events=landing_path),
            RunContext(run_date=day),
        )
        snapshots.append(store.read(RESENDS).withColumn("night", lit(day)))
    return last_per_key(
        union_by_name(snapshots), ["event_id"], ["night"], landed_on=F.min("night")
    ).selectExpr(
        "event_id",
        "receipt_num",
        "landed_on",
        "new_status",
        "reason",
        "IF(reason IS NULL, NULL, night) AS retired_on",
    )
