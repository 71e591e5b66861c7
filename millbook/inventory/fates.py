"""Processing outcome of each staging row across all nightly runs in a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millbook.inventory.jobs import ARCHIVE_TABLE, OUTBOX
from millbook.sources.overlays import STAGING_VALIDATION_RESULTS, union_additions
from millbook.sources.store import Store
from millbook.sources.tables import Tables


def get_row_outcomes(store: Store, tables: Tables) -> DataFrame:
    """Return each staging row's `status`, validation count (`judged`), latest `errors` and posting details.

    `posted_on` and `quantity` are those of its MAIN outbox row, and `archived` indicates whether it is still in the
    archive. More than two `outbox_rows` would mean that it was accepted twice.
    """
    key = "source_header_id"
    staging = union_additions(
        store, "inv_staging", tables.changed().inv_staging
    ).selectExpr(key, "status_flag AS given")
    posted = (
        store.read(OUTBOX)
        .filter("leg IS NOT NULL")
        .groupBy(key)
        .agg(
            expr("max(posted_on) AS posted_on"),
            expr("max(IF(leg = 'MAIN', quantity, NULL)) AS quantity"),
            expr("count(*) AS outbox_rows"),
        )
    )
    archived = store.read(ARCHIVE_TABLE).selectExpr(key, "true AS archived").distinct()
    with_results = staging.join(STAGING_VALIDATION_RESULTS.read(store), key, "left")
    joined = with_results.join(posted, key, "left").join(archived, key, "left")
    return joined.selectExpr(
        key,
        "coalesce(status_flag, given) AS status",
        "coalesce(judged, 0) AS judged",
        "errors",
        "posted_on",
        "quantity",
        "coalesce(outbox_rows, 0) AS outbox_rows",
        "archived <=> true AS archived",
    )
