"""Record-level change detection between file versions.

Records have no key, and a correction may move them to other lines. Two versions are therefore compared as multisets
of typed values: the n-th occurrence of a record in one version matches its n-th occurrence in the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lit, when

from millbook.functions.text import surrogate_key
from millbook.operators.joins import join_skewed
from millbook.operators.ordered import rank_rows

ADDED = "ADDED"
RESTORED = "RESTORED"
UNCHANGED = "UNCHANGED"
WITHDRAWN = "WITHDRAWN"


def compare_versions(
    before: DataFrame,
    after: DataFrame,
    fields: Iterable[str],
    order_by: Sequence[str] = ("line_no",),
) -> DataFrame:
    """Return the records of `after` with `change` set to ADDED or UNCHANGED, plus the WITHDRAWN records of `before`.

    Records match on file_name and `fields` using null-safe equality, so an edited record is both withdrawn and added.
    Duplicates are ranked by `order_by` in ranges, so a huge file or a heavily repeated record does not skew one task.
    """
    combined = before.withColumn("is_new", lit(False)).unionByName(
        after.withColumn("is_new", lit(True))
    )
    combined = combined.withColumn("content", surrogate_key("file_name", *fields))
    ranked = rank_rows(combined, ["content", "is_new"], order_by, "copy_no")
    in_both = count("*").over(Window.partitionBy("content", "copy_no")) == 2
    change = when(in_both, UNCHANGED).when(col("is_new"), ADDED).otherwise(WITHDRAWN)
    classified = ranked.withColumn("change", change).filter(
        f"is_new OR change = '{WITHDRAWN}'"
    )
    return classified.select(*after.columns, "change")


def with_outstanding_withdrawals(
    changes: DataFrame, outstanding: DataFrame, fields: Iterable[str]
) -> DataFrame:
    """Combine `changes` with the `outstanding` withdrawals: earlier ones whose records are still posted.

    A record that reappears in its file is marked RESTORED instead of ADDED, and closes its outstanding withdrawal.
    Both inputs have `changed_in`, which increases with each run. Identical withdrawals are closed oldest first.
    """
    flagged = join_skewed(
        changes,
        outstanding.selectExpr("file_name", "true AS revised").distinct(),
        "file_name",
    )
    is_candidate = expr(f"revised IS NOT NULL AND change = '{ADDED}'")
    added = flagged.filter(is_candidate).drop("revised", "change")
    diff = compare_versions(
        outstanding.drop("change"), added, fields, ["changed_in", "line_no"]
    )
    return (
        flagged.filter(~is_candidate)
        .drop("revised")
        .unionByName(diff.replace(UNCHANGED, RESTORED, "change"))
    )
