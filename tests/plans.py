"""Test helpers for inspecting Spark query plans and verifying file pruning."""

from __future__ import annotations

import contextlib
import io
import os
import re
from collections.abc import Iterator
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame


def explain_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the partitioning columns of each hash-partitioned shuffle in the plan."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", explain_plan(df))
    return [re.sub(r"#\d+L?", "", keys).split(", ") for keys in matches]


def operators_above_scans(df: DataFrame, table: str) -> list[list[str]]:
    """For each scan of `table`, return the logical operators from the scan's parent up to the plan root."""
    scans = _find_scans(df._jdf.queryExecution().optimizedPlan(), table, [])
    return [[node.nodeName() for node in ancestors] for _, ancestors in scans]


def operators_before_shuffle(df: DataFrame, table: str, field: str) -> list[str]:
    """For each scan of `table` that reads `field`, return the physical operators before the first exchange."""
    plan = df._jdf.queryExecution().executedPlan()
    scans = _find_scans(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan,
        table,
        [],
    )
    return [
        "\n".join(
            node.simpleString(99)
            for node in takewhile(lambda node: node.nodeName() != "Exchange", ancestors)
        )
        for scan, ancestors in scans
        if field in scan.requiredSchema().json()
    ]


def _find_scans(node, table: str, ancestors: list) -> Iterator[tuple]:
    children = node.children()
    if node.getClass().getSimpleName() in ("LogicalRelation", "FileSourceScanExec"):
        if re.search(
            rf"/{table}(\.parquet)?\)",
            node.relation().location().rootPaths().toString(),
        ):
            yield node, ancestors
    for index in range(children.size()):
        yield from _find_scans(children.apply(index), table, [node, *ancestors])


@contextlib.contextmanager
def written_frames(spark) -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written inside the `with` block."""
    df_class, written_dfs = type(spark.range(0)), []
    get_writer = df_class.write.fget
    with patch.object(
        df_class, "write", property(lambda df: written_dfs.append(df) or get_writer(df))
    ):
        yield written_dfs


def count_spark_jobs(spark, action) -> int:
    """Count the Spark jobs triggered by `action`, including those submitted from its own threads."""
    job_group = f"counted-{id(action)}-{os.urandom(4).hex()}"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def corrupt_file(path: Path) -> None:
    """Overwrite a file with invalid bytes, preserving its size and timestamps so only a read detects the corruption."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
