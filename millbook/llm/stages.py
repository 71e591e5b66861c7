"""Run corpus pipeline stages with checkpointing, so that an interrupted run can be resumed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millbook.llm.corpus import read_table
from millbook.settings import RunContext
from millbook.sources.files import list_files
from millbook.sources.store import Run, Store
from millbook.sources.tables import Tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """The row count and Parquet output folder of a completed stage."""

    stage: str
    rows: int
    folder: str


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    store: Store,
    context: RunContext,
) -> list[StageResult]:
    """Apply the stages in order to the documents in `data_dir`, storing each output under the stage's name.

    Each stage is a separate job run, so a restart with the same run id resumes at the interrupted stage, and
    a stage's intermediate tables are released before the next one starts. If an input file was added, rewritten
    or removed since the last attempt, the completed stages are stale and all of them are rerun.
    """
    spark, results = store.spark, []
    files = list_files(spark, [f"{data_dir.rstrip('/')}/documents.parquet"])
    context = context.step(
        f"input{files.selectExpr('bit_xor(file_version)').first()[0]}"
    )
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        stage_kwargs = {
            "name": name,
            "stage": stage,
            "docs": docs,
            "data_dir": data_dir,
        }
        completed_run = store.execute(
            _apply_stage, Tables(spark), context.step(name), **stage_kwargs
        )
        (folder,) = store.folders(name, written_by=completed_run)
        results.append(StageResult(name, completed_run.counts["kept"], folder))
        docs = spark.read.parquet(folder)
    return results


def _apply_stage(
    run: Run, *, name: str, stage: Stage, docs: DataFrame, data_dir: str
) -> None:
    run.replace(name, run.counted(stage(run.store.spark, docs, data_dir), kept="true"))
