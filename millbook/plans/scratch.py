"""Materialized intermediate results that survive executor loss.

Results are written as Parquet under the shared folder set by `spark.checkpoint.dir`. Unlike caching,
this truncates lineage, enables column pruning, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from millbook.sources.files import Location


class _ScratchFolder(Location):
    """A scratch folder with a unique generated name. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def create_until_exit(self) -> None:
        self.create()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)


_application_folders: dict[str, str] = {}
_scoped_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the root folder shared by all executors. Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


def _new_scratch_folder(spark: SparkSession, prefix: str) -> _ScratchFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = _ScratchFolder(spark, get_shared_root(spark), "millbook")
        folder.create_until_exit()
        _application_folders[app_id] = folder.uri
    return _ScratchFolder(spark, _application_folders[app_id], prefix)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch folder, which is deleted when the application exits."""
    return _new_scratch_folder(spark, prefix).uri


def write_and_read(
    rows: DataFrame,
    folder: str,
    spark: SparkSession | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Write `rows` to a new Parquet folder and read it back, using `spark` if given or else the original session.

    The partition columns in `by` come last in the result.
    """
    rows.write.parquet(folder, partitionBy=list(by) or None)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute `rows` once, write the result to a scratch folder, and return a DataFrame that reads it."""
    folder = _new_scratch_folder(rows.sparkSession, "step")
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return write_and_read(rows, folder.uri, spark)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return SQL aggregates observed during the write, without an extra job."""
    observation = Observation()
    result_df = materialize(
        rows.observe(
            observation, *(expr(sql).alias(name) for name, sql in aggregates.items())
        )
    )
    return result_df, observation.get


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent steps concurrently, so that small stages don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete results materialized inside the block on exit, so that streaming jobs don't accumulate scratch data."""
    created_folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()
