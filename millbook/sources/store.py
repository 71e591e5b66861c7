"""Versioned storage for job output tables, with atomic commits.

Each output of a run is written as plain Parquet to its own folder. Once all writes succeed, the run writes a single
commit marker containing its control totals. Readers see only the folders of committed runs:

    <table>/scope=<scope>/run=<version>-<attempt>-<output>-<append|replace|drop>/
    _finished/<version>-<attempt>-<hash of job and run id>.json

A run that fails midway is therefore not visible in any table, and rerunning a committed run with the same id is a
no-op. Nothing is ever overwritten or deleted. A store supports only one writing job at a time.
"""

from __future__ import annotations

import copy
import hashlib
import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract

from millbook.operators.merge import create_empty_df
from millbook.plans.scratch import new_scratch_path, temporary_results, write_and_read
from millbook.settings import RunContext
from millbook.sources.files import Location, build_file_stream_reader
from millbook.sources.overlays import OVERLAYS, apply_overlays, union_additions
from millbook.sources.tables import Tables

log = logging.getLogger(__name__)

# Job return codes: all rows were processed; some rows were rejected; the job failed and committed nothing.
SUCCESS, WARNING, FAILURE = 0, 1, 2

AUDIT_COLUMNS = ("run_id", "run_by", "run_at")

# Default scope, for tables that are not replaced or expired by partition.
MAIN = "main"
APPEND = "append"
REPLACE = "replace"
DROP = "drop"

_REJECT_OUTPUTS = ("errors", "quarantined", "unserved", "unreversed")
_MAX_PARALLEL_ACTIONS = 12


@dataclass(frozen=True)
class RunResult:
    """Result of a completed run: the store version it committed (0 if it wrote nothing) and its control totals."""

    run_id: str
    version: int
    counts: dict[str, int]

    @property
    def return_code(self) -> int:
        return WARNING if any(map(self.counts.get, _REJECT_OUTPUTS)) else SUCCESS


class _Folder(NamedTuple):
    version: int
    attempt: str
    output: int
    mode: str
    scope: str
    uri: str


class Store:
    """A directory of job output tables. Without a `root`, it is temporary and lives as long as the Spark application.

    `buckets` is the bucket count for keyed tables (default: the session's shuffle partitions), fixed by the first run.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, buckets: int | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "store"))
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if (self.root / "_versions").exists():
            raise ValueError(
                f"{self.root.uri} has an older layout. Taken as a new store, it would post rows twice"
            )
        self._markers: list[str] = []
        self.refresh()

    def refresh(self) -> None:
        """Reload the commit markers to pick up runs committed since the store was opened."""
        markers = [
            name for name in (self.root / "_finished").names() if name.endswith(".json")
        ]
        if markers != self._markers:
            self._markers = markers
            self.buckets = self._marker(1)["buckets"]

    @property
    def version(self) -> int:
        """The number of committed runs."""
        return len(self._markers)

    def as_of(self, version: int) -> Store:
        """Return a snapshot for reading the store at `version`. It is valid until replaced folders are cleaned up."""
        snapshot = copy.copy(self)
        snapshot._markers = self._markers[:version]
        return snapshot

    def has(self, table: str) -> bool:
        return self.last_written(table) > 0

    def last_written(self, table: str) -> int:
        """Return the version of the last run that wrote to the table, or 0 if none has."""
        return max(
            (folder.version for folder in self._finished(table) if folder.mode != DROP),
            default=0,
        )

    def scopes(self, table: str) -> set[str]:
        """Return the scopes under which the table's current rows were written."""
        return {folder.scope for folder in self._live(table)}

    def folders(
        self,
        table: str,
        written_by: RunResult | None = None,
        scope: str | None = None,
        since: int = 0,
    ) -> list[str]:
        """Return the folders written by one run, or else the live folders, filtered by scope and minimum version."""
        if written_by is not None:
            return [
                f.uri
                for f in self._finished(table)
                if f.version == written_by.version and f.mode != DROP
            ]
        return [
            f.uri
            for f in self._live(table)
            if scope in (None, f.scope) and f.version >= since
        ]

    def schema(self, table: str) -> dict[str, str]:
        """Return the table's column names and types, as recorded by the last run that wrote to it."""
        version = self.last_written(table)
        return self._marker(version)["columns"][table] if version else {}

    def read(
        self,
        table: str,
        written_by: RunResult | None = None,
        scope: str | None = None,
        since: int = 0,
    ) -> DataFrame:
        """Read the folders selected by `folders`. Columns added after a row was written are null for that row."""
        if not (columns := self.schema(table)):
            raise LookupError(f"No run has written {table} to {self.root.uri}")
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
        if not (folders := self.folders(table, written_by, scope, since)):
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.root.uri}/{table}")
            .parquet(*folders)
        )
        return df.selectExpr(*(f"`{name}`" for name in columns))

    def read_or_empty(self, table: str, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with the given schema if no run has written it yet."""
        return (
            self.read(table) if self.has(table) else create_empty_df(self.spark, schema)
        )

    def watch(self, table: str, schema: str) -> DataFrame:
        """Return a stream of the rows that jobs append to the table between runs of the streaming query."""
        uncommitted_attempts = [
            folder.attempt
            for folder in set(self._on_disk(table)) - set(self._finished(table))
        ]
        df = (
            build_file_stream_reader(self.spark)
            .schema(schema)
            .parquet(f"{self.root.uri}/{table}/scope=*/run=*")
        )
        return df.filter(
            ~regexp_extract("_metadata.file_path", r".*/run=\d+-(\w+)-", 1).isin(
                uncommitted_attempts
            )
        )

    def current(self, tables: Tables) -> Tables:
        """Return the input tables with the additions and overlays from all committed runs applied."""

        def apply_changes(name: str, rows: DataFrame) -> DataFrame:
            return apply_overlays(snapshot, name, union_additions(snapshot, name, rows))

        snapshot = self.as_of(self.version)
        return tables.changed(
            *((name, partial(apply_changes, name)) for name in OVERLAYS)
        )

    def unused_folders(self) -> list[str]:
        """Return the folders of replaced, expired or uncommitted data, which can be deleted between runs."""
        unused = (
            set(self._on_disk(table)) - set(self._live(table))
            for table in self.root.names()
        )
        # Keep the empty tombstone folder of a drop. Deleting it first would make the dropped rows visible again.
        return sorted(
            folder.uri
            for folders in unused
            for folder in folders
            if folder.mode != DROP
        )

    def execute(
        self,
        job: Callable[..., None],
        tables: Tables,
        context: RunContext | None = None,
        **options: object,
    ) -> RunResult:
        """Call `job(run, **options)` and commit its outputs, unless this run is already committed."""
        context = context or RunContext()
        suffix = (
            hashlib.sha256(f"{job.__name__}/{context.run_id}".encode()).hexdigest()[:32]
            + ".json"
        )
        self.refresh()
        for version, marker_name in enumerate(self._markers, start=1):
            if marker_name.endswith(suffix):
                return RunResult(
                    context.run_id, version, self._marker(version)["counts"]
                )

        with temporary_results(), ThreadPoolExecutor(_MAX_PARALLEL_ACTIONS) as pool:
            run = Run(self, job.__name__, tables, context, pool)
            job(run, **options)
            counts = run.finish()
        log.info("%s %s: %s", run.job, context.run_id, counts)
        if not run.columns:
            return RunResult(context.run_id, 0, counts)
        self._publish(run, f"{run.name}-{suffix}", counts)
        return RunResult(context.run_id, run.version, counts)

    def _publish(self, run: Run, marker_name: str, counts: dict[str, int]) -> None:
        self.refresh()
        if self.version >= run.version:
            raise FileExistsError(
                f"Another run has written to {self.root.uri} meanwhile"
            )
        marker = {"job": run.job, "run_id": run.context.run_id, "counts": counts}
        marker |= {"buckets": self.buckets, "columns": run.columns}
        (self.root / f"_finished/{marker_name}").publish_text(json.dumps(marker))
        self._markers = [*self._markers, marker_name]
        for callback in run.once_published:
            callback()

    def _marker(self, version: int) -> dict:
        return json.loads(
            (self.root / f"_finished/{self._markers[version - 1]}").read_text()
        )

    def _on_disk(self, table: str) -> list[_Folder]:
        folders = []
        for path in (self.root / f"{table}/scope=*/run=*").matches():
            scope_dir, run_dir = path.split("/")[-2:]
            version, attempt, output, mode = run_dir.removeprefix("run=").split("-")
            scope_and_uri = (
                unquote(scope_dir.removeprefix("scope=")),
                f"{self.root.uri}/{table}/{scope_dir}/{run_dir}",
            )
            folders.append(
                _Folder(int(version), attempt, int(output), mode, *scope_and_uri)
            )
        return sorted(folders)

    def _finished(self, table: str) -> list[_Folder]:
        candidates = (
            (
                folder
                for folder in self._on_disk(table)
                if folder.version <= self.version
            )
            if self.version
            else ()
        )
        return [
            folder
            for folder in candidates
            if self._markers[folder.version - 1].split("-")[1] == folder.attempt
        ]

    def _live(self, table: str) -> list[_Folder]:
        """Return each scope's committed data folders, from its latest replace or drop onward."""
        committed = self._finished(table)
        cutoffs = {
            folder.scope: folder for folder in committed if folder.mode != APPEND
        }
        return [
            folder
            for folder in committed
            if folder >= cutoffs.get(folder.scope, folder) and folder.mode != DROP
        ]


class Run:
    """A job's interface for reading its inputs and writing its outputs.

    Writes start immediately and run concurrently while the job plans its next step. A job that reuses the
    written rows can get them from the returned future to avoid recomputing them.
    """

    def __init__(
        self,
        store: Store,
        job: str,
        inputs: Tables,
        context: RunContext,
        pool: Executor,
    ) -> None:
        self.store = store
        self.job = job
        self.version = store.version + 1
        self.name = f"{self.version:010d}-{uuid.uuid4().hex[:12]}"
        self.inputs = inputs
        self.context = context
        self.columns: dict[str, dict[str, str]] = {}
        self.once_published: list[Callable[[], object]] = []
        self._pool = pool
        self._outputs = count()
        self._actions: list[Future] = []
        self._totals: list[Observation] = []

    @cached_property
    def tables(self) -> Tables:
        """The input tables with the changes from all earlier runs applied."""
        return self.store.current(self.inputs)

    def period(self, code: str | None = None) -> str:
        """Return the given period, defaulting to the one containing the run date. Raise if it is unknown."""
        setup = self.tables.setup
        return (
            setup.period_on(self.context.run_date)
            if code is None
            else setup.checked_period(code)
        )

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add the audit columns: run id, user and start time."""
        started_at = lit(self.context.started_at.isoformat()).cast("timestamp_ntz")
        values = (lit(self.context.run_id), lit(self.context.user), started_at)
        return rows.withColumns(dict(zip(AUDIT_COLUMNS, values, strict=True)))

    def counted(self, rows: DataFrame, **conditions: str) -> DataFrame:
        """Attach an observation that adds the number of rows matching each SQL condition to the control totals.

        The caller must write or materialize the result unchanged. That collects the counts with no extra Spark job.
        """
        observation = Observation()
        self._totals.append(observation)
        count_exprs = (
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
        return rows.observe(observation, *count_exprs)

    def append(
        self, table: str, rows: DataFrame, scope: str = MAIN, by: Sequence[str] = ()
    ) -> Future[DataFrame]:
        """Append rows to a table. The partition columns, `by`, must be the same in every run."""
        return self.start(
            partial(
                write_and_read, rows, self.new_folder(table, rows, APPEND, scope), by=by
            )
        )

    def replace(
        self, table: str, rows: DataFrame, scope: str = MAIN, by: Sequence[str] = ()
    ) -> Future[DataFrame]:
        """Write rows like `append`, but replace all existing rows in the scope."""
        return self.start(
            partial(
                write_and_read,
                rows,
                self.new_folder(table, rows, REPLACE, scope),
                by=by,
            )
        )

    def append_by(self, table: str, rows: DataFrame, scope_column: str) -> None:
        """Append each row to the scope given by `scope_column`, or to the main scope if that value is null."""
        run_partition = self.new_folder(table, rows, APPEND).rpartition("=")[2]
        partition_cols = {
            "scope": coalesce(col(scope_column).cast("string"), lit(MAIN)),
            "run": lit(run_partition),
        }
        writer = (
            rows.withColumns(partition_cols)
            .hint("rebalance", "scope")
            .write.mode("append")
            .partitionBy(*partition_cols)
        )
        writer.parquet(f"{self.store.root.uri}/{table}")

    def drop(self, table: str, scope: str) -> None:
        """Logically delete the rows in `scope` by writing a tombstone folder. Other scopes are unaffected."""
        if table not in self.columns:
            self.columns[table] = self.store.schema(table)
        Location(self.store.spark, self._folder(table, DROP, scope)).create()

    def new_folder(
        self, table: str, rows: DataFrame, mode: str, scope: str = MAIN
    ) -> str:
        """Return an output path for `rows`. New columns are allowed; type changes require replacing the whole table."""
        if table not in self.columns:
            is_full_replace = mode == REPLACE and self.store.scopes(table) <= {scope}
            self.columns[table] = {} if is_full_replace else self.store.schema(table)
        for name, dtype in rows.dtypes:
            if self.columns[table].setdefault(name, dtype) != dtype:
                raise TypeError(
                    f"{table}.{name} is {self.columns[table][name]}, not {dtype}"
                )
        return self._folder(table, mode, scope)

    def start(self, action: Callable[[], object]) -> Future:
        """Submit a Spark action that must succeed before the run commits. The action may submit further actions."""
        future = self._pool.submit(inheritable_thread_target(self.store.spark)(action))
        self._actions.append(future)
        return future

    def finish(self) -> dict[str, int]:
        """Wait for all actions, and return the control totals."""
        for future in self._actions:
            future.result()
        totals: Counter[str] = Counter()
        for observation in self._totals:
            totals.update(observation.get)
        return dict(totals)

    def _folder(self, table: str, mode: str, scope: str) -> str:
        run_partition = f"{self.name}-{next(self._outputs)}-{mode}"
        return f"{self.store.root.uri}/{table}/scope={quote(scope, safe='')}/run={run_partition}"
