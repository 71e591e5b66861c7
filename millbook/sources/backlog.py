"""Incremental tracking of an input table's open rows, without rescanning its history.

Upstream systems keep adding files to a table and rewriting some, but nearly all of its rows are long settled. A job
therefore maintains two small state tables: the versions of processed files, and a copy of their open rows. The next
run loads those rows and scans only new or rewritten files. Saved rows are invalidated when their source file is
rewritten or deleted, so corrections are always picked up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit

from millbook.operators.joins import join_skewed
from millbook.operators.merge import append_new_keys
from millbook.plans.scratch import materialize, materialize_with_metrics
from millbook.sources.files import FILE_VERSION, file_version_in, list_files
from millbook.sources.overlays import ADDITIONS, has_overlays, apply_overlays
from millbook.sources.store import Run

# Row limit for broadcasting the join keys that select open rows, and the versions of unchanged files.
MAX_BROADCAST_KEYS = 2_000_000


def _broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    return broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys


class BacklogSplit(NamedTuple):
    """The open rows, unmodified and with all columns, and a projection of the settled rows' current state.

    All open rows satisfy `key_range`. Spark propagates this predicate across joins with the overlays, where it
    skips overlay records for older rows.
    """

    open: DataFrame
    settled: DataFrame
    key_range: Column


class Backlog:
    """One run's view of an input table with a unique `key`. Every row includes its `file_version`.

    `unseen` holds the rows of files added or changed since the backlog was last saved. A table passed as a
    DataFrame has no files, so all of its rows are unseen on every run.
    """

    def __init__(self, run: Run, table: str, key: str) -> None:
        self._run = run
        self._store = run.store
        self._table = table
        self._key = key
        self._files_table = self.files_table(table)
        self._open_table = f"{table}_open_rows"
        self.last_kept = self._store.last_written(self._files_table)

        self._files, self.unseen = run.inputs.by_file(table)
        if table in ADDITIONS and (
            folders := self._store.folders(ADDITIONS[table].name)
        ):
            added_rows = self._store.read(ADDITIONS[table].name).selectExpr(
                "*", FILE_VERSION
            )
            self._files = self._files.union(
                list_files(self._store.spark, folders).select("file_version")
            )
            self.unseen = append_new_keys(
                self.unseen, added_rows.select(*self.unseen.columns), [key]
            )
        if self.last_kept:
            seen_files = self._store.read(self._files_table).withColumn(
                "seen", lit(True)
            )
            # Collects one number per new file to the driver, less than Spark already holds for each listed file.
            metric_exprs = {
                "new": "collect_list(IF(seen, NULL, file_version))",
                "unchanged": "count(seen)",
            }
            files, metrics = materialize_with_metrics(
                self._files.join(seen_files, "file_version", "left"), **metric_exprs
            )
            self.unseen = self.unseen.filter(
                isnull("file_version") | file_version_in(metrics["new"])
            )
            self._unchanged = _broadcast_if_small(
                files.filter("seen").select("file_version"), metrics["unchanged"]
            )

    @staticmethod
    def files_table(table: str) -> str:
        """Return the name of the store table holding an input table's file versions as of the last backlog save."""
        return f"{table}_seen_files"

    def waiting(
        self, projection: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return previously saved open rows whose source files are unchanged, with an optional `projection`."""
        return self.in_unchanged_files(projection(self._store.read(self._open_table)))

    def in_unchanged_files(self, df: DataFrame) -> DataFrame:
        """Filter an earlier run's results to rows whose `file_version` is still current."""
        return join_skewed(df, self._unchanged, "file_version", "left_semi")

    def decided(self, projected_df: DataFrame) -> DataFrame:
        """Apply stored overlays to a projection of the table, skipping overlay records outside its key range."""
        if not has_overlays(self._store, self._table):
            return projected_df
        key = col(self._key)
        key_bounds = projected_df.agg(F.min(key), F.max(key)).first()
        return apply_overlays(
            self._store, self._table, projected_df.filter(key.between(*key_bounds))
        )

    def parted(
        self,
        df: DataFrame,
        is_open: Column,
        projection: Callable[[DataFrame], DataFrame],
    ) -> BacklogSplit:
        """Split rows into open and settled. `projection` selects the columns that `is_open` and the overlays need.

        Only the projection is joined to the overlays. Full rows are then filtered by the smaller of the two key
        sets, so the settled rows of a rewritten file are dropped at scan time.
        """
        is_open = is_open.eqNullSafe(True)
        if not has_overlays(self._store, self._table):
            return BacklogSplit(
                df.filter(is_open), projection(df.filter(~is_open)), lit(True)
            )
        key = col(self._key)
        states, metrics = materialize_with_metrics(
            self.decided(projection(df)).withColumn("open", is_open),
            open="count_if(open)",
            settled="count_if(NOT open)",
            low=f"min(IF(open, {self._key}, NULL))",
            high=f"max(IF(open, {self._key}, NULL))",
        )
        if metrics["settled"]:
            use_open_keys = metrics["open"] <= metrics["settled"]
            keys = states.filter(col("open") == use_open_keys).select(key)
            keys = _broadcast_if_small(keys, min(metrics["open"], metrics["settled"]))
            df = df.join(keys, self._key, "left_semi" if use_open_keys else "left_anti")
        return BacklogSplit(
            df,
            states.filter("NOT open").drop("open"),
            key.between(metrics["low"], metrics["high"]),
        )

    def current(self, open_rows: DataFrame) -> DataFrame:
        """Return the open rows with any stored overlays applied."""
        if not has_overlays(self._store, self._table):
            return open_rows
        return materialize(apply_overlays(self._store, self._table, open_rows))

    def keep(
        self, open_rows: DataFrame, by: Sequence[str] = (), instead: bool = True
    ) -> Future[DataFrame]:
        """Mark all files as seen and save the open rows, overwriting if `instead` is true and appending otherwise."""
        self._run.replace(self._files_table, self._files)
        return (self._run.replace if instead else self._run.append)(
            self._open_table, open_rows, by=by
        )
