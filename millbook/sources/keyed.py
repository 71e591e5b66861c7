"""Store tables with one current row per key, where each run upserts only a few rows.

The tables are bucketed by key, so Spark can resolve each key's current row and join on it without shuffling the
table. Spark supports bucketing only for catalog tables, so a directory is temporarily registered in the catalog
while it is written or opened. It is registered as an external table, so dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millbook.operators.aggregates import last_per_key
from millbook.operators.merge import create_empty_df
from millbook.sources.files import Location

if TYPE_CHECKING:
    from millbook.sources.store import Run, Store


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"millbook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. A run appends its changes, with its version as `revision`, without reading the table.

    By default, reads return the latest row per key. `combine` can supply a different reduction, which must give the
    same result however the rows are grouped. Set `bucket_by` if the table is joined on a subset of its keys.
    """

    name: str
    keys: tuple[str, ...]
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    bucket_by: tuple[str, ...] = ()

    def read(self, store: Store) -> DataFrame:
        """Return the current row for each key."""
        return (
            self._current(store).drop("revision")
            if store.has(self.name)
            else create_empty_df(store.spark, self.schema)
        )

    def upsert(self, run: Run, changes: DataFrame) -> None:
        """Upsert a run's changes, which must have one row per key."""
        self._write(run, changes.withColumn("revision", lit(run.version)), "append")

    def compact(self, run: Run) -> None:
        """Rewrite the table with only its current rows, if multiple runs have written to it."""
        if len(run.store.folders(self.name)) > 1:
            self._write(run, self._current(run.store), "replace")

    def _write(self, run: Run, df: DataFrame, mode: str) -> None:
        num_buckets = run.store.buckets
        keys = self.bucket_by or self.keys
        path = Location(run.store.spark, run.new_folder(self.name, df, mode)).absolute()
        writer = (
            df.repartition(num_buckets, *keys)
            .write.bucketBy(num_buckets, *keys)
            .sortBy(*keys)
        )

        def write() -> None:
            with _temporary_table_name(df.sparkSession) as table_name:
                writer.saveAsTable(table_name, "parquet", path=path)

        run.start(write)

    def _current(self, store: Store) -> DataFrame:
        parents, dir_names = zip(
            *(path.rsplit("/", 1) for path in store.folders(self.name)), strict=True
        )
        glob = f"{Location(store.spark, parents[0]).absolute()}/{{{','.join(dir_names)}}}".replace(
            "'", r"\'"
        )
        schema_ddl = ", ".join(
            f"{col_name} {data_type}"
            for col_name, data_type in store.schema(self.name).items()
        )
        bucket_spec = f"CLUSTERED BY ({', '.join(self.bucket_by or self.keys)}) INTO {store.buckets} BUCKETS"
        with _temporary_table_name(store.spark) as table_name:
            store.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {bucket_spec} LOCATION '{glob}'"
            )
            df = store.spark.table(table_name)
        if len(dir_names) == 1:
            return df
        combined = (
            self.combine(df)
            if self.combine
            else last_per_key(df, self.keys, ["revision"])
        )
        return combined.select(*df.columns)
