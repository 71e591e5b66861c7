"""The input tables of one company, as DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, xxhash64

from millbook.operators.merge import create_empty_df
from millbook.plans.scratch import materialize_with_metrics
from millbook.plans.session import enable_skew_join_optimization
from millbook.settings import Settings
from millbook.sources.files import FILE_VERSION, Location, list_files
from millbook.sources.schemas import SCHEMAS
from millbook.sources.setup import Setup

# Broadcast thresholds for the setup tables: size on disk, or row count when passed as DataFrames.
SETUP_BROADCAST_BYTES = 2 * 1024 * 1024
SETUP_BROADCAST_ROWS = 200_000
# Broadcast threshold for semi-join keys, each estimated at eight bytes plus its string length.
KEY_BROADCAST_BYTES = 16 * 1024 * 1024


def _table(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The {name} table.")


class Tables:
    """Reads each table from `<data_dir>/<name>.parquet`, unless another path or a DataFrame is given for it.

    Tables are loaded lazily, so the folder only needs to contain the ones a job reads.
    """

    orgs = _table("orgs")
    lookups = _table("lookups")
    org_items = _table("org_items")
    item_costs = _table("item_costs")
    operation_resources = _table("operation_resources")
    material_txns = _table("material_txns")
    acct_lines = _table("acct_lines")
    inv_staging = _table("inv_staging")
    receipt_events = _table("receipt_events")
    po_shipments = _table("po_shipments")
    receipt_history = _table("receipt_history")
    feed_lines = _table("feed_lines")
    host_refusals = _table("host_refusals")
    receipt_fixes = _table("receipt_fixes")

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        settings: Settings | None = None,
        **frames: DataFrame | str,
    ) -> None:
        if unknown := frames.keys() - SCHEMAS.keys():
            raise ValueError(f"Unknown tables: {', '.join(sorted(unknown))}")
        enable_skew_join_optimization(spark)
        self.spark = spark
        self.settings = settings or Settings()
        self._data_dir = data_dir
        self._given = frames
        self._changes: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = ()
        self._conditions: dict[str, str] = {}
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, data: Data) -> Tables:
        """Create `Tables` from a folder path, or return an existing instance unchanged."""
        return data if isinstance(data, Tables) else cls(spark, data)

    def changed(
        self, *transforms: tuple[str, Callable[[DataFrame], DataFrame]]
    ) -> Tables:
        """Return a copy that applies each transform to its named table on load. Files are listed again."""
        tables = Tables(self.spark, self._data_dir, self.settings, **self._given)
        tables._changes, tables._conditions = (
            *self._changes,
            *transforms,
        ), self._conditions
        return tables

    def restricted(self, name: str, condition: str) -> Tables:
        """Return a copy with the named table's source rows filtered by a SQL condition."""
        tables = self.changed()
        tables._conditions = self._conditions | {
            name: f"{self._conditions.get(name, 'true')} AND ({condition})"
        }
        return tables

    def narrowed(self, keys_df: DataFrame, *names: str) -> Tables:
        """Filter the named tables at scan time with a broadcast semi-join on the single-column `keys_df`.

        If the keys are too large to broadcast, skip the filter, as it would cause the shuffle it is meant to avoid.
        """
        (key,) = keys_df.columns
        keys_df, metrics = materialize_with_metrics(
            keys_df.distinct(),
            size=f"coalesce(sum(8 + octet_length(string({key}))), 0)",
        )

        def semi_join(df: DataFrame) -> DataFrame:
            return df.join(broadcast(keys_df), key, "left_semi").select(*df.columns)

        return (
            self.changed(*((name, semi_join) for name in names))
            if metrics["size"] <= KEY_BROADCAST_BYTES
            else self
        )

    def read(self, name: str) -> DataFrame:
        if name not in self._opened:
            df = self._scan(name)
            for transform in (
                transform for table, transform in self._changes if table == name
            ):
                df = transform(df)
            self._opened[name] = df
        return self._opened[name]

    def by_file(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return the current `file_version` of each of the table's files, and the rows tagged with their file version.

        Rows not read directly from files have a null version. Filtering with `restricted` changes a file's version.
        """
        if self._is_frame(name) or any(table == name for table, _ in self._changes):
            unversioned_df = self.read(name).withColumn(
                "file_version", lit(None).cast("bigint")
            )
            return create_empty_df(self.spark, "file_version bigint"), unversioned_df
        version = xxhash64("file_version", lit(self._conditions.get(name, ""))).alias(
            "file_version"
        )
        # List files before scanning, so a file that arrives in between is reread next time rather than missed.
        files_df = list_files(self.spark, [self._path(name)]).select(version)
        return files_df, self._scan(name).selectExpr("*", FILE_VERSION).withColumn(
            "file_version", version
        )

    @cached_property
    def setup(self) -> Setup:
        """Orgs and lookup codes, ready to be joined to large tables."""
        return Setup(
            self.orgs,
            self.lookups,
            small=self._is_small("orgs") and self._is_small("lookups"),
        )

    @cached_property
    def master_items(self) -> DataFrame:
        """Each item's row in the master org."""
        master_org_df = self.orgs.filter("org_id = master_org_id").select("org_id")
        return self.setup.attach(self.org_items, master_org_df, "org_id", "left_semi")

    def _scan(self, name: str) -> DataFrame:
        if self._is_frame(name):
            df = self._given[name]
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        return df.filter(self._conditions[name]) if name in self._conditions else df

    def _is_frame(self, name: str) -> bool:
        return isinstance(self._given.get(name), DataFrame)

    def _is_small(self, name: str) -> bool:
        if self._is_frame(name):
            return self._given[name].count() <= SETUP_BROADCAST_ROWS
        return Location(self.spark, self._path(name)).size() <= SETUP_BROADCAST_BYTES

    def _path(self, name: str) -> str:
        if name in self._given:
            return self._given[name]
        if self._data_dir is None:
            raise LookupError(
                f"Table {name} was not given, and there is no data folder to read it from"
            )
        return f"{self._data_dir}/{name}.parquet"


# Input to a predefined query: a data folder path, or a `Tables` instance such as the result of `Store.current`.
Data = str | Tables
