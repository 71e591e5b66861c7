"""Spark session settings that the library's plans rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Without this, adaptive query execution (AQE) skips skew join optimization whenever it would add
# a shuffle for the next operator.
FORCE_SKEW_SPLIT = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    FORCE_SKEW_SPLIT: "true",
    # Keys in the streaming registers never expire, so use a disk-backed state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single interface run compiles more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's defaults. Cluster size and shuffle partitions are left to the deployment."""
    builder = SparkSession.builder.appName("millbook").config(
        map=SESSION_DEFAULTS | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization, unless the session already sets the option explicitly."""
    if spark.conf.get(FORCE_SKEW_SPLIT, None) is None:
        spark.conf.set(FORCE_SKEW_SPLIT, "true")
