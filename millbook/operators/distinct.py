"""Deduplication and aggregation by key, in a single shuffle when there are no hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

# Count rows per hash slot so the collected counts stay small regardless of key cardinality.
_SLOTS_PER_PARTITION = 8
# A slot with at most this many rows fits easily in one task, regardless of its share of the data.
HOT_ROWS = 10_000

Step = Callable[[DataFrame], DataFrame]


def apply_by_key_size(
    rows: DataFrame, keys: Sequence[str], gathered: Step, spread: Step
) -> DataFrame:
    """Apply one of two equivalent transformations to each key's rows, depending on key skew.

    `gathered` receives rows partitioned by `keys`, so aggregations and windows that include them need no shuffle.
    A hot key would overload a single task, so its rows go to `spread`, which must use map-side aggregation.
    Key counts are computed eagerly, in a separate scan.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = pmod(xxhash64(*keys), lit(num_partitions * _SLOTS_PER_PARTITION))
    slot_counts = dict(rows.groupBy(slot).count().collect())
    half_partition_size = sum(slot_counts.values()) / num_partitions / 2
    hot_slots = [
        slot_id
        for slot_id, count in slot_counts.items()
        if count > max(HOT_ROWS, half_partition_size)
    ]
    if not hot_slots:
        return gathered(rows.repartition(*keys))
    non_skewed_df = rows.filter(~slot.isin(hot_slots)).repartition(*keys)
    return gathered(non_skewed_df).unionByName(
        spread(rows.filter(slot.isin(hot_slots)))
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], *order_by: Column) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by`, or any row if omitted. Null keys compare equal.

    On rows already partitioned by key this takes one sort, whereas `distinct` builds two hash tables in the same task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order_by or keys))
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")
