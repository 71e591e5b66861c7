"""Packing token pieces into training sequences by minimum bin slack (Gupta and Ho, 1999).

Sequences are filled one at a time. A subset-sum search over the remaining lengths, with reachable sums stored
in an integer bitset, finds the fullest combination that fits, and that combination is removed. Pieces are
hash-partitioned into shards, so each shard has the corpus's length distribution and is packed independently.
That wastes about half a sequence per shard, so partially filled sequences are repartitioned and packed once more.

When short pieces are scarce, they run out early and leave the long pieces unpaired. Each shard is therefore also
packed with the longest remaining piece fixed in each sequence (Fleszar and Hindi, 2002), and the plan with fewer
sequences is used.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from millbook.llm.corpus import unique_column_name
from millbook.llm.tasks import prepare_cluster
from millbook.plans.scratch import materialize

_PLACEMENT_SCHEMA = "row long, length long, sequence_id long, offset long"


def fullest_combination(available: dict[int, int], capacity: int) -> list[int]:
    """Return the lengths with the largest sum up to `capacity`. `available` maps lengths to counts, longest first.

    The search stops at the first exact fit, which saves the short pieces for sequences that need them.
    """
    capacity_mask, reachable = (2 << capacity) - 1, 1
    steps: list[tuple[int, int]] = []
    for length, count in available.items():
        for _ in range(count):
            next_reachable = (reachable | reachable << length) & capacity_mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> capacity:
            break

    combination = []
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining & 1:
            combination.append(length)
            remaining -= length
    return combination[::-1]


def _best_fit_with_longest(available: dict[int, int], capacity: int) -> list[int]:
    longest = next(iter(available))
    candidates = {
        length: n - (length == longest)
        for length, n in available.items()
        if length + longest <= capacity
    }
    return [longest, *fullest_combination(candidates, capacity - longest)]


def _iter_combinations(
    available: dict[int, int], capacity: int, strategy: Callable
) -> Iterator[tuple[list[int], int]]:
    """Yield each combination with its sequence count. A combination remains the best fit until its lengths run out."""
    while available:
        combination = strategy(available, capacity)
        required = Counter(combination)
        repeats = min(available[length] // count for length, count in required.items())
        yield combination, repeats
        for length, count in required.items():
            available[length] -= repeats * count
            if not available[length]:
                del available[length]


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each length a sequence and an offset within it. Lengths outside 1 to `capacity` get sequence -1."""
    sequence = np.full(len(lengths), -1)
    offset = np.zeros(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    values, starts, counts = map(
        np.ndarray.tolist,
        np.unique(lengths[order], return_index=True, return_counts=True),
    )
    next_index = dict(zip(values, starts, strict=True))
    available = {
        value: count
        for value, count in zip(values[::-1], counts[::-1], strict=True)
        if 0 < value <= capacity
    }
    strategies = (fullest_combination, _best_fit_with_longest)
    plans = [
        list(_iter_combinations(dict(available), capacity, strategy))
        for strategy in strategies
    ]
    num_sequences = 0
    for combination, repeats in min(
        plans, key=lambda plan: sum(repeats for _, repeats in plan)
    ):
        next_offset = 0
        for length in combination:
            indices = order[next_index[length] : next_index[length] + repeats]
            sequence[indices], offset[indices] = (
                np.arange(num_sequences, num_sequences + repeats),
                next_offset,
            )
            next_index[length] += repeats
            next_offset += length
        num_sequences += repeats
    return sequence, offset


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 20_000
) -> DataFrame:
    """Add `sequence_id` and `offset` to (doc_id, piece, length) rows, replacing existing columns with those names.

    Every row is placed once, including duplicates and rows with null ids. Ties in length are broken by doc_id
    and piece. A row whose length is null or outside 1 to `capacity` cannot be placed and gets nulls. An empty
    table gives an empty result. Each task packs about `shard_pieces` rows using their lengths, not their tokens.
    """
    prepare_cluster(pieces.sparkSession)
    row_id_col = unique_column_name(pieces, "row")
    # Materialize so that the row ids are stable across reads and retries.
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    num_shards = _shard_count(indexed, shard_pieces)

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("doc_id", "ascending"), ("piece", "ascending"), ("row", "ascending")]
        )
        lengths = table["length"].fill_null(0).to_numpy()
        sequence, offset = place(lengths, capacity)
        columns = {
            "sequence_id": sequence * num_shards + table["shard"][0].as_py(),
            "offset": offset,
        }
        columns = {
            name: pa.array(values, mask=sequence < 0)
            for name, values in columns.items()
        }
        is_underfilled = (sequence >= 0) & (
            np.bincount(sequence + 1, lengths)[sequence + 1] < capacity
        )
        return pa.table(
            {
                "row": table["row"],
                "length": lengths,
                **columns,
                "has_room": is_underfilled,
            }
        )

    lengths = indexed.select(
        col(row_id_col).alias("row"), "doc_id", "piece", col("length").cast("long")
    )
    sharded = lengths.withColumn(
        "shard",
        pmod(xxhash64(coalesce("doc_id", "row"), "piece", "length"), num_shards),
    )
    packed = sharded.groupBy("shard").applyInArrow(
        pack_shard, f"{_PLACEMENT_SCHEMA}, has_room boolean"
    )
    if num_shards > 1:
        packed = _with_leftovers_combined(materialize(packed), capacity, shard_pieces)
    placements = packed.select(col("row").alias(row_id_col), "sequence_id", "offset")
    return indexed.join(placements.hint("shuffle_hash"), row_id_col).drop(row_id_col)


def _with_leftovers_combined(
    packed: DataFrame, capacity: int, shard_pieces: int
) -> DataFrame:
    """Reshard partially filled sequences by sequence_id, and repack each shard if that reduces its sequence count."""

    def repack_shard(table: pa.Table) -> pa.Table:
        table = table.drop_columns("shard").sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        sequence_ids = np.unique(table["sequence_id"].to_numpy())
        sequence, offset = place(table["length"].to_numpy(), capacity)
        if sequence.max() + 1 >= len(sequence_ids):
            return table
        return pa.table(
            [table["row"], table["length"], sequence_ids[sequence], offset],
            schema=table.schema,
        )

    underfilled = packed.filter("has_room").drop("has_room")
    shard = pmod(xxhash64("sequence_id"), _shard_count(underfilled, shard_pieces))
    repacked = (
        underfilled.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(repack_shard, _PLACEMENT_SCHEMA)
    )
    return packed.filter("NOT has_room").drop("has_room").unionByName(repacked)


def _shard_count(pieces: DataFrame, shard_pieces: int) -> int:
    return max(1, math.ceil(pieces.count() / shard_pieces))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated `ids`, and the `doc_ids` and `lengths` of its pieces in order.

    Pieces that `pack_pieces` could not place have a null sequence_id and are filtered out.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )
