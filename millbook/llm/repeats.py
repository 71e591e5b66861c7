"""Exact substring deduplication with run-length Burrows-Wheeler indexes.

A byte is removed if it lies in a substring of `min_bytes` that also occurs in a document with a smaller ID. Matching
runs on the original input, so the first occurrence is always kept. Repeats within one document are not matches.

1. `shared_passages` assigns each candidate passage a partition key (`home`) that co-locates all its copies.
2. Identical passages are reduced to two representatives: the earliest, and one for all later copies. A partition
   that is still hot, e.g. from a licence appearing in many contexts, is split into many smaller partitions.
3. Within each partition, earlier documents are indexed and later ones are streamed through the index. Their
   matching statistics identify the long matches.
4. The matched spans are joined back to the documents and removed.

Edge cases: null text is treated as empty. Rows with a null ID cannot be ordered, so they are excluded from matching
and left unchanged. Rows that share an ID are not deduplicated against each other, and each gets its own result.
Texts are not truncated, empty input gives empty output, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    length,
    lit,
    sort_array,
    struct,
    substr,
    xxhash64,
    zip_with,
)

from millbook.llm.arrays import (
    changes,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_runs,
    splitmix64,
)
from millbook.llm.run_index import RunLengthIndex
from millbook.llm.shared_passages import RoutingConfig
from millbook.llm.tasks import (
    flat_bytes,
    prepare_cluster,
    materialize_with_shuffle_cleanup,
    rebatch_by_group,
)
from millbook.operators.joins import join_skewed

# Partitions with more distinct passages than this are split using a finer routing config.
HOT_PARTITION_THRESHOLD = 64
_INDEX_BATCH_SIZE = 1 << 19
_TEXT_KEY = ["doc_id", "version"]


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return doc_id, `n_bytes`, the `removed` spans and the `kept` UTF-8 bytes for each (doc_id, text) row.

    Spans are maximal (start, end) byte ranges, end exclusive. They may split a multi-byte character.
    """
    prepare_cluster(docs.sparkSession)
    text = coalesce(col("text").cast("binary"), lit(b""))
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64(text).alias("version"), text.alias("text")
    )
    coarse_routing = RoutingConfig(
        min_bytes, anchor_bytes=max(1, min_bytes * 16 // 25), home_bytes=80 * min_bytes
    )
    # With whole windows as anchors, a partition only receives substrings of its own short byte range, bounding its size.
    fine_routing = RoutingConfig(
        min_bytes, anchor_bytes=min_bytes, home_bytes=4 * min_bytes
    )
    spans = _find_repeated_spans(
        texts.where(col("doc_id").isNotNull()), [coarse_routing, fine_routing]
    )
    joined_df = join_skewed(
        texts,
        materialize_with_shuffle_cleanup(_merged(spans)).hint("shuffle_hash"),
        _TEXT_KEY,
    )
    removed = coalesce("removed", array())
    n_bytes = length("text").cast("long").alias("n_bytes")
    return joined_df.select(
        "doc_id",
        n_bytes,
        removed.alias("removed"),
        _remove_spans(col("text"), removed).alias("kept"),
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted `removed` array per text."""
    window = Window.partitionBy(*_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*_TEXT_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*_TEXT_KEY)
        .agg(sort_array(collect_list("span")).alias("removed"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. Concatenating the parts as strings preserves every byte."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substr(text, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def _find_repeated_spans(
    texts: DataFrame, routings: Sequence[RoutingConfig]
) -> DataFrame:
    """Return (doc_id, version, start, end) spans covering all content duplicated from earlier texts."""
    routing, *finer_routings = routings
    passages = materialize_with_shuffle_cleanup(
        routing.passages(texts).withColumn("content", xxhash64("text"))
    )
    doc_id_bounds = (F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    unique_passages = materialize_with_shuffle_cleanup(
        passages.groupBy("home", "content", "text").agg(*doc_id_bounds)
    )
    representatives = unique_passages.select(
        "home", explode(array_distinct(array("first", "last"))), "content", "text"
    ).toDF("home", "doc_id", "version", "text")

    if finer_routings:
        hot_keys = materialize_with_shuffle_cleanup(
            unique_passages.groupBy("home")
            .count()
            .where(col("count") > HOT_PARTITION_THRESHOLD)
            .select("home")
        )
        matches = _match_passages(
            join_skewed(representatives, hot_keys, "home", "left_anti"), routing
        )
        hot_passages = join_skewed(representatives, hot_keys, "home", "left_semi").drop(
            "home"
        )
        matches = matches.unionByName(
            _find_repeated_spans(hot_passages, finer_routings)
        )
    else:
        matches = _match_passages(representatives, routing)

    occurrences = join_skewed(
        passages.drop("text"),
        unique_passages.drop("text"),
        ["home", "content"],
        "inner",
    )
    occurrences = occurrences.withColumn(
        "stand_in", expr("IF(doc_id = first, first, last)")
    )
    matches = materialize_with_shuffle_cleanup(
        matches.toDF("stand_in", "content", "mark_start", "mark_end")
    )
    matched_occurrences = join_skewed(
        occurrences, matches, ["stand_in", "content"], "inner"
    )
    return matched_occurrences.selectExpr(
        *_TEXT_KEY, "start + mark_start AS start", "start + mark_end AS end"
    )


def _match_passages(passages: DataFrame, routing: RoutingConfig) -> DataFrame:
    """Find the spans of each passage that also occur in an earlier document in the same `home` partition."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, ["home"]):
            group_starts, row_counts = find_runs(table["home"].to_numpy())
            group_bytes = np.add.reduceat(
                pc.binary_length(table["text"]).to_numpy(), group_starts
            )
            for chunk in slice_by_size(group_bytes, _INDEX_BATCH_SIZE):
                yield from _match_within_partitions(
                    table.slice(group_starts[chunk.start], row_counts[chunk].sum()),
                    routing,
                ).to_batches()

    sorted_passages = passages.repartition("home").sortWithinPartitions(
        "home", "doc_id"
    )
    return sorted_passages.mapInArrow(
        match_batches, "doc_id long, version long, start int, end int"
    )


def _match_within_partitions(passages: pa.Table, routing: RoutingConfig) -> pa.Table:
    """Find duplicate spans within each partition. Passages must be sorted by `home` and `doc_id`.

    Repeatedly bisecting a partition's documents puts each pair on opposite sides of exactly one split. At each
    split, the later half is streamed through an index of the earlier half.

    Splits are processed bottom-up. A matched window is skipped from then on, since its earlier copy is on the
    same side of every larger split. A window is also skipped for any split whose other side lacks its anchor.
    """
    partition_keys, (data, offsets) = passages["home"].to_numpy(), flat_bytes(
        passages["text"]
    )
    group_starts, row_counts = find_runs(partition_keys)
    doc_rank = np.cumsum(changes(partition_keys, passages["doc_id"].to_numpy()))
    doc_rank -= np.repeat(doc_rank[group_starts], row_counts)
    text_idx, first_window, window_counts, anchors = routing.stretches(data, offsets)
    first_window += offsets[text_idx]

    def build_window_mask(segments: np.ndarray | slice) -> np.ndarray:
        mask = np.zeros(len(data), bool)
        mask[concat_ranges(first_window[segments], window_counts[segments])] = True
        return mask

    def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, start offset and byte length of each run of windows selected by `mask`."""
        starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        return (
            np.searchsorted(offsets, starts, "right") - 1,
            starts,
            ends - starts + routing.window - 1,
        )

    unmatched = build_window_mask(slice(None))
    for level in range(int(doc_rank.max()).bit_length()):
        split_ids = np.cumsum(changes(partition_keys, doc_rank >> level + 1))
        is_later = (doc_rank >> level & 1).astype(bool)
        active_segments = np.flatnonzero(
            np.logical_or.reduceat(unmatched, first_window)
        )
        keys = (
            anchors[active_segments] + splitmix64(split_ids)[text_idx[active_segments]]
        )
        sides = is_later[text_idx[active_segments]]
        passage_idx, start, size = mask_to_spans(
            unmatched
            & build_window_mask(active_segments[_is_key_on_both_sides(keys, sides)])
        )
        split_ids = split_ids[passage_idx]
        is_later = is_later[passage_idx]
        is_paired = _is_key_on_both_sides(split_ids, is_later)
        earlier, later = is_paired & ~is_later, is_paired & is_later
        if is_paired.any():
            index_positions, query_positions = (
                concat_ranges(start[side], size[side]) for side in (earlier, later)
            )
            index = RunLengthIndex(
                data[index_positions],
                lengths_to_offsets(size[earlier]),
                split_ids[earlier],
                routing.window,
            )
            match_lengths = index.matching_statistics(
                data[query_positions], lengths_to_offsets(size[later]), split_ids[later]
            )
            unmatched[query_positions[match_lengths >= routing.window]] = False

    passage_idx, start, size = mask_to_spans(
        build_window_mask(slice(None)) & ~unmatched
    )
    start -= offsets[passage_idx]
    matches = (
        passages.select(_TEXT_KEY)
        .take(passage_idx)
        .append_column("start", pa.array(start, pa.int32()))
    )
    return matches.append_column("end", pa.array(start + size, pa.int32()))


def _is_key_on_both_sides(keys: np.ndarray, is_later: np.ndarray) -> np.ndarray:
    codes, unique_keys = pd.factorize(keys)
    seen = np.zeros((2, len(unique_keys)), bool)
    seen[is_later.astype(int), codes] = True
    return seen.all(axis=0)[codes]
