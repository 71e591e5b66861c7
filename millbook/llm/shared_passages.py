"""Partition a corpus into small collections so that all copies of a substring are co-located.

Every window of `window` bytes has an anchor: the minimum hash of its substrings of length `anchor_bytes` (a
minimizer; Roberts et al., 2004). Equal windows have equal anchors. An anchor found in only one document can't
start a cross-document duplicate, so its windows are dropped. Every other anchor is assigned one partition (the
`home` column), derived from one of the locations where it occurs. Adjacent anchors in duplicated text choose the
same location, so the text is shuffled in long passages to the same partition as its copies. Hash collisions
only cause extra passages to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod

from millbook.llm.arrays import (
    changes,
    sliding_uint64_words,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_runs,
    splitmix64,
)
from millbook.llm.corpus import compute_block_count
from millbook.llm.tasks import to_binary_array, flat_bytes

BLOCK_BYTES = 6 << 20
_HASH_BATCH_SIZE = 1 << 16

# Each anchor record in `sightings` is packed into one integer so that sorting groups records by anchor: 32 bits
# of anchor hash, 31 bits of candidate partition, and 1 bit set if the anchor occurs in multiple documents.
# The bucket number carries additional bits of the anchor hash.
_PARTITION_MASK = 0x7FFFFFFF


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor: text index, start offset, window count and anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class RoutingConfig:
    """Settings for routing shared passages to partitions.

    Shorter anchors reduce shuffle volume. Each partition corresponds to a `home_bytes` segment of one text,
    so smaller values route less data to each partition.
    """

    window: int
    anchor_bytes: int
    home_bytes: int

    def passages(self, texts: DataFrame) -> DataFrame:
        """Extract shared passages from (doc_id, version, text) rows as (doc_id, version, start, home, text)."""
        texts = texts.where(length("text") >= self.window)
        n_blocks = compute_block_count(
            texts.sparkSession,
            texts.agg(F.sum(length("text"))).first()[0] or 0,
            BLOCK_BYTES,
        )
        texts_with_block = texts.withColumn(
            "block", pmod(F.hash("doc_id", "version"), lit(n_blocks))
        )
        message_schema = "bucket int, block int, sightings binary"
        reports = texts_with_block.groupBy("block").applyInArrow(
            lambda block: self._report(block, n_blocks), message_schema
        )
        assignments = reports.groupBy("bucket").applyInArrow(
            _assign_partitions, message_schema
        )
        return (
            texts_with_block.groupBy("block")
            .cogroup(assignments.groupBy("block"))
            .applyInArrow(
                lambda block, block_assignments: self._cut(
                    block, block_assignments, n_blocks
                ),
                "doc_id long, version long, start int, home int, text binary",
            )
        )

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Return the anchor runs of concatenated texts. Each text must be at least one window long."""
        return AnchorRuns(
            *map(np.concatenate, zip(*self._stretches(data, offsets), strict=True))
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of every full window in `data`."""
        words = sliding_uint64_words(data)
        count = len(data) - self.anchor_bytes + 1
        if self.anchor_bytes < 8:
            words &= (1 << 8 * self.anchor_bytes) - 1
        hashes = np.zeros(count, np.uint64)
        words = splitmix64(words)
        for offset in [
            *range(0, self.anchor_bytes - 8, 8),
            max(self.anchor_bytes - 8, 0),
        ]:
            hashes += words[offset : offset + count]
            hashes *= 0x9E3779B97F4A7C15
        span = 1
        hashes_per_window = self.window - self.anchor_bytes + 1
        while span < hashes_per_window:
            step = min(span, hashes_per_window - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return hashes

    def _stretches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[AnchorRuns]:
        for chunk in slice_by_size(np.diff(offsets), _HASH_BATCH_SIZE):
            bounds = offsets[chunk.start : chunk.stop + 1] - offsets[chunk.start]
            anchors = self._anchors(data[offsets[chunk.start] : offsets[chunk.stop]])
            windows_end = bounds[1:] - self.window + 1
            is_boundary = np.append(changes(anchors), True)
            is_boundary[bounds[:-1]] = is_boundary[windows_end] = True
            splits = np.flatnonzero(is_boundary)
            text_idx = np.repeat(
                np.arange(len(windows_end)),
                np.diff(np.searchsorted(splits[:-1], bounds)),
            )
            valid_runs = np.flatnonzero(splits[:-1] < windows_end[text_idx])
            text_idx = text_idx[valid_runs]
            starts = splits[valid_runs]
            yield AnchorRuns(
                text_idx + chunk.start,
                starts - bounds[text_idx],
                splits[valid_runs + 1] - starts,
                anchors[starts],
            )

    def _report(self, block: pa.Table, n_buckets: int) -> pa.Table:
        """Emit one record per distinct anchor in the block, packed into one message per bucket."""
        text_idx, start, _, anchor = self.stretches(*flat_bytes(block["text"]))
        doc_ids = block["doc_id"].to_numpy()
        locations = (splitmix64(doc_ids).view(np.int64) ^ block["version"].to_numpy())[
            text_idx
        ] + start // self.home_bytes
        keys = _build_anchor_keys(anchor, n_buckets)
        order = np.argsort(keys)
        keys = keys[order]
        key_doc_ids = doc_ids[text_idx[order]]
        run_starts = find_runs(keys)[0]
        partitions = np.minimum.reduceat(
            splitmix64(locations)[order] & _PARTITION_MASK, run_starts
        )
        is_shared = np.minimum.reduceat(key_doc_ids, run_starts) != np.maximum.reduceat(
            key_doc_ids, run_starts
        )
        bucket, records = _pack_messages(
            keys[run_starts] >> 32, keys[run_starts] << 32 | partitions << 1 | is_shared
        )
        return pa.table(
            {
                "bucket": bucket,
                "block": pa.repeat(block["block"][0], len(bucket)),
                "sightings": records,
            }
        )

    def _cut(self, block: pa.Table, assignments: pa.Table, n_buckets: int) -> pa.Table:
        records, bucket = _unpack_messages(assignments, "bucket")
        shared_keys = pd.Index(bucket.astype(np.uint64) << 32 | records >> 32)
        data, offsets = flat_bytes(block["text"])
        text_idx, start, window_counts, anchor = self.stretches(data, offsets)
        assignment_idx = shared_keys.get_indexer(_build_anchor_keys(anchor, n_buckets))
        partitions = np.append((records >> 1 & _PARTITION_MASK).astype(np.int64), -1)[
            assignment_idx
        ]

        run_starts = find_runs(text_idx, partitions)[0]
        sizes = (np.add.reduceat(window_counts, run_starts) + self.window - 1)[
            partitions[run_starts] >= 0
        ]
        run_starts = run_starts[partitions[run_starts] >= 0]
        text_idx, start = text_idx[run_starts], start[run_starts]
        content = to_binary_array(
            data[concat_ranges(offsets[text_idx] + start, sizes)],
            lengths_to_offsets(sizes),
        ).cast(pa.binary())
        columns = {
            "start": start.astype(np.int32),
            "home": partitions[run_starts].astype(np.int32),
            "text": content,
        }
        return pa.table(
            {name: block[name].take(text_idx) for name in ("doc_id", "version")}
            | columns
        )


def _build_anchor_keys(anchors: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build keys with the bucket in the high bits and an anchor hash in the low 32 bits.

    The bucket count grows with the corpus, which keeps the collision rate constant.
    """
    hashes = splitmix64(anchors)
    return (hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF


def _pack_messages(
    receivers: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack the records into one binary value per run of equal receivers."""
    starts, lengths = find_runs(receivers)
    payload = to_binary_array(
        records.view(np.uint8), lengths_to_offsets(lengths) * records.itemsize
    )
    return receivers[starts].astype(np.int32), payload.cast(pa.binary())


def _unpack_messages(
    messages: pa.Table, sender_col: str
) -> tuple[np.ndarray, np.ndarray]:
    payload, offsets = flat_bytes(messages["sightings"])
    return payload.view(np.uint64), np.repeat(
        messages[sender_col].to_numpy(), np.diff(offsets) // 8
    )


def _assign_partitions(reports: pa.Table) -> pa.Table:
    """Assign each shared anchor in this bucket its lowest candidate partition, and return the assignments by block."""
    records, block_ids = _unpack_messages(reports, "block")
    sorted_records = np.sort(records)
    run_starts, block_counts = find_runs(sorted_records >> 32)
    assignments = sorted_records[
        run_starts[(block_counts > 1) | (sorted_records[run_starts] & 1 > 0)]
    ]
    assignment_idx = pd.Index(assignments >> 32).get_indexer(records >> 32)
    block_ids, records = _pack_messages(
        block_ids[assignment_idx >= 0], assignments[assignment_idx[assignment_idx >= 0]]
    )
    return pa.table(
        {
            "bucket": pa.repeat(reports["bucket"][0], len(block_ids)),
            "block": block_ids,
            "sightings": records,
        }
    )
