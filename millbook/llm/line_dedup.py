"""Line deduplication by pairwise alignment.

A line is removed if it belongs to a large enough block of lines that also occurs in an earlier document. Overlapping
documents are found by hashing passages: a single long line, or a short line with just enough neighbours to reach the
minimum block size. Each occurrence of a shared passage is paired only with the first occurrence, so the number of
pairs is linear in the size of a duplicate group.

Adjacent or overlapping shared passages are merged into a span. Its reference document is the first one containing
its rarest passage, which is the most likely to contain the whole span. Patience diff aligns the span with the
reference lines around that passage, using only line hashes, and the aligned blocks are removed. Passages left
uncovered, because they were moved, repeated or copied from elsewhere, are aligned with their own first occurrences.
A pair holds only slices of documents, so the work is linear in the number of shared lines. Pairs are compared on the
original input, and the first document containing a line always keeps it.

Edge cases: a null text stays null, and a text with all its lines removed becomes empty. A row with a null id cannot
be ordered, so it is neither deduplicated nor used as a reference. Rows that share an id are not deduplicated against
each other. Texts are never truncated, an empty table gives an empty result, and extra columns may have any name.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millbook.llm.arrays import lengths_to_offsets
from millbook.llm.corpus import row_join_key, unique_column_name, with_text
from millbook.llm.patience import common_blocks
from millbook.llm.tasks import prepare_cluster
from millbook.operators.joins import join_skewed
from millbook.plans.scratch import materialize

# A polynomial hash over line hashes, modulo the largest 64-bit prime.
_BASE, _PRIME = 0x9E3779B97F4A7C15, 2**64 - 59


@dataclass(frozen=True)
class OverlapRules:
    """Criteria for duplicate blocks. Line sizes are in bytes, excluding leading and trailing whitespace.

    A common block of at least `block_bytes` is removed, including any short or blank lines in it.
    There is no document frequency cutoff, so even very large duplicate groups are deduplicated.
    """

    block_bytes: int = 40


def _lines(text: Column) -> Column:
    return split(text, "\n")


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return the line hashes and line sizes of each document."""
    split_docs = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        row_join_key(), _lines(col("text"))
    )
    return split_docs.toDF("doc", "lines").select(
        "doc",
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines", lambda line: octet_length(btrim(line, lit(" \t\r")))).alias(
            "sizes"
        ),
    )


def _iter_passages(
    hashes: list[int], sizes: list[int], min_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (hash, start, stop) for the shortest passages of at least `min_bytes` that start or end at each line.

    The passages inside a block of at least that size cover it, and are identical in every document containing it.
    """
    byte_offsets = list(accumulate(sizes, initial=0))
    prefix_hashes = list(
        accumulate(
            hashes, lambda acc, line_hash: (acc * _BASE + line_hash) % _PRIME, initial=0
        )
    )
    bounds = set()
    for i in range(len(hashes)):
        bounds.add((i, bisect_left(byte_offsets, byte_offsets[i] + min_bytes, i + 1)))
        bounds.add(
            (
                bisect_right(byte_offsets, byte_offsets[i + 1] - min_bytes, 0, i + 1)
                - 1,
                i + 1,
            )
        )
    for start, stop in bounds:
        if start >= 0 and stop <= len(hashes):
            base_power = (
                _BASE if stop - start == 1 else pow(_BASE, stop - start, _PRIME)
            )
            yield (
                prefix_hashes[stop] - prefix_hashes[start] * base_power
            ) % _PRIME - 2**63, start, stop


def _find_shared_passages(fingerprints: DataFrame, rules: OverlapRules) -> DataFrame:
    """Find the passages of each `doc` that also occur in an `earlier` document.

    `shift` is the line offset to the first occurrence, and `holders` is the total number of occurrences.
    """

    @arrow_udf("array<struct<passage: bigint, start: int, stop: int>>")
    def extract_passages(hashes: pa.Array, sizes: pa.Array) -> pa.Array:
        docs = zip(_iter_python_lists(hashes), _iter_python_lists(sizes), strict=True)
        arrow_type = pa.list_(
            pa.struct({"passage": pa.int64(), "start": pa.int32(), "stop": pa.int32()})
        )
        return pa.array(
            [list(_iter_passages(*doc, rules.block_bytes)) for doc in docs], arrow_type
        )

    passages = fingerprints.select("doc", inline(extract_passages("hashes", "sizes")))
    stats = passages.groupBy("passage").agg(
        expr("min(struct(doc, start)) AS first"), count("*").alias("holders")
    )
    return (
        join_skewed(passages, stats.filter("holders > 1"), "passage", "inner")
        .filter("first.doc.doc_id < doc.doc_id")
        .selectExpr(
            "doc",
            "start",
            "stop",
            "holders",
            "first.doc AS earlier",
            "first.start - start AS shift",
        )
    )


def _stretches(passages: DataFrame, *group_cols: str) -> DataFrame:
    """Merge adjacent or overlapping passages into spans, per document and `group_cols`.

    Each span takes `earlier` and `shift` from its rarest passage.
    """
    window = Window.partitionBy("doc", *group_cols).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("stretch", count_if("after_gap").over(window))
        .groupBy("doc", *group_cols, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.min(struct("holders", "earlier", "shift")).alias("rarest"),
            collect_list(struct(*passages.drop("doc").columns)).alias("passages"),
        )
        .select("doc", "start", "stop", "rarest.earlier", "rarest.shift", "passages")
    )


def _align_spans(
    spans: DataFrame, fingerprints: DataFrame, rules: OverlapRules, margin: str
) -> DataFrame:
    """Align each span with its reference document. Return the `lines` in aligned blocks and the uncovered `passages`.

    The reference slice is extended by `margin` lines on both sides to allow for inserted or deleted lines.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = lengths_to_offsets(pc.list_value_length(batch["new"]).to_numpy())
            starts = batch["start"].to_numpy()
            is_duplicate = np.zeros(offsets[-1], bool)
            columns = (
                _iter_python_lists(batch[name]) for name in ("old", "new", "sizes")
            )
            for offset, old, new, sizes in zip(
                offsets.tolist(), *columns, strict=False
            ):
                for block in common_blocks(old, new):
                    meets_min_size = (
                        sum(sizes[block.start : block.stop]) >= rules.block_bytes
                    )
                    is_duplicate[offset + block.start : offset + block.stop] = (
                        meets_min_size
                    )

            duplicates_before, flat_shifts = (
                lengths_to_offsets(is_duplicate),
                offsets[:-1] - starts,
            )
            lines = (
                np.arange(len(is_duplicate)) - np.repeat(flat_shifts, np.diff(offsets))
            )[is_duplicate].astype(np.int32)
            passages, parent_rows = (
                batch["passages"].flatten(),
                pc.list_parent_indices(batch["passages"]).to_numpy(),
            )
            flat_starts, flat_stops = (
                passages.field(name).to_numpy() + flat_shifts[parent_rows]
                for name in ("start", "stop")
            )
            is_uncovered = (
                duplicates_before[flat_stops] - duplicates_before[flat_starts]
                < flat_stops - flat_starts
            )
            uncovered_offsets = lengths_to_offsets(
                np.bincount(parent_rows[is_uncovered], minlength=len(batch))
            )
            lists = {
                "passages": (uncovered_offsets, passages.filter(is_uncovered)),
                "lines": (duplicates_before[offsets], lines),
            }
            arrays = {
                name: pa.ListArray.from_arrays(bounds.astype(np.int32), values)
                for name, (bounds, values) in lists.items()
            }
            yield pa.record_batch(
                {"doc": batch["doc"], "earlier": batch["earlier"], **arrays}
            )

    slice_exprs = (
        "slice(hashes, start + 1, stop - start) AS new",
        "slice(sizes, start + 1, stop - start) AS sizes",
    )
    pairs = join_skewed(spans, fingerprints, "doc", "inner").selectExpr(
        *spans.columns, *slice_exprs
    )
    pairs = join_skewed(
        pairs, fingerprints.selectExpr("doc AS earlier", "hashes"), "earlier", "inner"
    )
    ref_start = f"greatest(start + shift - ({margin}), 0)"
    pairs = pairs.withColumn(
        "old",
        expr(
            f"slice(hashes, {ref_start} + 1, stop + shift + ({margin}) - {ref_start})"
        ),
    )
    output_schema = pairs.selectExpr(
        "doc", "earlier", "passages", "array(0) AS lines"
    ).schema.simpleString()
    return materialize(pairs.drop("hashes").mapInArrow(align_batches, output_schema))


def _find_duplicate_lines(docs: DataFrame, rules: OverlapRules) -> DataFrame:
    """For each `doc` with duplicate lines, return their sorted 0-based line numbers and source document ids."""
    prepare_cluster(docs.sparkSession)
    fingerprints = materialize(_fingerprint_lines(docs).distinct())
    first_pass = _align_spans(
        _stretches(_find_shared_passages(fingerprints, rules)),
        fingerprints,
        rules,
        margin="stop - start",
    )
    uncovered_spans = _stretches(
        first_pass.select("doc", inline("passages")), "earlier", "shift"
    )
    aligned = first_pass.union(
        _align_spans(uncovered_spans, fingerprints, rules, margin="0")
    )
    lines = aligned.select("doc", "earlier.doc_id", explode("lines").alias("line"))
    agg_exprs = (sort_array(collect_set(name)) for name in ("line", "doc_id"))
    # This table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    return materialize(
        lines.groupBy("doc").agg(*agg_exprs).toDF("doc", "lines", "sources")
    ).hint("shuffle_hash")


def _iter_python_lists(lists: pa.ListArray) -> Iterator[list[int]]:
    values = lists.values.to_numpy()
    offsets = lists.offsets.to_pylist()
    return (
        values[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    )


def _drop_lines(text: Column, numbers: Column) -> Column:
    """Remove the lines with the given numbers. The split is wrapped in a one-element array so it runs only once."""

    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(transform(indices, lambda i: get(lines, i)), "\n")

    return when(numbers.isNull(), text).otherwise(
        transform(array(_lines(text)), join_remaining_lines)[0]
    )


def find_line_overlaps(
    docs: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """For each (doc_id, text) row, return doc_id, deduplicated `text`, 0-based `removed_lines` and `copied_from` ids."""
    keyed_docs = docs.select("doc_id", "text", row_join_key().alias("doc"))
    return join_skewed(keyed_docs, _find_duplicate_lines(docs, rules), "doc").select(
        "doc_id",
        _drop_lines(col("text"), col("lines")).alias("text"),
        coalesce("lines", array()).alias("removed_lines"),
        coalesce("sources", array()).alias("copied_from"),
    )


def remove_duplicate_lines(
    docs: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Remove duplicate lines from `text` as in `find_line_overlaps`, preserving all rows and columns."""
    key_col = unique_column_name(docs, "doc")
    lines_col = unique_column_name(docs, "lines")
    duplicates = (
        _find_duplicate_lines(docs, rules)
        .select("doc", "lines")
        .toDF(key_col, lines_col)
    )
    joined = join_skewed(docs.withColumn(key_col, row_join_key()), duplicates, key_col)
    return with_text(joined, _drop_lines(col("text"), col(lines_col))).drop(
        key_col, lines_col
    )
