"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (Pagh, 2016).

Two fingerprints match if their Hamming distance is at most `radius`. Each is hashed into one table per mask,
and for any set of `radius` bits, some mask clears them all. Every matching pair therefore shares a bucket, so
there are no false negatives. Fingerprints are deduplicated before hashing, each bucket emits only a spanning
forest of its matches, and buckets too large for one task are split into tiles.

Edge cases: a text that is null or has no words gets fingerprint 0, which is matched like any other. Every row
gets a result, including duplicates. A component's id is its lowest non-null doc id. Texts are never truncated,
empty input gives an empty result, and extra columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from millbook.llm.arrays import find_runs
from millbook.llm.components import connected_components, union_components
from millbook.llm.corpus import row_join_key, unique_column_name, sanitized_text
from millbook.llm.tasks import prepare_cluster, make_text_udf, rebatch_by_group
from millbook.operators.joins import join_skewed
from millbook.plans.scratch import materialize

SHINGLE_SEED = 42
# Tiles above this size justify the overhead of separate numpy calls. Both code paths produce the same edges.
_SMALL_TILE = 256


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprinting and matching.

    Buckets are split into stripes of up to about `tile_rows` fingerprints, and each tile compares two stripes.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_rows: int = 8192

    def fingerprint(self, text: bytes) -> int:
        """Return a signed 64-bit integer with the bits that are set in over half of the shingles' XXH64 hashes.

        ASCII letters are lowercased and words are split on ASCII whitespace. A short text forms a single shingle.
        """
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
        )

    def masks(self) -> list[int]:
        """Return the covering family of bit masks as signed integers.

        Each bit position gets a non-zero vector of radius + 1 bits, and mask v keeps the positions whose vector
        has an odd dot product with v. For any `radius` vectors, some v is orthogonal to all of them.
        """
        vectors = range(1, 2 << self.radius)
        mask_bits = [
            [(vectors[bit % len(vectors)] & v).bit_count() % 2 for bit in range(64)]
            for v in vectors
        ]
        return np.packbits(mask_bits, axis=1).view(np.int64).ravel().tolist()

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return (node, parent) edges that connect the distinct fingerprints exactly as all matching pairs would."""
        prepare_cluster(fingerprints.sparkSession)
        with_masks = fingerprints.select(
            "fingerprint", posexplode(lit(self.masks())).alias("table", "mask")
        )
        # A hash collision between buckets only adds comparisons.
        bucketed = with_masks.selectExpr(
            "fingerprint", "xxhash64(table, fingerprint & mask) AS bucket"
        )
        stripe_counts = bucketed.groupBy("bucket").agg(
            ceil(count("*") / self.tile_rows).cast("int").alias("stripes")
        )
        striped = join_skewed(
            bucketed, materialize(stripe_counts.filter("stripes > 1")), "bucket"
        ).selectExpr(
            "fingerprint",
            "bucket",
            "pmod(hash(fingerprint), coalesce(stripes, 1)) AS stripe",
            "explode(sequence(0, coalesce(stripes, 1) - 1)) AS other",
        )
        # There is one tile per pair of stripes, so any two fingerprints in a bucket share a tile.
        tile_expr = (
            "xxhash64(bucket, least(stripe, other), greatest(stripe, other)) AS tile"
        )
        tiles = striped.selectExpr(tile_expr, "fingerprint")
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
            "tile", "fingerprint"
        )
        return sorted_tiles.mapInArrow(self._spanning_links, "node long, parent long")

    def roots(self, tiles: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """For each row, return the first row of its connected component within its tile. Input must be sorted by tile."""
        bits, (starts, sizes) = fingerprints.view(np.uint64), find_runs(tiles)
        is_small = sizes <= _SMALL_TILE
        tile_end = np.repeat(starts + sizes, sizes)
        roots = np.arange(len(bits))
        left_idx = np.flatnonzero(np.repeat(is_small, sizes))
        for offset in range(1, sizes[is_small].max(initial=0)):
            left_idx = left_idx[left_idx + offset < tile_end[left_idx]]
            match_idx = left_idx[
                np.bitwise_count(bits[left_idx] ^ bits[left_idx + offset])
                <= self.radius
            ]
            roots = union_components(roots, match_idx, match_idx + offset)
        for start, size in zip(starts[~is_small], sizes[~is_small], strict=True):
            roots[start : start + size] = start + self._flood(
                bits[start : start + size]
            )
        return roots

    def _flood(self, bits: np.ndarray) -> np.ndarray:
        """Flood-fill each component from its first row. Only unvisited rows are compared, so dense tiles finish early."""
        roots = np.arange(len(bits))
        unvisited = np.arange(len(bits))
        while len(unvisited):
            root, frontier = unvisited[0], [bits[0]]
            unvisited, bits = unvisited[1:], bits[1:]
            while frontier and len(unvisited):
                is_match = np.bitwise_count(bits ^ frontier.pop()) <= self.radius
                if is_match.any():
                    roots[unvisited[is_match]] = root
                    frontier.extend(bits[is_match])
                    unvisited = unvisited[~is_match]
                    bits = bits[~is_match]
        return roots

    def _spanning_links(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["tile"]):
            fingerprints = batch["fingerprint"].to_numpy()
            parents = fingerprints[self.roots(batch["tile"].to_numpy(), fingerprints)]
            has_parent = fingerprints != parents
            yield pa.record_batch(
                {"node": fingerprints[has_parent], "parent": parents[has_parent]}
            )


def _with_representatives(
    docs: DataFrame, simhash: SimHash, without: DataFrame | None
) -> DataFrame:
    """Return each row's key (`doc`), its `fingerprint`, and the key of its component's representative (`keeper`)."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(simhash.fingerprint, texts.cast(pa.large_binary()).to_pylist()),
            pa.int64(),
        )

    fingerprint = make_text_udf(docs.sparkSession, compute_fingerprints, "long")(
        sanitized_text()
    )
    hashed_docs = materialize(
        docs.select(row_join_key().alias("doc"), fingerprint.alias("fingerprint"))
    )
    if without is not None:
        excluded_ids = without.selectExpr("doc_id AS absent")
        hashed_docs = materialize(
            hashed_docs.join(
                excluded_ids, col("doc.doc_id") == col("absent"), "left_anti"
            )
        )
    min_doc_key = F.min(struct(col("doc.doc_id").isNull(), "doc"))
    distinct_hashes = materialize(
        hashed_docs.groupBy("fingerprint").agg(min_doc_key.alias("first"))
    )

    roots = connected_components(simhash.links(distinct_hashes)).toDF(
        "fingerprint", "root"
    )
    with_roots = join_skewed(distinct_hashes, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = with_roots.groupBy("root").agg(
        F.min("first")["doc"].alias("keeper")
    )
    representative_lookup = join_skewed(
        with_roots, representatives, "root", "inner"
    ).select("fingerprint", "keeper")
    return join_skewed(hashed_docs, representative_lookup, "fingerprint", "inner")


def near_duplicate_groups(
    docs: DataFrame, simhash: SimHash = SimHash(), without: DataFrame | None = None
) -> DataFrame:
    """Return doc_id, `fingerprint` and `component_id` (the component's lowest id) for each (doc_id, text) row.

    Rows whose doc_id is in `without` are excluded. Unlike an upfront anti join, this avoids shuffling the text.
    """
    return _with_representatives(docs, simhash, without).selectExpr(
        "doc.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, simhash: SimHash = SimHash(), without: DataFrame | None = None
) -> DataFrame:
    """Keep the lowest-id row of each of the `near_duplicate_groups`, with all its columns. Break ties by hash."""
    key_col = unique_column_name(docs, "doc")
    order_col = unique_column_name(docs, "place")
    representatives = materialize(
        _with_representatives(docs, simhash, without)
        .filter("doc = keeper")
        .select("doc")
        .toDF(key_col)
    )
    candidates = docs.withColumn(key_col, row_join_key()).join(
        representatives, key_col, "left_semi"
    )
    candidates = candidates.withColumn(
        order_col, xxhash64(to_json(struct(col("*")).dropFields("text")))
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(order_col))
    return (
        candidates.withColumn(order_col, row_number)
        .filter(col(order_col) == 1)
        .drop(key_col, order_col)
    )
