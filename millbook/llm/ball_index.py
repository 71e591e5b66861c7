"""The top level of a distributed cover tree.

Sampled centres partition the vectors into balls. Small balls share a block and large ones are hash-partitioned across
several, so every block fits in one task. The vectors of each (ball, block) pair form a cover tree, which is built once.
Only a few statistics per ball are collected to the driver, and there are at most `MAX_BALLS` balls.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
)
from pyspark.sql.types import StructType

from millbook.llm.arrays import slice_by_size, find_runs
from millbook.llm.cover_tree import Balls, CoverTree
from millbook.plans.scratch import materialize

MAX_BALLS = 1024
_ROW_BATCH_SIZE = 1024


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `dim` columns."""
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim), components.dtype)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        components
    )
    return matrix


def sample_farthest_points(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` points by farthest-point sampling. Like a cover tree level, they cover the other points."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    points = sample.astype(np.float64)
    selected = []
    distances = np.full(len(sample), np.inf)
    while len(selected) < count and distances.max() > 0:
        selected.append(distances.argmax())
        distances = np.minimum(
            distances, np.linalg.norm(points - points[selected[-1]], axis=1)
        )
    return points[selected]


@dataclass(frozen=True)
class BallIndex:
    """A vector index partitioned by ball and block.

    `rows` has vec_id, embedding, `ball`, `block` and `position` within the tree. Each tree's first row stores its
    serialized `nodes`. For each ball, `sizes` holds its row count and `blocks` holds its first and last block ID.
    """

    rows: DataFrame
    balls: Balls
    sizes: np.ndarray
    blocks: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        centres: np.ndarray,
        rows_per_block: int,
        leaf_size: int,
    ) -> BallIndex:
        """Build the index from (vec_id, embedding) rows. IDs must be unique."""
        dim = centres.shape[1]

        def assign_nearest_centre(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _ROW_BATCH_SIZE):
                    points = to_padded_matrix(
                        batch.slice(start, _ROW_BATCH_SIZE), dim
                    ).astype(np.float64)
                    ball_ids = (
                        (centres**2).sum(axis=1) - 2 * points @ centres.T
                    ).argmin(axis=1)
                    norms = np.linalg.norm(
                        points - centres[ball_ids], axis=1
                    ), np.linalg.norm(points, axis=1)
                    yield pa.StructArray.from_arrays(
                        [ball_ids, *norms], ["ball", "distance", "norm"]
                    )

        def build_tree(rows: pa.Table) -> pa.Table:
            tree = CoverTree(
                np.arange(len(rows)),
                to_padded_matrix(rows["embedding"], dim),
                leaf_size,
            )
            nodes = pa.array([tree.nodes.tobytes(), *[None] * (len(rows) - 1)])
            return (
                rows.take(tree.ids)
                .append_column("position", [np.arange(len(rows))])
                .append_column("nodes", nodes)
            )

        assign_udf = arrow_udf(
            assign_nearest_centre, "ball long, distance double, norm double"
        ).asNondeterministic()
        assigned = materialize(
            vectors.withColumn("place", assign_udf("embedding")).select(
                "vec_id", "embedding", "place.*"
            )
        )
        ball_stats = np.zeros((len(centres), 3))
        for ball, *values in (
            assigned.groupBy("ball")
            .agg(F.count("*"), F.max("distance"), F.max("norm"))
            .collect()
        ):
            ball_stats[ball] = values
        sizes = ball_stats[:, 0].astype(np.int64)
        blocks = np.zeros((len(centres), 2), np.int64)
        next_block = 0
        for ball_slice in slice_by_size(sizes, rows_per_block):
            n_blocks = max(math.ceil(sizes[ball_slice].sum() / rows_per_block), 1)
            blocks[ball_slice], next_block = (
                next_block,
                next_block + n_blocks - 1,
            ), next_block + n_blocks

        first, last = (
            get(lit(column.tolist()), col("ball").cast("int")) for column in blocks.T
        )
        partitioned = assigned.select(
            "vec_id",
            "embedding",
            "ball",
            (first + pmod(F.hash("vec_id"), last - first + 1)),
        )
        partitioned = partitioned.toDF("vec_id", "embedding", "ball", "block")
        schema = StructType(
            [*partitioned.schema, *StructType.fromDDL("position long, nodes binary")]
        )
        rows = materialize(
            partitioned.groupBy("ball", "block").applyInArrow(build_tree, schema)
        )
        return cls(
            rows, Balls(centres, ball_stats[:, 1], ball_stats[:, 2]), sizes, blocks
        )

    def sent_to(self, other: BallIndex, candidate_mask: np.ndarray) -> DataFrame:
        """Replicate each row to every `other_block` holding a ball that `candidate_mask` pairs with the row's ball."""
        spans = [
            np.unique(other.blocks[row], axis=0).tolist() for row in candidate_mask
        ]
        spans = pa.array(spans, pa.list_(pa.list_(pa.int32())))
        routes = self.rows.sparkSession.createDataFrame(
            pa.table({"ball": np.arange(len(candidate_mask)), "spans": spans})
        )
        routed = (
            self.rows.join(broadcast(routes), "ball")
            .withColumn("span", explode("spans"))
            .drop("spans")
        )
        return routed.withColumn(
            "other_block", expr("explode(sequence(span[0], span[1]))")
        ).drop("span")


def iter_stored_trees(
    block: pa.Table, dim: int, leaf_size: int
) -> Iterator[tuple[int, CoverTree, pa.Table]]:
    """Yield (ball ID, deserialized tree, rows in tree order) for each ball in a block."""
    block = block.sort_by([("ball", "ascending"), ("position", "ascending")])
    for start, length in zip(*find_runs(block["ball"].to_numpy()), strict=True):
        rows = block.slice(start, length)
        nodes = np.frombuffer(rows["nodes"][0].as_py()).reshape(-1, 4)
        tree = CoverTree(
            rows["vec_id"].to_numpy(),
            to_padded_matrix(rows["embedding"], dim),
            leaf_size,
            nodes,
        )
        yield rows["ball"][0].as_py(), tree, rows
