"""Exact top-k search by inner product, using dual cover trees.

Queries and data are partitioned into balls around shared centroids, which form the top level of both trees. The
first pass searches the most promising data ball for each query ball, giving every query a k-th best score. The
second pass searches only the ball pairs whose upper bound, derived from the covering radii, reaches the query ball's
lowest k-th score. Each task traverses the trees under those pairs and emits only its top k rows per query.

Edge cases: a row is excluded if its id or vector is null, or if the vector contains a null, NaN or infinity.
Shorter vectors, including empty ones, are zero-padded. Ties are broken by the smaller id. Integer scores that
overflow a long are clamped to its range, and tie with other scores at that limit. Duplicate ids are resolved by
keeping the greatest vector. The result is empty if either input is empty. Other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    desc,
    forall,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from millbook.llm.ball_index import (
    MAX_BALLS,
    BallIndex,
    to_padded_matrix,
    sample_farthest_points,
    iter_stored_trees,
)
from millbook.llm.corpus import compute_block_count
from millbook.llm.cover_tree import (
    DualTreeSearch,
    score_upper_bounds,
    min_score_sentinel,
)
from millbook.llm.tasks import prepare_cluster
from millbook.plans.scratch import materialize

# Maximum vector components per block. A task holds a few copies of a block, at eight bytes per component.
BLOCK_COMPONENTS = 1 << 22
_BALLS_PER_BLOCK = 4
_SAMPLE_PER_BALL = 16


def top_k_search(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    skip_own: bool = True,
    block_rows: int = 32_768,
    leaf_size: int = 256,
) -> DataFrame:
    """Return each query's top `k` matches as (query_id, rank, vec_id, score), with ranks starting at 1.

    Both inputs have columns (vec_id, embedding). `skip_own` excludes the row with the query's own id. If both
    inputs have integer embeddings, scores are exact longs clamped to that type's range; otherwise they are
    doubles. Blocks are limited to roughly `block_rows` rows, or fewer for high-dimensional vectors.
    """
    spark = data.sparkSession
    prepare_cluster(spark)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    element_type = "long" if is_integral else "double"
    (n_queries, query_dim), (n_data, data_dim) = _get_shape(queries), _get_shape(data)
    dim = max(query_dim, data_dim)
    block_rows = rows_per_block(dim, block_rows)
    n_data_blocks = compute_block_count(spark, n_data, block_rows)
    data = materialize(
        _limit_duplicate_vectors(_filter_valid_vectors(data, element_type), k + 1)
    )
    centroids = _fit_centroids(
        data, n_data, dim, min(_BALLS_PER_BLOCK * n_data_blocks, MAX_BALLS)
    )
    query_index = BallIndex.build(
        _filter_valid_vectors(queries, element_type), centroids, block_rows, leaf_size
    )
    data_index = BallIndex.build(
        data, centroids, max(math.ceil(n_data / n_data_blocks), 1), leaf_size
    )

    nonempty_pairs = (query_index.sizes > 0)[:, None] & (data_index.sizes > 0)
    centroid_scores = np.where(data_index.sizes > k, centroids @ centroids.T, -np.inf)
    initial_pairs = nonempty_pairs & (
        np.arange(len(centroids)) == centroid_scores.argmax(axis=1)[:, None]
    )
    initial_df = materialize(
        _select_top_k(
            _searched(query_index, data_index, initial_pairs, k, skip_own, leaf_size), k
        )
    )

    thresholds_df = initial_df.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    query_index = replace(
        query_index,
        rows=materialize(query_index.rows.join(thresholds_df, "vec_id", "left")),
    )
    ball_thresholds = np.zeros(len(centroids))
    min_threshold = F.min(coalesce(col("floor").cast("double"), lit(-np.inf)))
    for ball, threshold in (
        query_index.rows.groupBy("ball").agg(min_threshold).collect()
    ):
        ball_thresholds[ball] = threshold
    remaining_pairs = (
        nonempty_pairs
        & ~initial_pairs
        & (
            score_upper_bounds(query_index.balls, data_index.balls)
            >= ball_thresholds[:, None]
        )
    )
    return _select_top_k(
        initial_df.drop("rank").union(
            _searched(query_index, data_index, remaining_pairs, k, skip_own, leaf_size)
        ),
        k,
    )


def _searched(
    asking: BallIndex,
    offered: BallIndex,
    pairs: np.ndarray,
    k: int,
    skip_own: bool,
    leaf_size: int,
) -> DataFrame:
    """Return the top matches for each (query ball, data ball) pair set in `pairs`. Other rows are not shuffled."""
    dim = asking.balls.centres.shape[1]
    element_type = asking.rows.schema["embedding"].dataType.elementType.simpleString()
    dtype = np.dtype(np.float64 if element_type == "double" else np.int64)

    def search_block_pair(query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, dtype))]
        data_trees = list(iter_stored_trees(data_rows, dim, leaf_size))
        for query_ball, query_tree, rows in iter_stored_trees(
            query_rows, dim, leaf_size
        ):
            thresholds = (
                rows["floor"].fill_null(min_score_sentinel(dtype)).to_numpy()
                if "floor" in rows.column_names
                else None
            )
            candidate_trees = (
                tree
                for data_ball, tree, _ in data_trees
                if pairs[query_ball, data_ball]
            )
            matches += [
                DualTreeSearch(query_tree, tree, k, skip_own, thresholds).run()
                for tree in candidate_trees
            ]
        return pa.table(
            list(map(np.concatenate, zip(*matches, strict=True))),
            ["query_id", "vec_id", "score"],
        )

    query_groups = asking.sent_to(offered, pairs).groupBy("block", "other_block")
    data_groups = offered.sent_to(asking, pairs.T).groupBy("other_block", "block")
    return query_groups.cogroup(data_groups).applyInArrow(
        search_block_pair, f"query_id long, vec_id long, score {element_type}"
    )


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = candidates_df.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k)


def rows_per_block(dim: int, most: int) -> int:
    """Return how many vectors of dimension `dim` fit in a block, clamped between 1 and `most`."""
    return max(1, min(most, BLOCK_COMPONENTS // max(dim, 1)))


def _get_shape(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum vector dimension."""
    n_rows, dim = rows.agg(F.count("*"), F.max(array_size("embedding"))).first()
    return n_rows, dim or 0


def _filter_valid_vectors(rows: DataFrame, element_type: str) -> DataFrame:
    typed_df = rows.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = typed_df.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _limit_duplicate_vectors(data: DataFrame, count: int) -> DataFrame:
    """Keep the `count` smallest ids per distinct vector. The rest lose on ties, so they cannot reach the top k."""
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    return (
        data.withColumn("place", duplicate_rank)
        .filter(col("place") <= count)
        .drop("place")
    )


def _fit_centroids(data: DataFrame, n_rows: int, dim: int, count: int) -> np.ndarray:
    """Select centroids from a sample of at most two blocks. They affect pruning efficiency, but never the results."""
    sample_size = rows_per_block(dim, _SAMPLE_PER_BALL * count)
    sample_df = data.filter(
        pmod(xxhash64("vec_id"), lit(max(math.ceil(n_rows / sample_size), 1))) == 0
    ).limit(2 * sample_size)
    return sample_farthest_points(
        to_padded_matrix(sample_df.toArrow().sort_by("vec_id")["embedding"], dim), count
    )
