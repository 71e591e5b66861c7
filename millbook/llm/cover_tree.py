"""Cover trees and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from millbook.llm.arrays import slice_by_size, concat_ranges

# Scales are powers of this base. The standard base of 2 degenerates to a single flat level in high dimensions.
SCALE_BASE = 1.3
# Bounds are widened by this fraction of the squared norms so that rounding error never prunes a tie.
_ROUNDING_MARGIN = 1e-6


class Balls(NamedTuple):
    """Bounding balls of point sets, each described by its centre, covering radius and largest point norm."""

    centres: np.ndarray
    radii: np.ndarray
    largest_norms: np.ndarray


def score_upper_bounds(queries: Balls, data: Balls) -> np.ndarray:
    """Return an upper bound on the inner product between points for each (query ball, data ball) pair."""
    q_norm = np.linalg.norm(queries.centres, axis=1)[:, None]
    d_norm = np.linalg.norm(data.centres, axis=1)
    q_radius = queries.radii[:, None]
    centre_products = queries.centres @ data.centres.T
    product_bound = (
        centre_products + q_radius * d_norm + data.radii * (q_norm + q_radius)
    )
    # 2<q, d> = |q|^2 + |d|^2 - |q - d|^2 gives a second bound, which is tighter when the norms are similar.
    centre_distance = np.sqrt(
        np.maximum(q_norm**2 + d_norm**2 - 2 * centre_products, 0)
    )
    min_distance = np.maximum(centre_distance - q_radius - data.radii, 0)
    squared_norms = queries.largest_norms[:, None] ** 2 + data.largest_norms**2
    return (
        np.minimum(product_bound, (squared_norms - min_distance**2) / 2)
        + _ROUNDING_MARGIN * squared_norms
    )


class CoverTree:
    """A hierarchy of balls, each centred on one of its own points.

    A node's children cover its points at the next smaller scale, their centres are further apart than that
    scale, and the first child shares its parent's centre. Nodes with at most `leaf_size` points are not split.
    Nodes are indices into the arrays below, with the root at 0. Each node's points are stored contiguously.
    To skip construction, pass the `nodes` of a previously built tree along with its points in tree order.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        leaf_size: int,
        nodes: np.ndarray | None = None,
    ) -> None:
        if nodes is None:
            order, nodes = _build_tree(vectors.astype(np.float64), leaf_size)
            ids, vectors = ids[order], vectors[order]
        self.leaf_size, self.nodes = leaf_size, nodes
        self.ids = ids
        self.vectors = vectors
        self.points = vectors.astype(np.float64)
        self.start, self.size, first_children = nodes[:, :3].T.astype(np.int64)
        self.radius = nodes[:, 3]
        self._first_child = np.append(first_children, len(nodes))
        self.norms = np.linalg.norm(self.points, axis=1)
        self.largest_norm = self.reduce(np.maximum, self.norms, np.arange(len(nodes)))

    def balls(self, nodes: np.ndarray) -> Balls:
        return Balls(
            self.points[self.start[nodes]], self.radius[nodes], self.largest_norm[nodes]
        )

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.start[nodes], self.size[nodes])

    def reduce(
        self, function: np.ufunc, values: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Reduce the `values` of each node's points with `function`."""
        return function.reduceat(
            values[self.members(nodes)], np.cumsum(self.size[nodes]) - self.size[nodes]
        )

    def divide(self, node: int) -> list[np.ndarray]:
        """Return the node's children, batching small siblings so that one NumPy call processes them together."""
        children = np.arange(self._first_child[node], self._first_child[node + 1])
        return [
            children[batch_slice]
            for batch_slice in slice_by_size(self.size[children], self.leaf_size)
        ]


def _build_tree(points: np.ndarray, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the point indices in tree order, and each node's start, size, first child and radius."""
    order = np.arange(len(points))
    starts = [0]
    sizes = [len(points)]
    radii = []
    first_children = []
    # The lists grow during iteration as nodes are split. A node's centre is always its first point.
    for start, size in zip(starts, sizes, strict=True):
        first_children.append(len(starts))
        members = order[start : start + size]
        centred = points[members] - points[members[0]]
        radii.append(math.sqrt(np.einsum("ij,ij->i", centred, centred).max()))
        if size > leaf_size:
            children = (
                _greedy_cover(centred, radii[-1])
                if radii[-1]
                else np.array_split(np.arange(size), 2)
            )
            order[start : start + size] = members[np.concatenate(children)]
            for child in children:
                starts.append(start)
                sizes.append(len(child))
                start += len(child)
    return order, np.column_stack((starts, sizes, first_children, radii))


def _greedy_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily cover the points with balls of the largest scale below `radius`. Each ball lists its centre first."""
    scale = SCALE_BASE ** (math.ceil(math.log(radius, SCALE_BASE) - 1e-9) - 1)
    remaining = np.arange(len(points))
    sq_norms = np.einsum("ij,ij->i", points, points)
    balls = []
    while len(remaining):
        # One matrix product gives the distances from the next batch of candidate centres to all uncovered points.
        in_range = (
            sq_norms[remaining[:64], None]
            + sq_norms[remaining]
            - 2 * points[remaining[:64]] @ points[remaining].T
            <= scale * scale
        )
        uncovered = np.ones(len(remaining), bool)
        for candidate, in_ball in enumerate(in_range):
            if uncovered[candidate]:
                in_ball[candidate] = True
                balls.append(remaining[in_ball & uncovered])
                uncovered &= ~in_ball
        remaining = remaining[uncovered]
    return balls


def min_score_sentinel(kind: np.dtype) -> float:
    """Return a sentinel lower than every valid score of the given dtype."""
    return -np.inf if kind == np.float64 else np.iinfo(np.int64).min


class DualTreeSearch:
    """Find each query's top `k` inner products by traversing a query tree and a data tree together.

    A pair of nodes is pruned if the covering radii show that no score between them can reach the lowest k-th
    score among the node's queries. Ties go to the smaller id. `skip_own` excludes matches with the query's own id.
    `min_scores` holds, in query tree order, each query's k-th score from another search, or `min_score_sentinel`.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        skip_own: bool,
        min_scores: np.ndarray | None = None,
    ) -> None:
        self._queries = queries
        self._data = data
        self._k = k
        self._skip_own = skip_own
        kind = np.result_type(queries.vectors, data.vectors)
        self._no_score = min_score_sentinel(kind)
        min_scores = (
            np.full(len(queries.ids), self._no_score, kind)
            if min_scores is None
            else min_scores
        )
        # Initialize empty slots just below the minimum score so that candidates tied with it are still accepted.
        self._empty = (
            np.nextafter(min_scores, -np.inf)
            if kind == np.float64
            else min_scores - (min_scores > self._no_score)
        )
        self._scores = np.repeat(self._empty[:, None], k, axis=1)
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self.pairs_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, matched ids and scores, with up to `k` entries per query in descending score order."""
        queries, data = self._queries, self._data
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            query_nodes, data_nodes = stack.pop()
            min_kth_scores = queries.reduce(
                np.minimum, self._scores[:, -1], query_nodes
            )
            is_candidate = (
                score_upper_bounds(queries.balls(query_nodes), data.balls(data_nodes))
                >= min_kth_scores[:, None]
            )
            query_nodes, data_nodes = (
                query_nodes[is_candidate.any(axis=1)],
                data_nodes[is_candidate.any(axis=0)],
            )
            if not len(query_nodes):
                continue
            # Only a single-node batch can exceed the leaf size. Split the node with the larger radius.
            query_radius = (
                queries.radius[query_nodes[0]]
                if queries.size[query_nodes[0]] > queries.leaf_size
                else -1
            )
            data_radius = (
                data.radius[data_nodes[0]]
                if data.size[data_nodes[0]] > data.leaf_size
                else -1
            )
            if query_radius < 0 and data_radius < 0:
                self._score(queries.members(query_nodes), data.members(data_nodes))
            elif query_radius >= data_radius:
                stack += [
                    (batch, data_nodes) for batch in queries.divide(query_nodes[0])
                ]
            else:
                stack += [
                    (query_nodes, batch)
                    for batch in self._most_promising_last(
                        query_nodes, data.divide(data_nodes[0])
                    )
                ]
        is_filled = self._scores > self._empty[:, None]
        return (
            queries.ids[np.nonzero(is_filled)[0]],
            self._ids[is_filled],
            self._scores[is_filled],
        )

    def _most_promising_last(
        self, query_nodes: np.ndarray, batches: list[np.ndarray]
    ) -> list[np.ndarray]:
        centres = self._data.points[self._data.start[[batch[0] for batch in batches]]]
        return [
            batches[i]
            for i in np.argsort(
                centres @ self._queries.points[self._queries.start[query_nodes[0]]]
            )
        ]

    def _products(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        # Integer products are exact, and much faster, in float64 as long as they stay well below 2^53.
        product_bound = (
            self._queries.norms[rows].max() * self._data.norms[columns].max()
        )
        if self._scores.dtype == np.float64 or product_bound < 2**52:
            return (self._queries.points[rows] @ self._data.points[columns].T).astype(
                self._scores.dtype
            )
        exact_products = (
            self._queries.vectors[rows].astype(object)
            @ self._data.vectors[columns].astype(object).T
        )
        return np.clip(
            exact_products, self._no_score + 1, -(self._no_score + 1)
        ).astype(np.int64)

    def _score(self, rows: np.ndarray, columns: np.ndarray) -> None:
        scores = self._products(rows, columns)
        ids = self._data.ids[columns]
        k = self._k
        self.pairs_scored += scores.size
        if self._skip_own:
            scores[self._queries.ids[rows, None] == ids] = self._no_score
        thresholds = self._scores[rows, -1]
        if len(columns) > k and (thresholds == self._no_score).any():
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero(scores >= thresholds[:, None])

        query_indices = np.concatenate((np.repeat(np.arange(len(rows)), k), row))
        scores = np.concatenate((self._scores[rows].ravel(), scores[row, column]))
        ids = np.concatenate((self._ids[rows].ravel(), ids[column]))
        order = np.lexsort((~ids, scores, query_indices))
        top_k = order[np.cumsum(np.bincount(query_indices))[:, None] - 1 - np.arange(k)]
        self._scores[rows], self._ids[rows] = scores[top_k], ids[top_k]
