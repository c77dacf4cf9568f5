"""A KD-tree for maximum inner product search over the integer vectors of one shard."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A minimal bounding box with either two children or, in a leaf, its points' row indices."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple[Node, ...]
    rows: np.ndarray | None


def build_tree(
    points: np.ndarray, leaf_size: int, rows: np.ndarray | None = None
) -> Node:
    """Recursively split points at the median of their widest dimension until they fit in leaves."""
    rows = np.arange(len(points)) if rows is None else rows
    node_points = points[rows]
    low = node_points.min(axis=0)
    high = node_points.max(axis=0)
    if len(rows) <= leaf_size:
        return Node(low, high, (), rows)
    sorted_rows = rows[np.argsort(node_points[:, np.argmax(high - low)], kind="stable")]
    children = tuple(
        build_tree(points, leaf_size, half) for half in np.array_split(sorted_rows, 2)
    )
    return Node(low, high, children, None)


class TreeSearch:
    """Finds the top ``k`` points for each query in a batch, using a shared tree traversal.

    Ties are broken by lowest row index. Each score and row are packed into a single sort key,
    ``score * n_points + (n_points - 1 - row)``, which the arrays' dtype must represent exactly.

    Attributes:
        scored: Number of query-point pairs that were not pruned by a bounding box.
    """

    def __init__(
        self,
        points: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        self_rows: np.ndarray,
    ) -> None:
        """Exclude hits below ``min_scores`` and each query's own row (``self_rows``, -1 if none)."""
        self._points = points
        self._queries = queries
        self._own = self_rows
        self._k = k
        self._rising = np.maximum(queries, 0)
        self._falling = np.minimum(queries, 0)
        self._best = np.full((len(queries), k), -np.inf, points.dtype)
        self._needed = min_scores * len(points)
        self._first_leaf = np.full(len(queries), -1)
        self.scored = 0

    def run(self, root: Node) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, row index and score of every hit."""
        all_query_ids = np.arange(len(self._queries))
        self._descend(root, all_query_ids)
        # Best-first search: expand the node with the highest bound, for queries it can still improve.
        frontier = [(0, 0, root, all_query_ids, self._bounds(root, all_query_ids))]
        n_pushed = 0
        while frontier:
            _, _, node, query_ids, bounds = heapq.heappop(frontier)
            query_ids = query_ids[bounds >= self._needed[query_ids]]
            if not len(query_ids):
                continue
            if not node.halves:
                self._scan(node, query_ids[self._first_leaf[query_ids] != node.rows[0]])
            for child in node.halves:
                bounds = self._bounds(child, query_ids)
                n_pushed += 1
                heapq.heappush(
                    frontier, (-bounds.max(), n_pushed, child, query_ids, bounds)
                )
        is_hit = self._best > -np.inf
        sort_keys = self._best[is_hit]
        n_points = len(self._points)
        rows = n_points - 1 - sort_keys % n_points
        scores = sort_keys // n_points
        return np.nonzero(is_hit)[0], rows.astype(np.int64), scores.astype(np.int64)

    def _descend(self, node: Node, query_ids: np.ndarray) -> None:
        """Scan each query's most promising leaf first to get a kth-best score for pruning."""
        if not node.halves:
            self._first_leaf[query_ids] = node.rows[0]
            self._scan(node, query_ids)
        elif len(query_ids):
            left, right = node.halves
            goes_left = self._bounds(left, query_ids) >= self._bounds(right, query_ids)
            self._descend(left, query_ids[goes_left])
            self._descend(right, query_ids[~goes_left])

    def _bounds(self, node: Node, query_ids: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on the sort key, from the bounding box's best corner."""
        max_scores = (
            self._rising[query_ids] @ node.high + self._falling[query_ids] @ node.low
        )
        return (max_scores + 1) * len(self._points) - 1

    def _scan(self, leaf: Node, query_ids: np.ndarray) -> None:
        n_points = len(self._points)
        sort_keys = self._queries[query_ids] @ self._points[leaf.rows].T * n_points + (
            n_points - 1 - leaf.rows
        )
        self.scored += sort_keys.size
        is_candidate = (sort_keys >= self._needed[query_ids, None]) & (
            leaf.rows != self._own[query_ids, None]
        )
        has_candidate = is_candidate.any(axis=1)
        query_ids = query_ids[has_candidate]
        sort_keys = np.where(
            is_candidate[has_candidate], sort_keys[has_candidate], -np.inf
        )
        top_k = np.partition(np.hstack([self._best[query_ids], sort_keys]), -self._k)[
            :, -self._k :
        ]
        self._best[query_ids] = top_k
        self._needed[query_ids] = np.maximum(self._needed[query_ids], top_k[:, 0])
