"""Exact nearest-neighbor search with a KD-tree over one shard of vectors, stored as one row per node.

The children of node n are 2n + 1 and 2n + 2. Higher scores are better, so distances are negated.
Integer vectors are scored with integer arithmetic.
"""

import numpy as np
import pyarrow as pa

from reelspark.functions.kernels.arrays import (
    TopKRanking,
    iter_row_chunks,
    to_list_array,
    to_matrix,
)
from reelspark.llm.kernels.texts import lengths_to_bounds

# Maximum number of score bounds (one per query and node) held in memory at once.
FRONTIER_CELLS = 1 << 22


def worst_score(dtype: np.dtype) -> float:
    """Return a sentinel score lower than that of any point."""
    return -np.iinfo(dtype).max if np.issubdtype(dtype, np.integer) else -np.inf


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> pa.Table:
    """Build a KD-tree by splitting at the median of the widest axis until leaves hold at most ``leaf_size`` points.

    Each node stores the tight bounding box and minimum id of its points. Only leaves store the points.
    """
    rows_by_node, lows, highs = [np.arange(len(ids))], [], []
    n_internal = (1 << ((len(ids) - 1) // leaf_size).bit_length()) - 1
    for node in range(2 * n_internal + 1):
        rows = rows_by_node[node]
        node_points = points[rows]
        lows.append(node_points.min(axis=0))
        highs.append(node_points.max(axis=0))
        if node < n_internal:
            axis = np.argmax(highs[node] - lows[node])
            rows_by_node += np.array_split(
                rows[np.lexsort((ids[rows], node_points[:, axis]))], 2
            )
    leaf_rows = np.concatenate(rows_by_node[n_internal:])
    offsets = lengths_to_bounds(
        [0] * n_internal + [len(rows) for rows in rows_by_node[n_internal:]]
    ).astype(np.int32)
    return pa.table(
        {
            "node": np.arange(len(rows_by_node), dtype=np.int32),
            "low": to_list_array(np.array(lows)),
            "high": to_list_array(np.array(highs)),
            "lowest_id": np.array([ids[rows].min() for rows in rows_by_node]),
            "ids": pa.ListArray.from_arrays(offsets, ids[leaf_rows]),
            "points": pa.ListArray.from_arrays(
                offsets * points.shape[1], points[leaf_rows].ravel()
            ),
        }
    )


class KdTree:
    """Searches the output of :func:`build_tree` by inner product or Euclidean distance."""

    def __init__(self, nodes: pa.Table, euclidean: bool) -> None:
        nodes = nodes.sort_by("node")
        self._euclidean = euclidean
        self._lows = to_matrix(nodes["low"], None)
        self._highs = to_matrix(nodes["high"], None)
        self._lowest_ids = np.asarray(nodes["lowest_id"])
        self._ids = [np.asarray(ids.values) for ids in nodes["ids"]]
        self._points = [
            np.asarray(points.values).reshape(-1, self._lows.shape[1])
            for points in nodes["points"]
        ]
        self.leaves_read = 0

    def improve(
        self,
        results: TopKRanking,
        queries: np.ndarray,
        query_ids: np.ndarray | None = None,
    ) -> None:
        """Update ``results`` with points that outrank each query's k-th result, excluding self-matches by id."""
        batch_size = max(FRONTIER_CELLS // len(self._ids), 1)
        for start in range(0, len(queries), batch_size):
            self._traverse(
                results,
                queries,
                np.arange(start, min(start + batch_size, len(queries))),
                query_ids,
            )

    def _traverse(
        self,
        results: TopKRanking,
        queries: np.ndarray,
        query_rows: np.ndarray,
        query_ids: np.ndarray | None,
    ) -> None:
        """Run a best-first search for each query until no node's upper bound can improve on its k-th result.

        Queries advance in lockstep so that those visiting the same node share one matrix product.
        """
        sentinel = worst_score(queries.dtype)
        frontier = np.full((len(query_rows), len(self._ids)), sentinel)
        frontier[:, 0] = self._bounds(queries[query_rows], 0)
        while len(query_rows):
            rows = np.arange(len(query_rows))
            nodes = frontier.argmax(axis=1)
            bounds = frontier[rows, nodes]
            kth_scores = results.scores[query_rows, -1]
            frontier[rows, nodes] = sentinel
            active = (bounds > sentinel) & (bounds >= kth_scores)
            can_improve = active & (
                (bounds > kth_scores)
                | (self._lowest_ids[nodes] < results.ids[query_rows, -1])
            )
            for node in np.unique(nodes[can_improve]).tolist():
                rows_at_node = np.flatnonzero(can_improve & (nodes == node))
                if len(self._ids[node]):
                    self._read_leaf(
                        results, queries, query_rows[rows_at_node], node, query_ids
                    )
                    continue
                for child in (2 * node + 1, 2 * node + 2):
                    frontier[rows_at_node, child] = self._bounds(
                        queries[query_rows[rows_at_node]], child
                    )
            if not active.all():
                query_rows = query_rows[active]
                frontier = frontier[active]

    def _read_leaf(
        self,
        results: TopKRanking,
        queries: np.ndarray,
        query_rows: np.ndarray,
        leaf: int,
        query_ids: np.ndarray | None,
    ) -> None:
        """Estimate scores with a matrix product, then exactly rescore those that reach the top k within rounding error."""
        self.leaves_read += len(query_rows)
        points = self._points[leaf].astype(np.float64)
        point_sq_norms = np.einsum("ij,ij->i", points, points)
        for chunk in iter_row_chunks(len(query_rows), len(points)):
            query_batch = queries[query_rows[chunk]].astype(np.float64)
            query_sq_norms = np.einsum("ij,ij->i", query_batch, query_batch)[:, None]
            estimates = query_batch @ points.T
            if self._euclidean:
                estimates = 2 * estimates - query_sq_norms - point_sq_norms
            tolerance = (
                (query_sq_norms + point_sq_norms.max())
                * (points.shape[1] + 4)
                * 2.0**-50
            )
            rows, candidates = np.nonzero(
                estimates >= results.scores[query_rows[chunk], -1:] - tolerance
            )
            rows, ids, scores = (
                query_rows[chunk][rows],
                self._ids[leaf][candidates],
                np.empty(len(rows), queries.dtype),
            )
            for pair_chunk in iter_row_chunks(len(rows), points.shape[1]):
                scores[pair_chunk] = self._scores(
                    queries[rows[pair_chunk]],
                    self._points[leaf][candidates[pair_chunk]],
                )
            not_self = slice(None) if query_ids is None else ids != query_ids[rows]
            results.offer(rows[not_self], scores[not_self], ids[not_self])

    def _bounds(self, queries: np.ndarray, node: int) -> np.ndarray:
        """Return each query's maximum score over the bounding box. Rounding matches point scores, so none exceeds it."""
        low, high = self._lows[node], self._highs[node]
        return self._scores(
            queries,
            (
                queries.clip(low, high)
                if self._euclidean
                else np.where(queries > 0, high, low)
            ),
        )

    def _scores(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        if self._euclidean:
            diffs = points - queries
            return -np.einsum("ij,ij->i", diffs, diffs)
        return np.einsum("ij,ij->i", points, queries)
