"""Approximate nearest neighbour search within a tile, using an inverted file (IVF) index to prune most cells."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelspark.functions.kernels.arrays import TopKRanking, iter_row_chunks, to_matrix
from reelspark.functions.kernels.search import filter_by_role

# Number of k-means iterations, and number of top-ranked cells probed first to seed a query's results.
KMEANS_ITERATIONS = 5
INITIAL_PROBE_CELLS = 3
# Maximum number of score estimates (one per query and cell) held in memory at once.
ESTIMATE_BATCH_SIZE = 1 << 22
# Maximum number of dot products ranked at once. Similar queries all probe the same, possibly large, cell first.
CANDIDATE_BATCH_SIZE = 1 << 18


def assign_cells(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Assign each of n non-zero vectors to a cell using spherical k-means with k = 2 * isqrt(n)."""
    unit_vectors = _normalize_rows(vectors).astype(np.float32)
    centroids = unit_vectors[
        np.random.default_rng(seed).permutation(len(unit_vectors))[
            : 2 * math.isqrt(len(unit_vectors))
        ]
    ]
    for _ in range(KMEANS_ITERATIONS):
        nearest = [
            (unit_vectors[rows] @ centroids.T).argmax(axis=1)
            for rows in iter_row_chunks(len(unit_vectors), len(centroids))
        ]
        labels = np.unique(np.concatenate(nearest), return_inverse=True)[1]
        centroids = _normalize_rows(_compute_centroids(unit_vectors, labels)).astype(
            np.float32
        )
    return labels


class CellIndex:
    """IVF index of non-zero vectors labelled by :func:`assign_cells`. ``n_compared`` counts dot products computed."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._labels = labels
        self._members = np.split(
            np.argsort(labels, kind="stable"), np.cumsum(np.bincount(labels))[:-1]
        )
        self.n_compared = 0

    def close_to(
        self, queries: np.ndarray, min_sim: float, caution: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query rows, ids and cosine similarities of matches above ``min_sim``, compared at nine decimals.

        A query probes a cell if its similarity to the centroid is at least that expected for a neighbour
        of the average member, minus ``caution`` standard deviations. It also probes every cell whose
        centroid is at least as similar to it as to the cell's farthest member.
        """
        unit_vectors = _normalize_rows(self._vectors)
        queries = _normalize_rows(queries)
        centroids = _normalize_rows(_compute_centroids(unit_vectors, self._labels))
        centroid_sims = np.einsum("ij,ij->i", unit_vectors, centroids[self._labels])
        mean_sims, lowest_sims = (
            np.array([agg(centroid_sims[rows]) for rows in self._members])
            for agg in (np.mean, np.min)
        )
        stddev = np.sqrt(
            np.maximum((1 - min_sim**2) * (1 - mean_sims**2), 0) / unit_vectors.shape[1]
        )
        thresholds = (
            np.minimum(min_sim * mean_sims - caution * stddev, lowest_sims) - 1e-9
        )
        for chunk in self._chunks(queries):
            probe_masks = centroids @ queries[chunk].T >= thresholds[:, None]
            for members, probe_mask in zip(self._members, probe_masks):
                sims = self._products(queries[chunk[probe_mask]], unit_vectors[members])
                row, column = np.nonzero(sims.round(9) > min_sim)
                yield chunk[probe_mask][row], self._ids[members[column]], np.minimum(
                    sims[row, column], 1.0
                )

    def best_for(self, queries: np.ndarray, k: int, caution: float) -> TopKRanking:
        """Return the approximate top ``k`` positive dot products for each query. Unfilled slots score 0.

        A query probes a cell if its current k-th score exceeds the cell's expected maximum by no more
        than ``caution`` standard deviations, as estimated from the cell's centroid, radius and size.
        """
        centroids = _compute_centroids(self._vectors, self._labels)
        squared_distances, covariance = self._scatter(centroids)
        sizes = np.bincount(self._labels)
        margins = np.sqrt(np.bincount(self._labels, squared_distances) / sizes) * (
            np.sqrt(np.log(sizes)) + caution
        )
        top_k = TopKRanking(
            np.zeros((len(queries), k)), np.zeros((len(queries), k), np.int64)
        )
        for chunk in self._chunks(queries):
            stddev = np.sqrt(
                np.maximum(
                    np.einsum("ij,ij->i", queries[chunk] @ covariance, queries[chunk]),
                    0,
                )
            )
            estimates = centroids @ queries[chunk].T + np.outer(margins, stddev)
            cutoff = max(len(estimates) - INITIAL_PROBE_CELLS, 0)
            initial_probes = (
                estimates >= np.partition(estimates, cutoff, axis=0)[cutoff]
            )
            for probe_masks in (initial_probes, ~initial_probes):
                for members, estimate, probe_mask in zip(
                    self._members, estimates, probe_masks
                ):
                    query_rows = chunk[
                        probe_mask & (estimate >= top_k.scores[chunk, -1])
                    ]
                    vectors = self._vectors[members]
                    for batch in iter_row_chunks(
                        len(query_rows), len(members), CANDIDATE_BATCH_SIZE
                    ):
                        rows = query_rows[batch]
                        products = self._products(queries[rows], vectors)
                        row, column = np.nonzero(
                            (products >= top_k.scores[rows, -1:]) & (products > 0)
                        )
                        top_k.offer(
                            rows[row], products[row, column], self._ids[members[column]]
                        )
        return top_k

    def _scatter(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's squared distance to its centroid, and the trace-normalized residual covariance."""
        residuals = centroids[self._labels]
        residuals -= self._vectors
        squared_distances = np.einsum("ij,ij->i", residuals, residuals)
        return squared_distances, residuals.T @ residuals / (
            squared_distances.sum() or 1.0
        )

    def _chunks(self, queries: np.ndarray) -> list[np.ndarray]:
        self.n_compared += len(queries) * len(self._members)
        return np.array_split(
            np.arange(len(queries)),
            math.ceil(len(queries) * len(self._members) / ESTIMATE_BATCH_SIZE),
        )

    def _products(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        self.n_compared += len(queries) * len(vectors)
        return queries @ vectors.T


def probed_pairs(
    tile: pa.Table, min_sim: float, caution: float
) -> Iterator[pa.RecordBatch]:
    """Yield the similar pairs found between a tile's 'row' and 'column' vectors, excluding self-matches."""
    for ids, queries, index in _split_tile(tile):
        for rows, neighbour_ids, sims in index.close_to(queries, min_sim, caution):
            if (not_self := ids[rows] != neighbour_ids).any():
                yield pa.record_batch(
                    {
                        "mid": ids[rows[not_self]],
                        "sim_mid": neighbour_ids[not_self],
                        "sim": sims[not_self],
                    }
                )


def probed_products(tile: pa.Table, k: int, caution: float) -> Iterator[pa.RecordBatch]:
    """Yield the approximate top ``k`` 'column' vectors by dot product for each 'row' vector in a tile."""
    for ids, queries, index in _split_tile(tile):
        scores, movie_ids = index.best_for(queries, k, caution)
        is_filled = scores > 0
        yield pa.record_batch(
            {
                "uid": ids[is_filled.nonzero()[0]],
                "mid": movie_ids[is_filled],
                "score": scores[is_filled],
            }
        )


def _split_tile(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, CellIndex]]:
    """Yield the 'row' ids and vectors with an index of the 'column' vectors, or nothing if either side is empty."""
    rows = filter_by_role(tile, "row")
    columns = filter_by_role(tile, "column")
    if rows.num_rows and columns.num_rows:
        index = CellIndex(
            np.asarray(columns["id"]),
            to_matrix(columns["features"]),
            np.asarray(columns["other"]),
        )
        yield np.asarray(rows["id"]), to_matrix(rows["features"]), index


def _compute_centroids(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (
        np.stack([np.bincount(labels, column) for column in vectors.T], axis=1)
        / np.bincount(labels)[:, None]
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
