"""Conversions between Arrow vector columns and NumPy matrices, and batched vector products."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of float64 values in an intermediate matrix.
CHUNK_CELLS = 1 << 20


class TopKRanking(NamedTuple):
    """Running top-k ``scores`` and their ``ids``, one row per query, sorted by score descending, then id ascending."""

    scores: np.ndarray
    ids: np.ndarray

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate scores and ids into the queries indexed by ``rows``, keeping each top k in place."""
        if not len(rows):
            return
        updated_rows = np.unique(rows)
        k = self.scores.shape[1]
        rows = np.concatenate([updated_rows.repeat(k), rows])
        scores, ids = (
            np.concatenate([old[updated_rows].ravel(), new])
            for old, new in zip(self, (scores, ids))
        )
        order = np.lexsort((ids, -scores, rows))
        top_indices = order[
            rows[order].searchsorted(updated_rows)[:, None] + np.arange(k)
        ]
        self.scores[updated_rows], self.ids[updated_rows] = (
            scores[top_indices],
            ids[top_indices],
        )


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to matrix rows. ``dtype=None`` keeps the input type."""
    return np.asarray(pc.list_flatten(vectors), dtype=dtype).reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to an Arrow binary array, which Spark transfers several times faster than lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())],
    )


def index_of(ids: pa.ChunkedArray, lookup_ids: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each id in ``lookup_ids``, or -1 if it is missing."""
    return np.asarray(pc.index_in(ids, lookup_ids.combine_chunks()).fill_null(-1))


def iter_row_chunks(
    n_rows: int, values_per_row: int, max_values: int = CHUNK_CELLS
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_values`` values each, but always at least one row."""
    step = max(max_values // max(values_per_row, 1), 1)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def row_dots(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute row-wise dot products, returning null where either vector is null. Dimensions may vary by row."""
    is_valid = np.asarray(pc.and_(left.is_valid(), right.is_valid()))
    dims = np.asarray(pc.list_value_length(left).fill_null(0))
    dots = np.zeros(len(left))
    for dim in np.unique(dims[is_valid]):
        row_mask = is_valid & (dims == dim)
        dots[row_mask] = np.einsum(
            "ij,ij->i",
            to_matrix(left.filter(row_mask)),
            to_matrix(right.filter(row_mask)),
        )
    return pa.array(dots, mask=~is_valid)


def gram_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix (sum of outer products) of a partition's ``features`` as one flattened list."""
    matrices = (to_matrix(batch["features"]) for batch in batches if batch.num_rows)
    gram = sum(matrix.T @ matrix for matrix in matrices)
    if np.ndim(gram):
        yield pa.record_batch({"gram": to_list_array(gram.reshape(1, -1))})
