"""Finding the best or closest pairs among the vectors of one tile."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelspark.functions.kernels.arrays import index_of, iter_row_chunks, to_matrix

# Rows and columns that are multiplied at once, so that their products stay in the processor's cache.
SLAB_ROWS = 256
SLAB_COLUMNS = 1_024
# Rows that are compared exactly with every column that is near any of them.
NEAR_ROWS = 16


def best_products(
    tile: pa.Table | Iterable[pa.RecordBatch], k: int, above: float, rounding: bool
) -> Iterator[pa.RecordBatch]:
    """For each 'row' vector of a tile, its ``k`` best 'column' vectors, leaving out 'skip' pairs.

    All products are taken in single precision, at twice the speed. Those within rounding error of their
    row's k-th best so far are then taken exactly.
    """
    row_ids, left, column_ids, right, skipped = _unpack_tile(
        tile.to_batches() if isinstance(tile, pa.Table) else tile
    )
    if not len(left) or not len(right):
        return
    starts = np.arange(0, len(right), SLAB_COLUMNS)
    longest = np.max([_row_norms(right[at : at + SLAB_COLUMNS]).max() for at in starts])
    slabs = [
        (right[at : at + SLAB_COLUMNS] / (longest or 1.0)).astype(np.float32).T
        for at in starts
    ]

    def ranked(
        vectors: np.ndarray, cells: list[tuple[np.ndarray, np.ndarray]]
    ) -> list[np.ndarray]:
        """Row, column, place from 0 and exact product of each row's best ``cells``."""
        row, column = map(np.concatenate, zip(*cells))
        exact = np.empty(len(row))
        for part in iter_row_chunks(len(row), 16 * left.shape[1]):
            exact[part] = np.einsum(
                "ij,ij->i", vectors[row[part]], right[column[part]].astype(np.float64)
            )
        compared = exact.round(9) if rounding else exact
        order = np.lexsort((column_ids[column], -compared, row.astype(np.int16)))
        place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        keep = (place < k) & (compared[order] > above)
        best = order[keep]
        return [row[best], column[best], place[keep], exact[best]]

    for first in range(0, len(left), SLAB_ROWS):
        vectors = left[first : first + SLAB_ROWS].astype(np.float64)
        reach = _row_norms(vectors) * longest
        scale = np.where(reach > 0, reach, 1.0)
        error = np.where(reach > 0, _float32_error_bound(vectors) + 1e-9 / scale, 0.0)
        bound = np.nextafter(
            (above / scale - error).astype(np.float32), np.float32(np.inf)
        )
        units = (vectors * longest / scale[:, None]).astype(np.float32)
        ends = np.searchsorted(
            skipped, np.array([first, first + SLAB_ROWS]) * len(right)
        )
        skip_row, skip_column = np.divmod(skipped[slice(*ends)], len(right))
        by_column = np.argsort(skip_column)
        skips = np.split(by_column, np.searchsorted(skip_column[by_column], starts[1:]))
        cells, n_cells, due = [], 0, 4
        for number, (start, slab, skip) in enumerate(zip(starts, slabs, skips), 1):
            scores = units @ slab
            scores[skip_row[skip] - first, skip_column[skip] - start] = -np.inf
            if number == 1 and k <= scores.shape[1]:
                bound[:] = np.maximum(bound, np.partition(scores, -k)[:, -k] - error)
            row, column = np.divmod(
                np.flatnonzero(scores >= bound[:, None]), scores.shape[1]
            )
            cells.append((row, column + start))
            n_cells += len(row)
            if number in (due, len(slabs)) or n_cells > scores.size:
                row, column, place, exact = ranked(vectors, cells)
                full = row[place == k - 1]
                kth = exact[place == k - 1]
                bound[full] = np.maximum(bound[full], kth / scale[full] - error[full])
                cells, n_cells, due = [(row, column)], 0, 4 * number
        pos = (place + 1).astype(np.int32)
        yield pa.record_batch(
            {
                "id": row_ids[row + first],
                "pos": pos,
                "other": column_ids[column],
                "score": exact,
            }
        )


def _unpack_tile(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """The ids and vectors of a tile's rows and of its columns, and the ascending numbers of its skipped cells.

    Only these are kept of each batch, in their own precision, so that a tile can be large.
    """
    ids, values = ({role: [] for role in ("row", "column", "skip")} for _ in range(2))
    for batch in batches:
        for role in ids:
            own = batch.filter(pc.equal(batch["role"], role))
            if own.num_rows:
                ids[role].append(np.asarray(own["id"]))
                values[role].append(
                    np.asarray(own["other"])
                    if role == "skip"
                    else to_matrix(own["features"], None)
                )
    row_ids, left, column_ids, right, skip_ids, skip_others = (
        np.concatenate(parts.pop(role) or [np.empty(0, np.int64)])
        for role in list(ids)
        for parts in (ids, values)
    )
    row = index_of(pa.chunked_array([skip_ids]), pa.chunked_array([row_ids])).astype(
        np.int64
    )
    column = index_of(pa.chunked_array([skip_others]), pa.chunked_array([column_ids]))
    return (
        row_ids,
        left,
        column_ids,
        right,
        np.sort((row * len(right) + column)[(row >= 0) & (column >= 0)]),
    )


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors.astype(np.float64, copy=False), axis=1)


def _float32_error_bound(vectors: np.ndarray) -> float:
    """Twice the most by which single precision can miss the product of two such vectors of length up to 1."""
    return (vectors.shape[1] + 4) * 2.0**-23


def close_pairs(tile: pa.Table, min_sim: float) -> Iterator[pa.RecordBatch]:
    """The pairs of a tile whose cosine, rounded to nine decimals, is above ``min_sim``.

    'row' vectors are matched with 'column' vectors. In a tile of 'both' vectors, each pair of
    different ids is matched once.
    """
    diagonal = tile["role"][0].as_py() == "both"
    rows, columns = (
        (tile, tile)
        if diagonal
        else (filter_by_role(tile, "row"), filter_by_role(tile, "column"))
    )
    row_ids = np.asarray(rows["id"])
    column_ids = np.asarray(columns["id"])
    for row, column, sim in _iter_similar_pairs(rows, columns, min_sim, diagonal):
        yield pa.record_batch(
            {"mid": row_ids[row], "sim_mid": column_ids[column], "sim": sim}
        )


def close_lists(
    tile: pa.Table, min_sim: float, rounding: bool
) -> Iterator[pa.RecordBatch]:
    """Like :func:`close_pairs`, but one list per 'row' vector: closest first, ties to the lower id."""
    rows = filter_by_role(tile, "row")
    columns = filter_by_role(tile, "column")
    row_ids = np.asarray(rows["id"])
    column_ids = np.asarray(columns["id"])
    for row, column, sim in _iter_similar_pairs(rows, columns, min_sim, triangle=False):
        order = np.argsort(
            (row << 32) - np.rint(sim * 1e9).astype(np.int64), kind="stable"
        )
        scores = sim[order].round(9) if rounding else sim[order]
        entries = pa.StructArray.from_arrays(
            [column_ids[column[order]], scores], ["mid", "score"]
        )
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        lists = pa.ListArray.from_arrays(
            np.append(starts, len(row)).astype(np.int32), entries
        )
        yield pa.record_batch({"mid": row_ids[row[starts]], "recs": lists})


def _iter_similar_pairs(
    rows: pa.Table, columns: pa.Table, min_sim: float, triangle: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, column and cosine of the close pairs of different ids, in ascending order, a few rows at a time."""
    if not rows.num_rows or not columns.num_rows:
        return
    row_ids = np.asarray(rows["id"])
    column_ids = np.asarray(columns["id"])
    left = to_matrix(rows["features"])
    right = to_matrix(columns["features"])
    left_square = (left**2).sum(axis=1)
    right_square = (right**2).sum(axis=1)
    for chunk, near in _iter_candidate_columns(left, right, min_sim, triangle):
        dots = left[chunk] @ right[near].T
        bound = np.outer(
            np.sqrt(left_square[chunk]) * (min_sim - 1e-9), np.sqrt(right_square[near])
        )
        cells = np.flatnonzero(dots > bound)
        row, column = np.divmod(cells, dots.shape[1])
        row = chunk[row]
        column = column + near.start if isinstance(near, slice) else near[column]
        sim = np.minimum(
            dots.ravel()[cells] / np.sqrt(left_square[row] * right_square[column]), 1.0
        )
        keep = (sim.round(9) > min_sim) & (
            row < column if triangle else row_ids[row] != column_ids[column]
        )
        yield row[keep], column[keep], sim[keep]


def _iter_candidate_columns(
    left: np.ndarray, right: np.ndarray, min_sim: float, triangle: bool
) -> Iterator[tuple[np.ndarray, np.ndarray | slice]]:
    """A few rows at a time, with the columns that single precision cannot rule out for them.

    Many columns are given as a slice, which spares copying their vectors.
    """
    down, across = (
        (side / np.maximum(_row_norms(side), 1e-300)[:, None]).astype(np.float32)
        for side in (left, right)
    )
    down = np.pad(down, [(0, -len(left) % NEAR_ROWS), (0, 0)])
    floor = min_sim - 1e-9 - _float32_error_bound(left)
    for first in range(0, len(left), SLAB_ROWS):
        units, start = down[first : first + SLAB_ROWS], first if triangle else 0
        products = (
            units @ across[at : at + SLAB_COLUMNS].T
            for at in range(start, len(right), SLAB_COLUMNS)
        )
        peaks = np.hstack(
            [
                np.fmax.reduce(sims.reshape(-1, NEAR_ROWS, sims.shape[1]), axis=1)
                for sims in products
            ]
        )
        for at, passing in zip(range(first, len(left), NEAR_ROWS), peaks >= floor):
            rows = np.arange(at, min(at + NEAR_ROWS, len(left)))
            near = np.flatnonzero(passing) + start
            many = 2 * len(near) > len(passing)
            if len(near):
                for chunk in iter_row_chunks(len(rows), len(passing if many else near)):
                    yield rows[chunk], slice(start, None) if many else near


def most_shared(tile: pa.Table, k: int, at_least: int) -> Iterator[pa.RecordBatch]:
    """For each 'row' set of a tile, the ``k`` 'column' sets of highest overlap for their size, ``other``.

    ``features`` lists a set's members. Overlaps below ``at_least`` do not count, and ties go to the lower id.
    """
    rows = filter_by_role(tile, "row")
    columns = filter_by_role(tile, "column")
    if not rows.num_rows or not columns.num_rows:
        return
    members = pa.chunked_array([pc.unique(pc.list_flatten(tile["features"]))])
    left, right = (
        np.zeros((side.num_rows, len(members)), np.float32) for side in (rows, columns)
    )
    for matrix, sets in (
        (left, rows["features"].combine_chunks()),
        (right, columns["features"].combine_chunks()),
    ):
        matrix[
            np.asarray(pc.list_parent_indices(sets)),
            index_of(pc.list_flatten(sets), members),
        ] = 1
    row_ids = np.asarray(rows["id"])
    column_ids = np.asarray(columns["id"])
    sizes = np.asarray(columns["other"])
    for chunk in iter_row_chunks(len(left), len(right)):
        shared = (left[chunk] @ right.T).astype(np.int64)
        closeness = np.where(shared >= at_least, shared**2 / sizes, 0)
        cut = max(len(right) - k, 0)
        kth = np.partition(closeness, cut)[:, cut, None]
        above = closeness > kth
        tied = (closeness == kth) & (kth > 0)
        row, column = np.nonzero(
            above | tied & (tied.cumsum(axis=1) + above.sum(axis=1, keepdims=True) <= k)
        )
        yield pa.record_batch({"id": row_ids[chunk][row], "other": column_ids[column]})


def filter_by_role(tile: pa.Table, role: str) -> pa.Table:
    """One side of a tile, by ascending id."""
    return tile.filter(pc.field("role") == role).sort_by("id")
