"""Spanning forests (connected components) of the subgraph held by a single task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa

# Key columns of a tile: its group and the pair of blocks from that group that it compares.
TILE_KEYS = ("group", "low_block", "high_block")


class Matcher(Protocol):
    """Decides which pairs of rows in a table are connected by an edge."""

    def shortlist(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the subset of ``candidates`` that may match ``row``."""

    def confirms(self, row: int, candidate: int) -> bool:
        """Return whether a shortlisted pair is a true match."""


def find_local_roots(edges: pa.Table, salt: int) -> pa.Table:
    """Map each ``node`` in the (``low``, ``high``) edge list to the ``root`` of its connected component.

    If ``salt`` is 0, the root is the smallest node. Otherwise it is chosen by a salted hash.
    """
    nodes, endpoints = np.unique(
        np.concatenate([edges["low"], edges["high"]]), return_inverse=True
    )
    if salt:
        hashes = (nodes + salt).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(
            (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        )
        nodes = nodes[order]
        endpoints = np.argsort(order)[endpoints]
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return pa.table({"node": nodes, "root": nodes[roots]})


def spanning_links(
    batches: Iterator[pa.RecordBatch], matcher_of: Callable[[pa.Table], Matcher]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges between ``label`` values that connect the matching rows in each tile.

    Input must be sorted by tile and ``block``. Rows with the same label are already connected and are
    never compared, so a tile of n near-duplicates takes about n comparisons.
    """
    for table in _rebatch_by_tile(batches):
        matcher = matcher_of(table)
        original_labels = np.asarray(table["label"])
        blocks = np.asarray(table["block"])
        labels = original_labels.copy()
        for start, stop in pairwise([*_find_tile_starts(table).tolist(), len(table)]):
            second_block_start = start + int(
                blocks[start:stop].searchsorted(blocks[stop - 1])
            )
            _merge_labels(labels, start, second_block_start, stop, matcher)
        merged = labels != original_labels
        yield pa.record_batch({"low": labels[merged], "high": original_labels[merged]})


def _merge_labels(
    labels: np.ndarray, start: int, second_block_start: int, stop: int, matcher: Matcher
) -> None:
    """Assign connected rows their minimum label in place. Two-block tiles compare only cross-block pairs."""
    tile_labels = labels[start:stop]
    for row in range(
        start, second_block_start if second_block_start > start else stop - 1
    ):
        first_candidate = max(row + 1, second_block_start)
        candidates = (
            first_candidate + (labels[first_candidate:stop] != labels[row]).nonzero()[0]
        )
        for candidate in (
            matcher.shortlist(row, candidates).tolist() if len(candidates) else ()
        ):
            row_label = labels[row]
            candidate_label = labels[candidate]
            if row_label != candidate_label and matcher.confirms(row, candidate):
                tile_labels[tile_labels == max(row_label, candidate_label)] = min(
                    row_label, candidate_label
                )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch the rows so that no tile is split across tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_tile_start = int(_find_tile_starts(table)[-1])
        if last_tile_start:
            yield table.slice(0, last_tile_start)
        pending = table.slice(last_tile_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_tile_starts(table: pa.Table) -> np.ndarray:
    keys = np.array([np.asarray(table[name]) for name in TILE_KEYS])
    return np.flatnonzero(
        np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    )
