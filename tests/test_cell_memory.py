"""Tests that approximate search keeps memory bounded even when all queries probe the same large cell."""

import tracemalloc

import numpy as np

from reelspark.functions.kernels.cells import CellIndex


def test_large_cell_is_searched_in_small_query_batches():
    rng = np.random.default_rng(6)
    users = rng.random((1_000, 4))
    movies = rng.random((1_500, 4))
    index = CellIndex(np.arange(len(movies)), movies, np.zeros(len(movies), np.int64))
    tracemalloc.start()
    top_k = index.best_for(users, 3, 1.5)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (top_k.ids == np.argsort(-users @ movies.T)[:, :3]).all()
    assert peak_bytes < 40e6
