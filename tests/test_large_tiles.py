"""Tests for similarity search on tiles much larger than a single matrix multiplication block."""

import numpy as np
import pyarrow as pa
import pytest

from reelspark.functions.kernels import search
from reelspark.operators import tiles
from tests.comparing import get_physical_plan, collect_sorted_rows

TILE_SCHEMA = pa.schema(
    {
        "role": pa.string(),
        "id": pa.int64(),
        "other": pa.int64(),
        "features": pa.list_(pa.float32()),
    }
)


def create_shuffled_tile(left, right, excluded_pairs=()):
    rows = [
        {"role": "row", "id": idx, "features": vector}
        for idx, vector in enumerate(left.tolist())
    ]
    rows += [
        {"role": "column", "id": idx, "features": vector}
        for idx, vector in enumerate(right.tolist())
    ]
    rows += [
        {"role": "skip", "id": row, "other": column} for row, column in excluded_pairs
    ]
    return pa.Table.from_pylist(rows, TILE_SCHEMA).take(
        np.random.default_rng(0).permutation(len(rows))
    )


def create_vectors_df(spark, id_col, count):
    return spark.range(count).selectExpr(
        f"id AS {id_col}", "array_repeat(float(id), 50) AS features"
    )


def test_top_k_over_large_catalogue_uses_one_tile_per_user(spark):
    top_k = tiles.top_k_dot_products(
        create_vectors_df(spark, "uid", 2_000_000),
        create_vectors_df(spark, "mid", 250_000),
        10,
    )
    assert "Window" not in get_physical_plan(top_k)


@pytest.mark.parametrize(("k", "above"), [(3, 0.0), (20, -np.inf)])
def test_best_products_handles_ties_and_exclusions_across_blocks(monkeypatch, k, above):
    monkeypatch.setattr(search, "SLAB_ROWS", 16)
    monkeypatch.setattr(search, "SLAB_COLUMNS", 8)
    rng = np.random.default_rng(1)
    left, right = (
        rng.choice([-2, -1, 0, 0, 1, 2, 2**20], (count, 3)) for count in (70, 300)
    )
    excluded_pairs = {
        (row, column)
        for row, column in np.argwhere(rng.random((70, 300)) < 0.3).tolist()
    }
    expected = []
    for row, scores in enumerate(left @ right.T):
        candidates = sorted(
            (-score, idx)
            for idx, score in enumerate(scores)
            if score > above and (row, idx) not in excluded_pairs
        )
        expected += [
            (row, pos, idx, -score)
            for pos, (score, idx) in enumerate(candidates[:k], 1)
        ]
    batches = search.best_products(
        iter(create_shuffled_tile(left, right, excluded_pairs).to_batches(500)),
        k,
        above,
        False,
    )
    assert (
        sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())
        == expected
    )


def test_cosine_lists_for_large_catalogue_need_no_merge_step(spark):
    assert "collect_list" not in get_physical_plan(
        tiles.compute_cosine_lists(create_vectors_df(spark, "mid", 100_000))
    )


@pytest.mark.parametrize(("rank", "min_sim"), [(3, 0.6), (30, 0.6), (30, -0.1)])
def test_float32_prefilter_keeps_all_pairs_above_threshold(rank, min_sim):
    rng = np.random.default_rng(2)
    left, right = (
        rng.choice([-4, -3, -1, 1, 3, 4], (count, rank)) for count in (270, 1_100)
    )
    sims = (
        left
        @ right.T
        / np.sqrt(np.outer((left**2).sum(axis=1), (right**2).sum(axis=1)))
    )
    expected = [
        (row, column)
        for row, column in np.argwhere(sims.round(9) > min_sim).tolist()
        if row != column
    ]
    actual = pa.Table.from_batches(
        search.close_pairs(create_shuffled_tile(left, right), min_sim)
    ).to_pandas()
    assert list(zip(actual.mid, actual.sim_mid)) == expected
    np.testing.assert_allclose(actual.sim, sims[actual.mid, actual.sim_mid], rtol=1e-14)


def test_excluded_pairs_are_assigned_to_tiles_without_null_features(spark, monkeypatch):
    null_counts, original_apply = [], tiles.Grid.apply

    def spy_apply(grid, tiled_df, *args, **kwargs):
        null_counts.append(tiled_df.where("features IS NULL").count())
        return original_apply(grid, tiled_df, *args, **kwargs)

    monkeypatch.setattr(tiles.Grid, "apply", spy_apply)
    rated = spark.range(3).selectExpr("id AS uid", "id + 1 AS mid")
    top_k = tiles.top_k_dot_products(
        create_vectors_df(spark, "uid", 3),
        create_vectors_df(spark, "mid", 4),
        1,
        exclude=rated,
    )
    assert collect_sorted_rows(top_k) == [
        (1, 1, 3, 150.0),
        (2, 1, 2, 200.0),
    ] and null_counts == [0]
