"""Tests comparing exact and approximate vector search with brute-force results."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelspark.functions.kernels import search
from reelspark.functions.kernels.cells import CellIndex, assign_cells
from reelspark.operators import approximate, neighbours, tiles
from reelspark.queries import recommendations_sql, similarity, similarity_sql
from reelspark.sources.datasets import read_dataset_table, read_dataset_tables
from reelspark.tables import MOVIE_FACTORS, RATINGS, USER_FACTORS
from tests.comparing import (
    assert_matches_sql,
    create_duckdb_connection,
    collect_sorted_rows,
)
from tests.datasets import create_df

TINY_TILE_SIZE = tiles.TileSize(rows=6, columns=7, smallest=1)
SEARCH_CASES = [
    ("sample_dir", approximate.TILE_SIZE),
    ("small_dir", approximate.TILE_SIZE),
    ("awkward_dir", TINY_TILE_SIZE),
]
# Mixing large and small components produces score differences that single precision cannot resolve.
VECTOR_COMPONENTS = st.integers(-2, 2) | st.sampled_from([-(2**20), 2**20])
VECTOR_LISTS = st.lists(
    st.lists(VECTOR_COMPONENTS, min_size=3, max_size=3), min_size=1, max_size=90
)


@given(
    VECTOR_LISTS,
    VECTOR_LISTS,
    st.integers(1, 4),
    st.sets(st.tuples(st.integers(0, 9), st.integers(0, 9))),
)
@settings(
    deadline=None,
    database=None,
    max_examples=300,
    suppress_health_check=list(HealthCheck),
)
def test_tile_top_k_matches_brute_force(left, right, k, excluded_pairs):
    tile = pa.Table.from_pylist(
        [{"role": "row", "id": i, "features": vector} for i, vector in enumerate(left)]
        + [
            {"role": "column", "id": i, "features": vector}
            for i, vector in enumerate(right)
        ][::-1]
        + [
            {"role": "skip", "id": row, "other": column}
            for row, column in excluded_pairs
        ],
        pa.schema(
            {
                "role": pa.string(),
                "id": pa.int64(),
                "other": pa.int64(),
                "features": pa.list_(pa.float32()),
            }
        ),
    )
    expected = []
    for row, scores in enumerate(np.array(left) @ np.array(right).T):
        candidates = sorted(
            (-score, column)
            for column, score in enumerate(scores)
            if score > 0 and (row, column) not in excluded_pairs
        )
        expected += [
            (row, pos, column, -score)
            for pos, (score, column) in enumerate(candidates[:k], 1)
        ]
    actual = [
        tuple(row.values())
        for batch in search.best_products(tile, k, 0.0, False)
        for row in batch.to_pylist()
    ]
    assert actual == expected


def test_cosine_threshold_is_exclusive_and_zero_vectors_have_no_matches(spark):
    vectors = create_df(
        spark,
        MOVIE_FACTORS,
        [(1, [1, 0]), (2, [3, 4]), (3, [4, 3]), (4, [0, 0]), (5, [-1, 0]), (6, [0, 0])],
    )
    for neighbour_lists in (
        tiles.compute_cosine_lists(vectors),
        neighbours.nest_edges(tiles.compute_cosine_pairs(vectors)),
    ):
        assert collect_sorted_rows(neighbour_lists) == [
            (1, [(3, 0.8)]),
            (2, [(3, 0.96)]),
            (3, [(2, 0.96), (1, 0.8)]),
        ]


def test_cosine_pairs_are_independent_of_tile_size(spark, awkward_dir):
    pairs = tiles.compute_cosine_pairs(
        read_dataset_table(spark, awkward_dir, MOVIE_FACTORS), size=TINY_TILE_SIZE
    )
    assert_matches_sql(pairs, similarity_sql.ITEM_SIMILARITY, awkward_dir)


def test_cosine_lists_are_independent_of_tile_size(spark, awkward_dir):
    vectors = read_dataset_table(spark, awkward_dir, MOVIE_FACTORS)
    assert collect_sorted_rows(
        tiles.compute_cosine_lists(vectors, size=TINY_TILE_SIZE)
    ) == collect_sorted_rows(tiles.compute_cosine_lists(vectors))


def test_cosine_similarity_join_is_independent_of_tile_size(spark, awkward_dir):
    vectors = read_dataset_table(spark, awkward_dir, MOVIE_FACTORS)
    pairs = tiles.cosine_similarity_join(
        vectors.filter("mid < 15"), vectors.filter("mid >= 15"), size=TINY_TILE_SIZE
    )
    assert_matches_sql(
        pairs,
        f"{similarity_sql.ITEM_SIMILARITY} WHERE mid < 15 AND sim_mid >= 15",
        awkward_dir,
    )


def test_top_k_dot_products_are_independent_of_tile_size(spark, awkward_dir):
    users, movies, ratings = read_dataset_tables(
        spark, awkward_dir, USER_FACTORS, MOVIE_FACTORS, RATINGS
    )
    assert_matches_sql(
        tiles.top_k_dot_products(users, movies, 10, size=TINY_TILE_SIZE),
        recommendations_sql.USER_RECS,
        awkward_dir,
    )
    audiences = tiles.top_k_dot_products(
        movies, users, 10, ("mid", "uid"), exclude=ratings, size=TINY_TILE_SIZE
    )
    assert_matches_sql(audiences, recommendations_sql.MOVIE_AUDIENCES, awkward_dir)


@pytest.mark.parametrize(("dataset", "size"), SEARCH_CASES)
def test_approx_cosine_pairs_have_high_recall_and_no_false_positives(
    spark, request, dataset, size
):
    data_dir = request.getfixturevalue(dataset)
    exact_pairs = {
        (a, b): sim
        for a, b, sim in create_duckdb_connection(data_dir)
        .sql(similarity_sql.ITEM_SIMILARITY)
        .fetchall()
    }
    rows = approximate.approx_cosine_pairs(
        read_dataset_table(spark, data_dir, MOVIE_FACTORS), size=size
    ).collect()
    approx_pairs = {(a, b): sim for a, b, sim in rows}
    assert len(approx_pairs) == len(rows) >= 0.9 * len(exact_pairs)
    assert approx_pairs == pytest.approx(
        {pair: exact_pairs[pair] for pair in approx_pairs}
    )
    assert all((b, a) in approx_pairs for a, b in approx_pairs)
    assert all(pair in approx_pairs for pair, sim in exact_pairs.items() if sim == 1)


def test_cell_index_prunes_most_comparisons_on_large_catalogue():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(300, 50))
    movies, users = (
        centroids[rng.integers(300, size=n)] + rng.normal(0, 0.8, (n, 50))
        for n in (20_000, 1_000)
    )
    ids = np.arange(len(movies))
    labels = assign_cells(movies, seed=1)
    unit_vectors = movies / np.linalg.norm(movies, axis=1, keepdims=True)

    index = CellIndex(ids, movies, labels)
    n_matches = sum(
        len(rows)
        for rows, _, _ in index.close_to(
            movies[:1_000], 0.6, approximate.PRUNING_MARGIN
        )
    )
    assert n_matches >= 0.95 * (
        unit_vectors[:1_000] @ unit_vectors.T > 0.6
    ).sum() and index.n_compared < 0.1 * 1_000 * len(movies)

    index, tenth_best_scores = (
        CellIndex(ids, movies, labels),
        np.partition(users @ movies.T, -10)[:, -10:-9],
    )
    hits = (
        index.best_for(users, 10, approximate.PRUNING_MARGIN).scores
        >= tenth_best_scores - 1e-9
    )
    assert hits.mean() >= 0.9 and index.n_compared < 0.1 * len(users) * len(movies)


@pytest.mark.parametrize(("dataset", "size"), SEARCH_CASES)
def test_approx_user_recs_have_high_recall(spark, request, dataset, size):
    data_dir = request.getfixturevalue(dataset)
    conn = create_duckdb_connection(data_dir)
    conn.register(
        "found",
        approximate.approx_user_recs(
            *read_dataset_tables(spark, data_dir, USER_FACTORS, MOVIE_FACTORS),
            size=size,
        ).toArrow(),
    )
    conn.sql(f"CREATE TABLE exact AS {recommendations_sql.USER_RECS}")
    recall, n_invalid = conn.sql(f"""
        SELECT count(*) FILTER (score >= lowest) / (SELECT count(*) FROM exact),
               count(*) FILTER (score <> product OR score <= 0 OR pos <> place OR pos > 10)
        FROM (SELECT *, rank() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS place FROM found)
        JOIN (SELECT uid, mid, score AS product FROM {recommendations_sql.ALL_PREDICTIONS}) USING (uid, mid)
        LEFT JOIN (SELECT uid, min(score) AS lowest FROM exact GROUP BY uid) USING (uid)
    """).fetchall()[0]
    assert recall >= 0.9 and n_invalid == 0


@pytest.mark.parametrize("query", [similarity.approx_movie_recs])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
