"""Tests for exact top-k search, checked against a brute-force sort of all scores."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelspark.functions.kernels.arrays import TopKRanking
from reelspark.llm import nearest, queries, queries_sql
from reelspark.llm.kernels.kd_tree import KdTree, build_tree, worst_score
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.datasets import INF, NAN, create_df
from tests.llm import corpus

INTEGER_VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<BIGINT>"
FLOAT_VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"
POINT_LISTS = st.lists(
    st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=60
)


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_CELLS", 200)
    monkeypatch.setattr(nearest, "QUERY_BLOCK_CELLS", 40)


def brute_force_knn(points, query, k, exclude_id, euclidean):
    scores = -((points - query) ** 2).sum(axis=1) if euclidean else points @ query
    ranked = sorted(
        (-score, vec_id)
        for vec_id, score in enumerate(scores.tolist())
        if vec_id != exclude_id
    )
    return [(-cost, vec_id) for cost, vec_id in ranked[:k]]


def search_tree(tree, query_vectors, k, exclude_ids=None, to_beat=None):
    to_beat = worst_score(query_vectors.dtype) if to_beat is None else to_beat
    results = TopKRanking(
        np.full((len(query_vectors), k), to_beat), np.full((len(query_vectors), k), -1)
    )
    tree.improve(results, query_vectors, exclude_ids)
    return [
        [(score, vec_id) for score, vec_id in zip(*row) if vec_id >= 0]
        for row in zip(*map(np.ndarray.tolist, results))
    ]


@given(POINT_LISTS, POINT_LISTS, st.integers(1, 6), st.integers(2, 5), st.booleans())
@settings(deadline=None, database=None, max_examples=300)
def test_kd_tree_matches_brute_force(points, query_vectors, k, leaf_size, euclidean):
    points, query_vectors = np.array(points), np.array(query_vectors)
    tree = KdTree(build_tree(np.arange(len(points)), points, leaf_size), euclidean)
    expected = [
        brute_force_knn(points, query, k, query_id, euclidean)
        for query_id, query in enumerate(query_vectors)
    ]
    assert (
        search_tree(tree, query_vectors, k, np.arange(len(query_vectors))) == expected
    )


@pytest.mark.parametrize("euclidean", [False, True])
def test_bounding_boxes_and_kth_score_threshold_prune_search(euclidean):
    points = np.random.default_rng(1).normal(size=(8_192, 3))
    query_vectors = np.array([[0.3, -1.0, 0.5]])
    tree = KdTree(build_tree(np.arange(len(points)), points, 16), euclidean)
    (top_k,) = search_tree(tree, query_vectors, 5)
    assert [vec_id for _, vec_id in top_k] == [
        vec_id
        for _, vec_id in brute_force_knn(points, query_vectors[0], 5, None, euclidean)
    ]
    assert 0 < (leaves_read := tree.leaves_read) < 512 / 10
    assert (
        search_tree(tree, query_vectors, 5, to_beat=1e6) == [[]]
        and tree.leaves_read == leaves_read
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_sharded_search_with_ties_matches_brute_force(spark, small_shards, metric):
    points = np.random.default_rng(2).integers(-2, 3, (180, 4))
    points[::3] = points[0]
    vectors = create_df(spark, INTEGER_VECTOR_SCHEMA, list(enumerate(points.tolist())))
    euclidean = metric == "euclidean"
    index = nearest.build_index(vectors)
    expected = [
        (query_id, rank, vec_id, abs(score) if euclidean else score)
        for query_id in range(0, 180, 10)
        for rank, (score, vec_id) in enumerate(
            brute_force_knn(points, points[query_id], 5, query_id, euclidean), 1
        )
    ]
    assert index.n_shards == 4
    assert (
        collect_sorted_rows(
            nearest.search(
                index, vectors.filter("vec_id % 10 = 0"), 5, metric, skip_own_id=True
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [NAN, 1.0]),
        (8, [-INF, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.5]), (3, []), *invalid_rows]
    vectors = corpus.with_conflicting_columns(
        create_df(spark, FLOAT_VECTOR_SCHEMA, rows),
        "id",
        "vector",
        "score",
        "rank",
        "shard",
    )
    result = nearest.search(
        nearest.build_index(vectors),
        vectors.filter("vec_id <=> NULL OR vec_id NOT IN (2, 3)"),
        9,
    )
    assert collect_sorted_rows(result) == [
        (1, 1, 1, 5.0),
        (1, 2, 1, 5.0),
        (1, 3, 2, 0.5),
        (1, 4, 3, 0.0),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    non_empty_df = create_df(spark, INTEGER_VECTOR_SCHEMA, [(1, [1, 2])])
    empty_df = create_df(spark, INTEGER_VECTOR_SCHEMA, [])
    assert (
        nearest.search(nearest.build_index(empty_df), non_empty_df, 3).collect() == []
    )
    assert (
        nearest.search(nearest.build_index(non_empty_df), empty_df, 3).collect() == []
    )


def test_integer_scores_beyond_double_precision_are_exact(spark):
    vectors = create_df(
        spark,
        INTEGER_VECTOR_SCHEMA,
        [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2])],
    )
    result = nearest.search(
        nearest.build_index(vectors), vectors.filter("vec_id = 0"), 2, skip_own_id=True
    )
    assert collect_sorted_rows(result) == [(0, 1, 2, 2**60 + 2), (0, 2, 1, 2**60 + 1)]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_dir),
        queries_sql.NEAREST_EMBEDDINGS,
        sample_dir,
    )


def test_query_rounds_down_and_excludes_invalid_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.001]),
        (-50, [0.0, 1.0]),
        (50, [NAN, 1.0]),
        (100, None),
        (150, [None, 1.0]),
        (7, [INF, 0.0]),
    ]
    create_df(spark, FLOAT_VECTOR_SCHEMA, rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted_rows(queries.nearest_embeddings(spark, str(tmp_path))) == [
        (-50, 1, 0, -256),
        (0, 1, -50, -256),
    ]
