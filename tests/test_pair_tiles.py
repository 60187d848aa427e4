"""Tests that co-liked movie pairs are counted and scored within their initial tile, without another shuffle."""

import random

import pytest

from reelspark.operators import cooccurrence
from reelspark.queries import similarity, similarity_sql
from reelspark.tables import RATINGS
from tests.comparing import (
    assert_matches_sql,
    get_plan_nodes,
    collect_sorted_rows,
    count_shuffle_write_rows,
)
from tests.datasets import create_df, write_dataset


def test_pair_counts_are_not_shuffled_to_join_movies(
    spark, tmp_path, monkeypatch, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(cooccurrence, "MAX_TILE_PAIRS", 500)
    rng = random.Random(3)
    likes = [
        (uid, mid, 5.0, 0)
        for uid in range(200)
        for mid in rng.sample(range(100), 6 if uid else 80)
    ]
    data_dir = write_dataset(tmp_path, {RATINGS: likes})
    result = similarity.co_liked_movies(spark, data_dir)
    assert not any(
        node.startswith("Exchange") and "sim_mid" in node
        for node in get_plan_nodes(result)
    )
    assert_matches_sql(result, similarity_sql.CO_LIKED_MOVIES, data_dir)


def test_likes_are_shuffled_as_arrays_instead_of_pairs(spark, tmp_path):
    rng = random.Random(4)
    likes = [
        (uid, mid, 5.0, 0) for uid in range(100) for mid in rng.sample(range(120), 60)
    ]
    data_dir = write_dataset(tmp_path, {RATINGS: likes})
    result = similarity.co_liked_movies(spark, data_dir)
    n_pairs = 100 * 60 * 59 // 2
    assert count_shuffle_write_rows(spark, result.collect) < n_pairs / 20
    assert_matches_sql(result, similarity_sql.CO_LIKED_MOVIES, data_dir)


@pytest.mark.parametrize("chunk", [1, 256])
def test_null_uid_counts_as_one_user_and_duplicates_and_null_mids_add_no_pairs(
    spark, monkeypatch, chunk
):
    monkeypatch.setattr(cooccurrence, "CHUNK_MEMBERS", chunk)
    large_mid = 2**62 + 1
    likes = [
        (uid, mid, 5.0, 0) for uid in (None, 1, 1) for mid in (-1, large_mid, None)
    ]
    likes += [
        (2, None, 5.0, 0),
        (3, -1, 4.0, 0),
        (3, large_mid, None, 0),
        (3, 7, 4.0, 0),
    ]
    result = cooccurrence.co_liked_movies(create_df(spark, RATINGS, likes))
    assert collect_sorted_rows(result) == [
        (-1, 1, large_mid, 2, 0.816497),
        (large_mid, 1, -1, 2, 0.816497),
    ]


def test_empty_ratings_produce_no_pairs(spark):
    assert cooccurrence.co_liked_movies(create_df(spark, RATINGS, [])).collect() == []
