"""Tests for rating biases, clustering, cold-start scores, connected components and sketches."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from reelspark.operators import components, content, sketches
from reelspark.queries import models, sql_fragments, statistics, streams
from reelspark.sources.datasets import read_dataset_tables
from reelspark.streaming.statistics import FREQUENT_IDS
from reelspark.tables import MOVIE_NEIGHBOURS, MOVIES, RATINGS
from reelspark.workspace import materialize
from tests.comparing import create_duckdb_connection, collect_sorted_rows
from tests.datasets import create_df


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_biases_match_dense_least_squares_solution(spark, data_dir):
    ratings = pd.read_parquet(f"{data_dir}/ratings.parquet")
    ratings = ratings[np.isfinite(ratings.score)]
    actual = models.rating_biases(spark, data_dir).toPandas()
    index_by_key = {key: idx for idx, key in enumerate(zip(actual.kind, actual.id))}
    bias_indices = [
        np.array([index_by_key[kind, id_] for id_ in ids])
        for kind, ids in (("user", ratings.uid), ("movie", ratings.mid))
    ]
    normal_matrix = 10 * np.eye(len(actual))
    rhs = np.zeros(len(actual))
    for rows in bias_indices:
        np.add.at(rhs, rows, ratings.score - ratings.score.mean())
        for columns in bias_indices:
            np.add.at(normal_matrix, (rows, columns), 1)
    np.testing.assert_allclose(
        actual.adjusted_score,
        ratings.score.mean() + np.linalg.solve(normal_matrix, rhs),
        rtol=0,
        atol=1e-7,
    )
    assert (
        actual.n_ratings == np.diag(normal_matrix) - 10
    ).all() and actual.n_ratings.min() > 0


def test_clusters_are_compact_and_distances_match_centroids(spark, data_dir):
    vectors = pd.read_parquet(f"{data_dir}/movie_factors.parquet")
    actual = models.movie_clusters(spark, data_dir).toPandas().merge(vectors)
    assert set(actual.mid) == set(vectors.mid[vectors.features.map(np.any)])
    unit_vectors = np.stack(actual.features).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    clusters = actual.groupby("cluster_id").mid
    centroids = {
        cluster_id: unit_vectors[actual.cluster_id == cluster_id].mean(axis=0)
        for cluster_id in clusters.groups
    }
    assert (
        len(centroids) <= 20 and (actual.cluster_id == clusters.transform("min")).all()
    )
    assert (actual.cluster_size == clusters.transform("size")).all()
    np.testing.assert_allclose(
        actual.distance,
        np.linalg.norm(
            unit_vectors - [centroids[c] for c in actual.cluster_id], axis=1
        ),
        atol=1e-9,
    )
    min_distances = np.min(
        [
            np.linalg.norm(unit_vectors - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert (actual.distance <= min_distances + 1e-9).mean() >= 0.95
    assert (actual.distance**2).sum() <= 0.92 * (
        (unit_vectors - unit_vectors.mean(axis=0)) ** 2
    ).sum()


def test_cold_start_scores_beat_mean_baseline(spark, sample_dir):
    actual = models.cold_movie_scores(spark, sample_dir).toPandas()
    assert sorted(actual.mid) == sorted(
        set(pd.read_parquet(f"{sample_dir}/movies.parquet").mid)
    )
    assert actual.predicted_score.between(0.5, 5).all()
    rated = actual.dropna()
    assert (
        np.sqrt(((rated.predicted_score - rated.avg_score) ** 2).mean())
        < 0.95 * rated.avg_score.std()
    )


def test_cold_start_prediction_has_no_target_leakage(spark, awkward_dir):
    movies, ratings = read_dataset_tables(spark, awkward_dir, MOVIES, RATINGS)
    modified_ratings = ratings.withColumn(
        "score", when(col("mid") == 3, 0.5).otherwise(col("score"))
    )
    before, after = (
        content.predict_cold_start_scores(movies, df).where("mid = 3").first()
        for df in (ratings, modified_ratings)
    )
    assert (
        after.avg_score != before.avg_score
        and after.predicted_score == pytest.approx(before.predicted_score, abs=1e-12)
    )


@pytest.mark.parametrize(
    "query", [models.rating_biases, models.movie_clusters, models.cold_movie_scores]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_long_chain_forms_one_connected_component(spark):
    adjacency_lists = [(mid, [(mid + 1, 0.9)]) for mid in range(1, 300)] + [
        (500, [(400, 0.8)]),
        (600, []),
    ]
    components_df = components.find_similarity_components(
        create_df(spark, MOVIE_NEIGHBOURS, adjacency_lists),
        create_df(spark, "mid BIGINT", [(7,), (900,)]),
    )
    assert collect_sorted_rows(
        components_df.groupBy("island", "island_size").count()
    ) == [
        (1, 300, 300),
        (400, 2, 2),
        (600, 1, 1),
        (900, 1, 1),
    ]


def test_audience_estimates_are_within_five_percent(spark, data_dir):
    exact = create_duckdb_connection(data_dir).sql(f"""
        SELECT genre, period, count(*) AS n_ratings, count(DISTINCT uid) AS n_users
        FROM (SELECT *, unnest(['all', strftime({sql_fragments.UTC_TIME}, '%Y')]) AS period FROM ratings)
        JOIN {sql_fragments.GENRES} USING (mid) GROUP BY ALL
    """).df()
    actual = (
        statistics.approx_genre_audiences(spark, data_dir)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert len(actual) == len(exact)
    assert (
        abs(actual.approx_users - actual.n_users)
        <= np.maximum(0.05 * actual.n_users, 2)
    ).all()


def test_activity_quantiles_are_within_half_a_percentile(spark, data_dir):
    ratings = pd.read_parquet(f"{data_dir}/ratings.parquet")
    years = pd.to_datetime(ratings.ts, unit="s").dt.year
    actual = statistics.approx_activity_quantiles(spark, data_dir).collect()
    assert len(actual) == 2 * 3 * years.nunique()
    for kind, year, pct, n_ids, estimate in actual:
        counts = ratings[years == year][
            "uid" if kind == "user" else "mid"
        ].value_counts()
        assert n_ids == len(counts) and estimate in set(counts)
        assert (counts < estimate).sum() <= (pct + 0.5) / 100 * n_ids + 1
        assert (counts <= estimate).sum() >= (pct - 0.5) / 100 * n_ids - 1


def test_finds_all_heavy_hitters(spark, data_dir):
    events = pd.read_parquet(f"{data_dir}/rating_events.parquet")
    actual = streams.stream_heavy_hitters(spark, data_dir).toPandas()
    assert set(actual.n_total) == {len(events)}
    for kind, counts in (
        ("user", events.uid.value_counts()),
        ("movie", events.mid.value_counts()),
    ):
        estimates = actual[actual.kind == kind].set_index("id").approx_events
        assert (
            set(counts.index[counts >= 0.01 * len(events)])
            <= set(estimates.index)
            <= set(counts.index[counts >= 0.008 * len(events)])
        )
        assert (abs(estimates - counts[estimates.index]) <= 0.002 * len(events)).all()


def test_frequent_ids_sketch_respects_size_and_error_bounds(spark):
    rng, sketch, all_ids = (
        np.random.default_rng(5),
        create_df(spark, FREQUENT_IDS, []),
        [],
    )
    for _ in range(3):
        ids = rng.zipf(1.5, 400).tolist()
        all_ids += ids
        batch = create_df(spark, "uid BIGINT, mid BIGINT", [(id_, 0) for id_ in ids])
        sketch = materialize(sketches.update_frequent_ids(sketch, batch, counters=9))
    estimates = dict(sketch.where("kind = 'user'").select("id", "n").collect())
    assert estimates.pop(None) == len(all_ids) and len(estimates) <= 9
    assert all(
        0 <= all_ids.count(id_) - estimates.get(id_, 0) <= len(all_ids) / 10
        for id_ in set(all_ids)
    )
