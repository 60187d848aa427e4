"""Tests for training and updating factor models, checked against NumPy references and held-out ratings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import col

from reelspark.config import AlsSettings
from reelspark.operators import als, evaluation
from reelspark.plans import models as jobs
from reelspark.queries import models
from reelspark.sources.datasets import read_dataset_table, working_store
from reelspark.streaming.models import update_factors
from reelspark.streaming.sources import Replay
from reelspark.tables import (
    MOVIE_FACTORS,
    MOVIE_NEIGHBOURS,
    RATING_EVENTS,
    RATINGS,
    USER_FACTORS,
    USER_RECS,
)
from tests.comparing import collect_sorted_rows
from tests.datasets import create_df


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def load_finite_scores(data_dir, name):
    pdf = table(data_dir, name)
    return pdf[np.isfinite(pdf.score)]


def get_vectors_by_id(df, id_col):
    df = df if isinstance(df, pd.DataFrame) else df.toPandas()
    return {
        id_: np.array(features, float) for id_, features in zip(df[id_col], df.features)
    }


def reference_ridge_solve(ratings, id_col, fixed_id_col, fixed_factors, reg_param=0.1):
    """Solve the ridge normal equations for each id with dense NumPy, holding the other side's factors fixed."""
    factors = {}
    for id_, group in ratings[ratings[fixed_id_col].isin(list(fixed_factors))].groupby(
        id_col
    ):
        design = np.array([fixed_factors[fixed_id] for fixed_id in group[fixed_id_col]])
        regularized_gram = design.T @ design + reg_param * len(group) * np.eye(
            design.shape[1]
        )
        factors[id_] = np.linalg.solve(
            regularized_gram, design.T @ group.score.to_numpy()
        )
    return factors


def compute_residuals(ratings, users, movies):
    triples = zip(ratings.uid, ratings.mid, ratings.score)
    return np.array(
        [
            users[uid] @ movies[mid] - score
            for uid, mid, score in triples
            if uid in users and mid in movies
        ]
    )


def root_mean_square(values):
    return np.sqrt(np.mean(np.square(values)))


def split_user_movie_factors(stacked):
    return [
        get_vectors_by_id(stacked[stacked.kind == kind], "id")
        for kind in ("user", "movie")
    ]


def assert_vectors_close(actual, expected, tolerance):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[id_] for id_ in expected], list(expected.values()), atol=tolerance
    )


def test_trained_model_fits_training_ratings(spark, sample_dir):
    factors = models.train_als(spark, sample_dir).toPandas()
    ratings = load_finite_scores(sample_dir, "ratings")
    counts = {
        **{("user", k): n for k, n in ratings.uid.value_counts().items()},
        **{("movie", k): n for k, n in ratings.mid.value_counts().items()},
    }
    assert dict(zip(zip(factors.kind, factors.id), factors.n_ratings)) == counts
    assert (
        np.isfinite(np.stack(factors.features)).all()
        and len(factors.features[0]) == 200
    )
    assert (
        root_mean_square(compute_residuals(ratings, *split_user_movie_factors(factors)))
        <= 0.8 * ratings.score.std()
    )


def test_rmse_is_comparable_to_mllib_als_on_synthetic_low_rank_data(spark):
    rng = np.random.default_rng(3)
    true_scores = rng.uniform(0.2, 1.5, (200, 3)) @ rng.uniform(0.2, 1.5, (3, 100))
    observed = [
        (int(u), int(m), true_scores[u, m] + rng.normal(0, 0.1), 0)
        for u, m in np.argwhere(rng.random(true_scores.shape) < 0.3)
    ]
    split = evaluation.split_ratings(create_df(spark, RATINGS, observed))
    train = split.where("subset = 'train'")
    test = split.where("subset = 'test'")
    predictions = als.train_als(train, AlsSettings(rank=3)).predict(test)
    mllib_als = ALS(
        rank=3,
        maxIter=5,
        regParam=0.1,
        seed=1,
        userCol="uid",
        itemCol="mid",
        ratingCol="score",
    )
    mllib_als.setNumBlocks(2)
    rmse, mllib_rmse = (
        df.agg(evaluation.rmse()).first()[0]
        for df in (predictions, mllib_als.fit(train).transform(test))
    )
    assert rmse < 0.5 * true_scores.std() and rmse < 1.1 * mllib_rmse


def test_tuning_selects_lowest_held_out_rmse(spark, sample_dir):
    store = working_store(spark, sample_dir, RATINGS)
    results = jobs.tune(store).toPandas().sort_values("grid_index")
    split = evaluation.split_ratings(store.read(RATINGS)).toPandas()
    train = split[split.subset == "train"]
    test = split[split.subset == "test"]
    n_covered = (test.uid.isin(train.uid) & test.mid.isin(train.mid)).sum()
    assert list(zip(results.model_rank, results.reg_param)) == [
        (r, p) for r in (50, 100, 200) for p in (0.01, 0.1)
    ]
    assert set(zip(results.n_train, results.n_test, results.n_scored)) == {
        (len(train), len(test), n_covered)
    }
    (best,) = results[results.is_best].itertuples()
    assert best.rmse == results.rmse.min() <= 0.9 * split.score.std()
    assert jobs.load_tuned_settings(store) == AlsSettings(
        rank=best.model_rank, reg_param=best.reg_param
    )


def test_tuning_on_empty_ratings_selects_first_params_with_null_rmse(spark, empty_dir):
    results = evaluation.tune_als(
        read_dataset_table(spark, empty_dir, RATINGS),
        [AlsSettings(2, 1), AlsSettings(3, 1)],
    )
    assert collect_sorted_rows(evaluation.select_best_params(results)) == [
        (1, 2, 0.1, 0, 0, 0, None)
    ]


def test_train_test_split_is_per_row_and_independent_of_partitioning(spark, sample_dir):
    split = models.split_ratings(spark, sample_dir)
    repartitioned_split = evaluation.split_ratings(
        read_dataset_table(spark, sample_dir, RATINGS).repartition(5)
    )
    assert split.exceptAll(repartitioned_split).isEmpty() and split.count() == len(
        load_finite_scores(sample_dir, "ratings")
    )
    distinct = split.distinct().toPandas()
    assert not distinct.duplicated(["uid", "mid", "score", "ts"]).any()
    for pdf in (distinct, distinct[distinct.uid == 1], distinct[distinct.mid == 1]):
        assert abs((pdf.subset == "test").mean() - 0.2) <= 2.5 / np.sqrt(len(pdf))


def test_forward_test_beats_mean_baseline(spark, sample_dir):
    events = models.forward_test_als(spark, sample_dir).toPandas()
    ratings = load_finite_scores(sample_dir, "ratings")
    assert len(events) == len(load_finite_scores(sample_dir, "rating_events"))
    assert (
        events.prediction.notna()
        == (events.uid.isin(ratings.uid) & events.mid.isin(ratings.mid))
    ).all()
    scored = events.dropna()
    assert root_mean_square(scored.prediction - scored.score) <= 0.9 * root_mean_square(
        ratings.score.mean() - scored.score
    )


def test_cross_validation_predictions_are_out_of_fold(spark, sample_dir):
    results = models.cross_validate_als(spark, sample_dir).toPandas()
    assert (
        len(results) == len(load_finite_scores(sample_dir, "ratings"))
        and results.groupby(["uid", "mid"]).fold.nunique().max() == 1
    )
    assert results.fold.value_counts(
        normalize=True
    ).sort_index().to_dict() == pytest.approx(dict.fromkeys(range(1, 6), 0.2), abs=0.03)
    in_other_folds = [
        results.groupby(id_col).fold.transform("nunique") > 1
        for id_col in ("uid", "mid")
    ]
    assert (results.prediction.notna() == (in_other_folds[0] & in_other_folds[1])).all()
    scored = results.dropna()
    assert root_mean_square(scored.prediction - scored.score) < scored.score.std()


def test_resumed_warm_start_matches_reference_als(spark, awkward_dir):
    store = working_store(spark, awkward_dir, RATINGS, MOVIE_FACTORS)
    jobs.warm_start(store, "nightly", iterations=1)
    training_log = jobs.warm_start(store, "nightly", iterations=3)
    movies, ratings = get_vectors_by_id(
        table(awkward_dir, "movie_factors"), "mid"
    ), load_finite_scores(awkward_dir, "ratings")
    ratings, expected = ratings[ratings.mid.isin(list(movies))], []
    for iteration in (1, 2, 3):
        users = reference_ridge_solve(ratings, "uid", "mid", movies)
        movies = reference_ridge_solve(ratings, "mid", "uid", users)
        rmse = root_mean_square(compute_residuals(ratings, users, movies))
        l2_penalty = np.mean(
            [
                users[uid] @ users[uid] + movies[mid] @ movies[mid]
                for uid, mid in zip(ratings.uid, ratings.mid)
            ]
        )
        expected.append((iteration, len(ratings), rmse, rmse**2 + 0.1 * l2_penalty))
    np.testing.assert_allclose(
        collect_sorted_rows(training_log, 12), expected, rtol=1e-6
    )
    assert_vectors_close(
        get_vectors_by_id(store.read(USER_FACTORS), "uid"), users, 1e-6
    )
    movies_with_unrated = (
        get_vectors_by_id(table(awkward_dir, "movie_factors"), "mid") | movies
    )
    assert_vectors_close(
        get_vectors_by_id(store.read(MOVIE_FACTORS), "mid"), movies_with_unrated, 1e-6
    )


def test_fold_in_preserves_existing_factors_and_is_idempotent(spark, awkward_dir):
    store = working_store(spark, awkward_dir, RATINGS, USER_FACTORS, MOVIE_FACTORS)
    before = store.read(MOVIE_FACTORS)
    events = read_dataset_table(spark, awkward_dir, RATING_EVENTS)
    n_added = jobs.fold_in_movies(store, events).count()
    assert n_added > 0 and jobs.fold_in_movies(store, events).isEmpty()
    assert before.exceptAll(store.read(MOVIE_FACTORS)).isEmpty()
    assert store.read(MOVIE_FACTORS).count() == before.count() + n_added


def test_retrained_model_is_promoted_only_if_better(spark, small_dir):
    store = working_store(spark, small_dir, RATINGS, USER_FACTORS, MOVIE_FACTORS)
    events = read_dataset_table(spark, small_dir, RATING_EVENTS)
    saved_factors = [
        get_vectors_by_id(table(small_dir, f"{kind}_factors"), key)
        for kind, key in (("user", "uid"), ("movie", "mid"))
    ]
    underfit_settings = AlsSettings(rank=2, iterations=1, reg_param=100.0)
    comparison = (
        jobs.retrain_and_promote(store, events, underfit_settings)
        .toPandas()
        .set_index("model_name")
    )
    assert (
        comparison.in_service.to_dict() == {"saved": True, "fresh": False}
        and store.revision(USER_FACTORS) == 1
    )
    assert comparison.n_covered["saved"] == len(
        compute_residuals(
            load_finite_scores(small_dir, "rating_events"), *saved_factors
        )
    )

    jobs.train(store, underfit_settings)
    comparison = jobs.retrain_and_promote(
        store, events, AlsSettings(rank=8, iterations=2)
    )
    assert dict(comparison.select("model_name", "in_service").collect()) == {
        "saved": False,
        "fresh": True,
    }
    assert (
        als.infer_rank(store.read(USER_FACTORS))
        == als.infer_rank(store.read(MOVIE_FACTORS))
        == 8
    )
    assert store.note(jobs.MODEL_METADATA_KEY)["rank"] == 8


def test_online_updates_reduce_holdout_rmse_and_preserve_inactive_user_factors(
    spark, sample_dir
):
    store = working_store(spark, sample_dir, USER_FACTORS, MOVIE_FACTORS)
    events = load_finite_scores(sample_dir, "rating_events")
    before = split_user_movie_factors(jobs.load_model(store).stacked().toPandas())
    cutoff_ts = int(events.ts.quantile(0.7))
    replay = Replay.of_log(
        read_dataset_table(spark, sample_dir, RATING_EVENTS).where(
            col("ts") < cutoff_ts
        ),
        batches=2,
    )
    replay.play(update_factors(replay.stream, store, interval=0))
    after = split_user_movie_factors(jobs.load_model(store).stacked().toPandas())
    holdout = events[events.ts >= cutoff_ts]
    is_known = holdout.uid.isin(list(before[0])) & holdout.mid.isin(list(before[1]))
    assert root_mean_square(
        compute_residuals(holdout[is_known], *after)
    ) < 0.9 * root_mean_square(compute_residuals(holdout[is_known], *before))
    assert (
        root_mean_square(compute_residuals(holdout[~is_known], *after))
        < holdout[~is_known].score.std()
    )
    inactive_uids = before[0].keys() - set(events.uid[events.ts < cutoff_ts])
    assert all((after[0][uid] == before[0][uid]).all() for uid in inactive_uids)
