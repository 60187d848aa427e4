"""Queries for training, extending and evaluating models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from reelspark.functions.scores import has_finite_score
from reelspark.operators import als, biases, content, evaluation, serving
from reelspark.plans import models as jobs
from reelspark.queries.inputs import load_dataset_model
from reelspark.sources.datasets import (
    read_dataset_table,
    read_dataset_tables,
    working_store,
)
from reelspark.tables import MOVIE_FACTORS, MOVIES, RATING_EVENTS, RATINGS, USER_FACTORS


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (user, movie, score) triples that are valid for training."""
    return als.select_rating_triples(read_dataset_table(spark, data_dir, RATINGS))


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a reproducible train/test split and return all rows labelled by subset."""
    store = working_store(spark, data_dir, RATINGS)
    jobs.write_split(store)
    return reduce(
        DataFrame.union,
        [
            store.read(table).withColumn("subset", lit(name))
            for name, table in jobs.SPLIT_TABLES.items()
        ],
    )


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an ALS model on all ratings and return the saved user and movie factors."""
    return (
        jobs.train(working_store(spark, data_dir, RATINGS))
        .stacked()
        .select("kind", "id", "n_ratings", "features")
    )


def item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's movie factors, cast to double precision."""
    return als.get_item_factors(load_dataset_model(spark, data_dir))


def tune_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search rank and regularisation, returning each combination's holdout error and flagging the best."""
    return jobs.tune(working_store(spark, data_dir, RATINGS))


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters from the grid search."""
    return evaluation.select_best_params(tune_als(spark, data_dir))


def warm_start_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start ALS from the saved movie factors and return the error after each of five iterations."""
    return jobs.warm_start(
        working_store(spark, data_dir, RATINGS, MOVIE_FACTORS), run="warm"
    )


def forward_test_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored ratings and predict scores for rating events, simulating production use."""
    events_df = (
        read_dataset_table(spark, data_dir, RATING_EVENTS)
        .filter(has_finite_score())
        .select("event_id", "uid", "mid", "score")
    )
    return als.train_als(read_dataset_table(spark, data_dir, RATINGS)).predict(
        events_df, keep_unknown=True
    )


def cross_validate_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for every rating."""
    return evaluation.cross_validate_als(read_dataset_table(spark, data_dir, RATINGS))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the model and promote it only if it outperforms the saved model on rating events."""
    store = working_store(spark, data_dir, RATINGS, USER_FACTORS, MOVIE_FACTORS)
    return jobs.retrain_and_promote(
        store, read_dataset_table(spark, data_dir, RATING_EVENTS)
    )


def fold_in_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in movies missing from the saved model and return one row per movie and latent dimension."""
    store = working_store(spark, data_dir, RATINGS, USER_FACTORS, MOVIE_FACTORS)
    factors_df = jobs.fold_in_movies(
        store, read_dataset_table(spark, data_dir, RATING_EVENTS)
    )
    weights_df = factors_df.select(
        "mid", posexplode("features").alias("dim", "weight"), "n_ratings"
    )
    return weights_df.withColumn("dim", col("dim") + 1)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the saved model's prediction to each stored rating whose user and movie have factors."""
    return load_dataset_model(spark, data_dir).predict(
        read_dataset_table(spark, data_dir, RATINGS).filter(has_finite_score())
    )


def positive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the predictions for stored ratings to those above 0, as required for recommendations."""
    return serving.positive_predictions(predict_ratings(spark, data_dir))


def observed_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the saved model's prediction to each rating event whose user and movie have factors."""
    events_df = (
        read_dataset_table(spark, data_dir, RATING_EVENTS)
        .filter(has_finite_score())
        .select("event_id", "uid", "mid", "score")
    )
    return load_dataset_model(spark, data_dir).predict(events_df)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's root mean squared error on rating events."""
    return observed_vs_predicted(spark, data_dir).agg(evaluation.rmse().alias("rmse"))


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model's RMSE with a movie-average baseline on stored ratings and rating events."""
    dfs_by_source = {
        table.name: read_dataset_table(spark, data_dir, table)
        for table in (RATINGS, RATING_EVENTS)
    }
    return evaluation.evaluate_rmse(
        load_dataset_model(spark, data_dir), dfs_by_source[RATINGS.name], dfs_by_source
    )


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate movie and user bias terms to the ratings."""
    return biases.fit_rating_biases(read_dataset_table(spark, data_dir, RATINGS))


def movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the movies into 20 clusters by their latent factors."""
    return jobs.cluster_movies(working_store(spark, data_dir, MOVIE_FACTORS))


def cold_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each movie's average score from catalogue metadata, so that cold-start movies can be ranked."""
    return content.predict_cold_start_scores(
        *read_dataset_tables(spark, data_dir, MOVIES, RATINGS)
    )
