"""Predict a movie's average score from its catalogue metadata."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    when,
)

from reelspark.config import MAX_SCORE, MIN_SCORE, SEED
from reelspark.functions.draws import bucket
from reelspark.operators.catalogue import LIST_FIELDS, explode_credits
from reelspark.operators.joins import lookup
from reelspark.operators.statistics import compute_average_scores, compute_movie_totals
from reelspark.workspace import materialize, materialize_measured

# Smoothing pseudo-count: each credit is encoded as if it had this many extra movies of average score.
PRIOR_MOVIES = 3.0
# L2 regularization strength of the ridge regression.
RIDGE_PENALTY = 0.3


def predict_cold_start_scores(
    movies: DataFrame, ratings: DataFrame, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Return each catalogue movie's ``avg_score`` and a ``predicted_score`` independent of its own ratings.

    Genres, directors, actors and languages are target-encoded from the scores of *other* movies,
    and a ridge regression is fitted on those four features. Movies are split into ``folds``, and
    each fold is predicted with encodings and weights learned only from the other folds.
    """
    scores = (
        movies.select("mid")
        .distinct()
        .join(compute_average_scores(compute_movie_totals(ratings)), "mid", "left")
    )
    out_of_fold_aggs = {
        str(fold): avg(when(col("fold") != fold, col("avg_score")))
        for fold in range(folds)
    }
    scores, means = materialize_measured(
        scores.withColumn("fold", bucket(folds, "mid", seed=seed)), **out_of_fold_aggs
    )
    midpoint = (MIN_SCORE + MAX_SCORE) / 2
    priors = lit(
        [midpoint if means[fold] is None else means[fold] for fold in out_of_fold_aggs]
    )
    # One row per movie and model; ``lift`` is null unless the movie is in that model's training set.
    samples = scores.select("*", posexplode(priors).alias("model", "prior")).withColumn(
        "lift", when(col("fold") != col("model"), col("avg_score") - col("prior"))
    )
    features = materialize(
        samples.join(
            _compute_leave_one_out_lifts(samples, movies), ["model", "mid"], "left"
        ).fillna(0.0, LIST_FIELDS)
    )
    weights = _fit_ridge_weights(features.filter(col("lift").isNotNull()), folds)
    lift = sum(
        get(lit(weights[:, i].tolist()), "model") * col(name)
        for i, name in enumerate(LIST_FIELDS)
    )
    prediction = least(greatest(col("prior") + lift, lit(MIN_SCORE)), lit(MAX_SCORE))
    return features.filter("fold = model").select(
        "mid", "avg_score", prediction.alias("predicted_score")
    )


def _compute_leave_one_out_lifts(samples: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the mean leave-one-out lift of a movie's credits, per model, movie and list field."""
    movie_credits = materialize(
        explode_credits(movies)
        .withColumn("credit_name", lower("credit_name"))
        .distinct()
    )
    credit_lifts = movie_credits.join(samples.select("model", "mid", "lift"), "mid")
    keys = ["model", "credit", "credit_name"]
    totals = credit_lifts.groupBy(keys).agg(
        F.sum("lift").alias("total"), count("lift").alias("n")
    )
    leave_one_out_sum = coalesce("total", lit(0.0)) - coalesce("lift", lit(0.0))
    smoothed_lift = leave_one_out_sum / (
        col("n") - col("lift").isNotNull().cast("int") + PRIOR_MOVIES
    )
    field_aggs = [
        avg(when(col("credit") == name, smoothed_lift)).alias(name)
        for name in LIST_FIELDS
    ]
    return lookup(credit_lifts, totals, keys).groupBy("model", "mid").agg(*field_aggs)


def _fit_ridge_weights(training: DataFrame, n_models: int) -> np.ndarray:
    """Fit all ridge models from a single aggregation by solving each one's 4x4 normal equations."""
    n_features = len(LIST_FIELDS)
    sums = [
        F.sum(col(row) * col(column))
        for row in LIST_FIELDS
        for column in (*LIST_FIELDS, "lift")
    ]
    moments = np.zeros((n_models, n_features, n_features + 1))
    for model, *values in training.groupBy("model").agg(*sums).collect():
        moments[model] = np.reshape(values, (n_features, n_features + 1))
    return np.linalg.solve(
        moments[:, :, :n_features] + RIDGE_PENALTY * np.eye(n_features),
        moments[:, :, n_features:],
    )[:, :, 0]
