"""Tests that replays and evaluations minimize the number of shuffles and the width of shuffled rows."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelspark.config import ScoringSettings
from reelspark.operators import backtests, evaluation
from reelspark.operators.joins import lookup
from reelspark.tables import MOVIE_NEIGHBOURS
from reelspark.workspace import materialize
from tests.comparing import get_plan_nodes, collect_sorted_rows, count_input_rows
from tests.datasets import create_df
from tests.test_join_grid import create_factor_model, create_skewed_pairs


def test_predict_with_movie_attributes_matches_left_join(spark):
    model = create_factor_model(spark, 100)
    pairs = create_skewed_pairs(spark)
    movie_attributes = spark.range(10, 30).selectExpr(
        "id AS mid", "2 * id AS n_ratings"
    )
    expected = lookup(
        model.predict(pairs, keep_unknown=True), movie_attributes, "mid", "left"
    )
    assert collect_sorted_rows(
        model.predict(pairs, keep_unknown=True, movie_facts=movie_attributes)
    ) == collect_sorted_rows(expected)


def test_candidates_are_shuffled_with_probability_instead_of_features(spark):
    feature_cols = [
        F.hash("id", lit(name)).cast("double").alias(name)
        for name in backtests.RANKER_FEATURES
    ]
    features_df = spark.range(9).select(
        (col("id") % 3).alias("event_id"), col("id").alias("mid"), *feature_cols
    )
    ranked = backtests.Ranker(
        0.0, dict.fromkeys(backtests.RANKER_FEATURES, 1e-10)
    ).rank(features_df)
    nodes = get_plan_nodes(
        ranked.select("event_id", "mid", "pos", "fixed_pos", "chance")
    )
    after_shuffle = " ".join(nodes).partition("Exchange")[0]
    assert "Window" in after_shuffle and "log_likes" not in after_shuffle


def test_baseline_comparison_needs_no_join_after_prediction(spark):
    ratings = spark.range(4).selectExpr(
        "id AS uid", "id % 2 AS mid", "double(id) AS score"
    )
    metrics = evaluation.evaluate_rmse(
        create_factor_model(spark, 100), ratings, {"stored": ratings}
    )
    after_prediction, udf_node, _ = " ".join(get_plan_nodes(metrics)).partition(
        "ArrowEvalPython"
    )
    assert udf_node and "Join" not in after_prediction
    assert collect_sorted_rows(metrics) == [("stored", 4, 0, round(5_000**0.5, 6), 1.0)]


def test_replay_scans_stored_ratings_once(spark):
    ratings = materialize(
        spark.range(10_000).selectExpr(
            "id AS uid", "1L AS mid", "4D AS score", "0L AS ts"
        )
    )
    events = materialize(
        spark.range(2, 4).selectExpr(
            "id event_id", "7L uid", "id mid", "5D score", "id ts"
        )
    )
    neighbours = create_df(spark, MOVIE_NEIGHBOURS, [(2, [(3, 0.9)]), (3, [(1, 0.8)])])
    results = []

    def run_tuning():
        results.extend(
            backtests.tune_scoring(
                events, ratings, neighbours, [ScoringSettings()]
            ).collect()
        )

    assert 10_000 <= count_input_rows(spark, run_tuning) < 11_000
    assert [(row.n_events, row.n_hits) for row in results] == [(2, 1)]
