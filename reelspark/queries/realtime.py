"""Batch queries that run real-time scoring and its individual stages on stored tables."""

from pyspark.sql import DataFrame, SparkSession

from reelspark.operators import backtests, evaluation, histories, realtime
from reelspark.plans import models, recommendations
from reelspark.queries.inputs import load_dataset_model
from reelspark.sources.datasets import (
    read_dataset_table,
    read_dataset_tables,
    working_store,
)
from reelspark.tables import (
    MOVIE_FACTORS,
    MOVIE_NEIGHBOURS,
    RATING_EVENTS,
    RATINGS,
    RECENT_LISTS,
    USER_FACTORS,
)


def recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's 20 latest ratings for the real-time scoring cache."""
    return recommendations.export_recent_ratings(
        working_store(spark, data_dir, RATINGS)
    )


def cached_recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a dump of the recent ratings cache into typed rows."""
    return histories.from_cache_lists(read_dataset_table(spark, data_dir, RECENT_LISTS))


def seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movies rated by each currently active user."""
    return histories.get_seen_items(
        *read_dataset_tables(spark, data_dir, RATINGS, RATING_EVENTS)
    )


def event_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating event to all stored neighbours of its movie."""
    return realtime.get_event_neighbours(
        *read_dataset_tables(spark, data_dir, RATING_EVENTS, MOVIE_NEIGHBOURS)
    )


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbours of each event's movie that the user has not rated."""
    return realtime.get_event_candidates(
        *read_dataset_tables(spark, data_dir, RATING_EVENTS, MOVIE_NEIGHBOURS, RATINGS),
        seen=False
    )


def seen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbours of each event's movie that the user has already rated."""
    return realtime.get_event_candidates(
        *read_dataset_tables(spark, data_dir, RATING_EVENTS, MOVIE_NEIGHBOURS, RATINGS),
        seen=True
    )


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 unseen and top 20 seen candidates for each rating event, ranked by similarity."""
    return realtime.top_candidates(
        *read_dataset_tables(spark, data_dir, RATING_EVENTS, MOVIE_NEIGHBOURS, RATINGS)
    )


def candidate_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent ratings used as positive or negative evidence for each user's candidates."""
    return realtime.collect_current_evidence(
        *read_dataset_tables(spark, data_dir, RATINGS, MOVIE_NEIGHBOURS)
    )


def evidence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recent ratings used as positive and negative evidence per user and candidate."""
    return realtime.compute_priority_scores(candidate_evidence(spark, data_dir)).drop(
        "score"
    )


def priority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed every user's real-time recommendations from the stored ratings before the stream starts."""
    recs_df = recommendations.seed_stream_recs(
        working_store(spark, data_dir, RATINGS, MOVIE_NEIGHBOURS)
    )
    return recs_df.select("uid", "mid", "pos", "n_pos", "n_neg", "score")


def event_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected recommendations for each rating event from the user's point-in-time history."""
    return realtime.event_recs(
        *read_dataset_tables(spark, data_dir, RATING_EVENTS, RATINGS, MOVIE_NEIGHBOURS)
    )


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank the candidates for each user's latest rating event using the saved model."""
    input_dfs = read_dataset_tables(
        spark, data_dir, RATING_EVENTS, RATINGS, MOVIE_NEIGHBOURS
    )
    return realtime.rerank_candidates(*input_dfs, load_dataset_model(spark, data_dir))


def realtime_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often real-time recommendations were later rated and liked, by list position."""
    recs_df = realtime.build_current_recs(
        *read_dataset_tables(spark, data_dir, RATINGS, MOVIE_NEIGHBOURS)
    )
    return evaluation.hit_rate_by_position(
        recs_df, read_dataset_table(spark, data_dir, RATING_EVENTS)
    )


def tune_realtime_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest twelve scoring configurations on rating events and flag the one that best predicts later likes."""
    input_dfs = read_dataset_tables(
        spark, data_dir, RATING_EVENTS, RATINGS, MOVIE_NEIGHBOURS
    )
    return backtests.tune_scoring(*input_dfs, backtests.build_scoring_grid())


def learn_candidate_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker on candidate features and return each event's candidates with original and learned ranks."""
    store = working_store(
        spark, data_dir, RATINGS, MOVIE_NEIGHBOURS, USER_FACTORS, MOVIE_FACTORS
    )
    return models.train_candidate_ranker(
        store, read_dataset_table(spark, data_dir, RATING_EVENTS)
    )
