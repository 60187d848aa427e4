"""Queries that run each streaming job over a replayed log and return its final output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.streaming import StreamingQuery

from reelspark.functions.scores import mean_score
from reelspark.operators.ranking import explode_recs
from reelspark.operators.sketches import heavy_hitters
from reelspark.plans.end_to_end import run_all
from reelspark.plans.models import load_model
from reelspark.plans.recommendations import publish_movie_neighbours
from reelspark.queries.inputs import restore_delivery
from reelspark.sources.datasets import read_dataset_table, working_store
from reelspark.sources.store import Store
from reelspark.streaming import (
    documents,
    ingest,
    models,
    recommendations,
    sessions,
    statistics,
)
from reelspark.streaming.sources import Replay
from reelspark.tables import (
    MOVIE_FACTORS,
    MOVIE_NEIGHBOURS,
    MOVIES,
    RATING_EVENTS,
    RATING_LINES,
    RATING_MESSAGES,
    RATINGS,
    RECENT_LISTS,
    STREAM_RECS,
    TAGGINGS,
    USER_FACTORS,
    Table,
)


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw rating topic so it can be replayed after the broker's retention period expires."""
    return (
        _replay_stream(spark, data_dir, ingest.archive_messages, RATING_MESSAGES)
        .read(RATING_MESSAGES)
        .drop("arrived_at")
    )


def stream_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating topic into a typed event log, quarantining malformed messages."""
    store = _replay_stream(spark, data_dir, ingest.log_rating_events, RATING_MESSAGES)
    return store.read(ingest.EVENT_LOG).drop("arrived_at")


def stream_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each rating file once on arrival and return loaded and rejected row counts per file."""
    store = working_store(spark, data_dir)
    _play(
        ingest.load_rating_files,
        Replay.of_files(read_dataset_table(spark, data_dir, RATING_LINES)),
        store,
    )
    return ingest.file_load_log(store)


def stream_ratings_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated rating events to the stored ratings and return the appended rows."""
    return _replay_stream(
        spark, data_dir, ingest.append_new_ratings, RATING_EVENTS, RATINGS
    ).read(ingest.APPENDED_RATINGS)


def stream_recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the 20 latest rating events per user."""
    store = _replay_stream(
        spark, data_dir, recommendations.keep_recent_ratings, RATING_EVENTS
    )
    return store.read(recommendations.RECENT_RATINGS)


def stream_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the real-time job over the rating messages and return each user's final recommendations."""
    store = _replay_stream(
        spark,
        data_dir,
        recommendations.recommend_from_messages,
        RATING_MESSAGES,
        RATINGS,
        MOVIE_NEIGHBOURS,
    )
    return _read_exploded_recs(store, STREAM_RECS)


def stream_recs_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the real-time job with cached rating histories, ranking movies that each user has already rated."""
    job = recommendations.recommend_from_cache
    store = _replay_stream(
        spark, data_dir, job, RATING_MESSAGES, RATINGS, MOVIE_NEIGHBOURS, RECENT_LISTS
    )
    return _read_exploded_recs(store, recommendations.CACHE_RECS)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-swap the saved model's similarity lists into the running real-time job and return the final recommendations.

    ``lists_revision`` is 1 for a user last scored before the swap, and 2 for one scored after it.
    """
    store = working_store(spark, data_dir, RATINGS, MOVIE_NEIGHBOURS, MOVIE_FACTORS)
    replay = Replay.of_log(read_dataset_table(spark, data_dir, RATING_EVENTS))
    query = recommendations.recommend_from_events(
        replay.stream, store, interval=0, follow_neighbours=True
    )
    replay.play(query, after_first=partial(publish_movie_neighbours, store))
    return explode_recs(store.read(STREAM_RECS), keep_empty=True).select(
        "uid", "pos", "mid", "score", "lists_revision"
    )


def files_to_stream_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, statistics, tuning, offline and real-time jobs in order and return the final recommendations."""
    store = working_store(spark, data_dir)
    messages_df = read_dataset_table(spark, data_dir, RATING_MESSAGES)
    run_realtime_job = partial(
        _play, recommendations.recommend_from_messages, _replay_of(messages_df), store
    )
    run_all(store, "delivery", restore_delivery(spark, data_dir), run_realtime_job)
    return _read_exploded_recs(store, STREAM_RECS)


def stream_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the tags in the search documents as tagging events arrive."""
    documents_df = _replay_stream(
        spark, data_dir, documents.keep_document_tags, TAGGINGS, MOVIES
    ).read(documents.LIVE_DOCUMENTS)
    return documents_df.select(
        "mid", "tags", size("tag_list").cast("long").alias("n_tags")
    )


def stream_movie_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the all-time rating count and mean score per movie."""
    store = _replay_stream(
        spark, data_dir, statistics.keep_movie_statistics, RATING_EVENTS, RATINGS
    )
    return store.read(statistics.MOVIE_STATISTICS)


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten movies by distinct user count in each 24-hour sliding window."""
    return _replay_stream(
        spark, data_dir, statistics.keep_trending_movies, RATING_EVENTS
    ).read(statistics.TRENDING_MOVIES)


def stream_genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten movies per genre by the mean score of their rating events."""
    store = _replay_stream(
        spark, data_dir, statistics.keep_genre_top_movies, RATING_EVENTS, MOVIES
    )
    return explode_recs(store.read(statistics.LIVE_GENRE_TOP))


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users and movies that account for at least 1% of rating events, using bounded memory."""
    store = _replay_stream(spark, data_dir, statistics.keep_frequent_ids, RATING_EVENTS)
    return heavy_hitters(store.read(statistics.FREQUENT_IDS))


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's rating events."""
    sessions_df = _replay_stream(
        spark, data_dir, sessions.keep_sessions, RATING_EVENTS
    ).read(sessions.SESSIONS)
    n_events = col("n_ratings").alias("n_events")
    return sessions_df.select(
        "uid",
        "first_ts",
        "last_ts",
        n_events,
        "n_movies",
        mean_score().alias("avg_score"),
    )


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the saved model's daily prediction error and coverage to determine when to retrain."""
    store = _replay_stream(
        spark,
        data_dir,
        models.watch_model_error,
        RATING_EVENTS,
        USER_FACTORS,
        MOVIE_FACTORS,
    )
    return store.read(models.MODEL_ERROR)


def stream_factor_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the saved model from rating events and return all of its factor vectors."""
    store = _replay_stream(
        spark,
        data_dir,
        models.update_factors,
        RATING_EVENTS,
        USER_FACTORS,
        MOVIE_FACTORS,
    )
    return load_model(store).stacked()


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    log_table: Table,
    *stored: Table
) -> Store:
    store = working_store(spark, data_dir, *stored)
    _play(job, _replay_of(read_dataset_table(spark, data_dir, log_table)), store)
    return store


def _replay_of(log_df: DataFrame) -> Replay:
    return Replay.of_log(
        log_df, "arrived_at" if "arrived_at" in log_df.columns else "ts"
    )


def _play(job: Callable[..., StreamingQuery], replay: Replay, store: Store) -> None:
    replay.play(job(replay.stream, store, interval=0))


def _read_exploded_recs(store: Store, lists: Table) -> DataFrame:
    return explode_recs(store.read(lists).select("uid", "recs"), keep_empty=True)
