"""Streaming statistics.

Spark's streaming aggregations hold the running totals and emit the keys updated by each micro-batch.
None of them uses a watermark, because events must be counted however late they arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from reelspark.config import LIST_LENGTH, TRIGGER_SECONDS
from reelspark.functions.scores import (
    has_finite_score,
    mean_score,
    score_total_aggs,
    merge_total_aggs,
)
from reelspark.operators.catalogue import explode_genres
from reelspark.operators.joins import build_key_filter
from reelspark.operators.ranking import collect_sorted, top_k
from reelspark.operators.sketches import update_frequent_ids
from reelspark.operators.statistics import genre_top_movies
from reelspark.sources.store import Store, Transaction
from reelspark.streaming.sink import TriggerInterval, start_job
from reelspark.streaming.state import without_repeats
from reelspark.tables import MOVIES, RATINGS, Table
from reelspark.workspace import materialize

INITIAL_MOVIE_TOTALS = Table(
    "starting_movie_totals",
    "mid BIGINT, n_ratings BIGINT, n_scored BIGINT, score_sum DOUBLE, last_ts BIGINT",
)
MOVIE_STATISTICS = Table(
    "movie_statistics",
    "mid BIGINT, n_ratings BIGINT, n_live BIGINT, avg_score DOUBLE, last_ts BIGINT",
    key=("mid",),
)
TRENDING_MOVIES = Table(
    "trending_movies",
    "window_start BIGINT, pos INT, mid BIGINT, n_users BIGINT",
    key=("window_start",),
)
LIVE_AVERAGES = Table(
    "live_averages", "mid BIGINT, avg_score DOUBLE, n_ratings BIGINT", key=("mid",)
)
LIVE_GENRE_TOP = Table(
    "live_genre_top_movies",
    "genre STRING, recs ARRAY<STRUCT<mid: BIGINT, avg_score: DOUBLE, n_ratings: BIGINT>>",
)
FREQUENT_IDS = Table("frequent_ids", "kind STRING, id BIGINT, n BIGINT")


def keep_movie_statistics(
    events: DataFrame, store: Store, interval: TriggerInterval = TRIGGER_SECONDS
) -> StreamingQuery:
    """Maintain each movie's rating count and average score, seeded from the stored ratings on the first run."""

    def aggregate_totals(ratings_df: DataFrame) -> DataFrame:
        return ratings_df.groupBy("mid").agg(
            *score_total_aggs(), F.max("ts").alias("last_ts")
        )

    if not store.has(INITIAL_MOVIE_TOTALS):
        with store.transaction() as transaction:
            initial_df = transaction.replace(
                INITIAL_MOVIE_TOTALS, aggregate_totals(store.read(RATINGS))
            )
            transaction.replace(
                MOVIE_STATISTICS,
                initial_df.withColumns({"n_live": lit(0), "avg_score": mean_score()}),
            )

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        initial_df = store.read(
            INITIAL_MOVIE_TOTALS, only=build_key_filter(batch_df, "mid")
        ).withColumn("n_live", lit(0))
        by_movie = initial_df.unionByName(
            batch_df.withColumn("n_live", col("n_ratings"))
        ).groupBy("mid")
        totals_df = by_movie.agg(
            *merge_total_aggs(),
            F.sum("n_live").alias("n_live"),
            F.max("last_ts").alias("last_ts"),
        )
        transaction.upsert(
            MOVIE_STATISTICS, totals_df.withColumn("avg_score", mean_score())
        )

    return start_job(
        MOVIE_STATISTICS.name,
        aggregate_totals(events),
        store,
        [MOVIE_STATISTICS],
        process_batch,
        interval,
        "update",
    )


def keep_trending_movies(
    events: DataFrame,
    store: Store,
    interval: TriggerInterval = TRIGGER_SECONDS,
    window_seconds: int = 86_400,
    slide_seconds: int = 21_600,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Maintain the top ``k`` movies by distinct user count in each sliding window over ``ts``."""
    if slide_seconds < 1 or window_seconds < 1 or window_seconds % slide_seconds:
        raise ValueError("window_seconds must be a positive multiple of slide_seconds")
    last_start = col("ts") - pmod("ts", lit(slide_seconds))
    window_starts = sequence(
        last_start - (window_seconds - slide_seconds),
        last_start,
        lit(slide_seconds).cast("long"),
    )
    windowed_df = events.select(
        explode(window_starts).alias("window_start"), "mid", "uid"
    )
    user_counts_df = (
        without_repeats(windowed_df)
        .groupBy("window_start", "mid")
        .agg(count("*").alias("n_users"))
    )

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        # User counts never decrease, so a window's new top k can only come from its previous top k and the updated movies.
        previous_top_df = store.read(
            TRENDING_MOVIES, only=build_key_filter(batch_df, "window_start")
        ).drop("pos")
        candidates_df = (
            previous_top_df.unionByName(batch_df)
            .groupBy("window_start", "mid")
            .agg(F.max("n_users").alias("n_users"))
        )
        transaction.upsert(
            TRENDING_MOVIES,
            top_k(candidates_df, ["window_start"], [desc("n_users"), "mid"], k),
        )

    return start_job(
        TRENDING_MOVIES.name,
        user_counts_df,
        store,
        [TRENDING_MOVIES],
        process_batch,
        interval,
        "update",
    )


def keep_genre_top_movies(
    events: DataFrame,
    store: Store,
    interval: TriggerInterval = TRIGGER_SECONDS,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Maintain each genre's top ``k`` movies by average streamed score. Averages can decrease, so all are stored."""
    genres_df = materialize(explode_genres(store.read(MOVIES)))
    averages_df = (
        events.filter(has_finite_score())
        .groupBy("mid")
        .agg(avg("score").alias("avg_score"), count("*").alias("n_ratings"))
    )

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        merged_averages_df = (
            store.read(LIVE_AVERAGES)
            .join(batch_df, "mid", "left_anti")
            .unionByName(batch_df)
        )
        top_movies_df = genre_top_movies(genres_df, merged_averages_df, "avg_score", k)
        recs = collect_sorted(
            "pos", mid="mid", avg_score="avg_score", n_ratings="n_ratings"
        )
        transaction.upsert(LIVE_AVERAGES, batch_df)
        transaction.replace(
            LIVE_GENRE_TOP, top_movies_df.groupBy("genre").agg(recs.alias("recs"))
        )

    return start_job(
        LIVE_GENRE_TOP.name,
        averages_df,
        store,
        [LIVE_AVERAGES, LIVE_GENRE_TOP],
        process_batch,
        interval,
        "update",
    )


def keep_frequent_ids(
    events: DataFrame, store: Store, interval: TriggerInterval = TRIGGER_SECONDS
) -> StreamingQuery:
    """Maintain a fixed-size heavy-hitters sketch of user and movie IDs."""

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.replace(
            FREQUENT_IDS, update_frequent_ids(store.read(FREQUENT_IDS), batch_df)
        )

    return start_job(
        FREQUENT_IDS.name,
        events.select("uid", "mid"),
        store,
        [FREQUENT_IDS],
        process_batch,
        interval,
    )
