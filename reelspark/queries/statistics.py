"""Popularity, quality and activity reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelspark.functions.scores import mean_score
from reelspark.operators import catalogue, sketches, statistics
from reelspark.operators.ranking import explode_recs
from reelspark.plans import statistics as jobs
from reelspark.sources.datasets import (
    read_dataset_table,
    read_dataset_tables,
    working_store,
)
from reelspark.tables import MOVIES, RATING_EVENTS, RATINGS, TAGGINGS

MONTHLY_ACTIVITY = """
WITH rated AS (
  SELECT yearmonth, count(*) AS n_ratings, count(DISTINCT uid) AS n_users, count(DISTINCT mid) AS n_movies
  FROM (SELECT year_month(ts) AS yearmonth, uid, mid FROM ratings) GROUP BY yearmonth
), tagged AS (
  SELECT yearmonth, count(*) AS n_taggings
  FROM (SELECT year_month(ts) AS yearmonth FROM taggings) GROUP BY yearmonth
)
SELECT yearmonth, coalesce(n_ratings, 0) AS n_ratings, coalesce(n_users, 0) AS n_users,
       coalesce(n_movies, 0) AS n_movies, coalesce(n_taggings, 0) AS n_taggings
FROM rated FULL JOIN tagged USING (yearmonth)
"""


def rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the statistics job and return the union of its four output tables."""
    store = working_store(spark, data_dir, RATINGS, MOVIES)
    jobs.run_statistics(store)

    def to_common_schema(
        statistic: str, df: DataFrame, bucket: Column, value_col: str
    ) -> DataFrame:
        pos = col("pos") if "pos" in df.columns else lit(None).cast("int")
        return df.select(
            lit(statistic),
            bucket.cast("string"),
            "mid",
            pos,
            col(value_col).cast("double"),
        )

    statistic_dfs = [
        to_common_schema(
            "count", store.read(jobs.RATING_COUNTS), lit("all"), "n_ratings"
        ),
        to_common_schema(
            "monthly",
            store.read(jobs.MONTHLY_STATISTICS),
            col("yearmonth"),
            "n_ratings",
        ),
        to_common_schema(
            "average", store.read(jobs.AVERAGE_SCORES), lit("all"), "avg_score"
        ),
        to_common_schema(
            "genre_top",
            explode_recs(store.read(jobs.GENRE_TOP_MOVIES)),
            col("genre"),
            "score",
        ),
    ]
    return reduce(DataFrame.union, statistic_dfs).toDF(
        "statistic", "bucket", "mid", "pos", "amount"
    )


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie."""
    return statistics.rating_counts(read_dataset_table(spark, data_dir, RATINGS))


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie and month."""
    return statistics.compute_monthly_totals(
        read_dataset_table(spark, data_dir, RATINGS)
    ).select("yearmonth", "mid", "n_ratings")


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score per movie."""
    return statistics.compute_average_scores(
        statistics.compute_movie_totals(read_dataset_table(spark, data_dir, RATINGS))
    )


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users with at least one rating."""
    return statistics.get_distinct_users(read_dataset_table(spark, data_dir, RATINGS))


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct movies with at least one rating."""
    return statistics.get_distinct_items(read_dataset_table(spark, data_dir, RATINGS))


def year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings with a UTC ``yearmonth`` column added."""
    return statistics.with_year_month(read_dataset_table(spark, data_dir, RATINGS))


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per genre by mean score."""
    genres_df = catalogue.explode_genres(read_dataset_table(spark, data_dir, MOVIES))
    top_movies_df = statistics.genre_top_movies(
        genres_df, average_scores(spark, data_dir), "avg_score"
    )
    return top_movies_df.select("genre", "pos", "mid", "avg_score")


def genre_most_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top ten movies per genre by rating count."""
    most_rated_df = explode_recs(
        jobs.publish_genre_most_rated(working_store(spark, data_dir, RATINGS, MOVIES))
    )
    return most_rated_df.select(
        "genre", "pos", "mid", col("score").cast("long").alias("n_ratings")
    )


def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly activity with a Spark SQL query over the stored tables."""
    return jobs.run_sql(
        working_store(spark, data_dir, RATINGS, TAGGINGS), MONTHLY_ACTIVITY
    )


def refresh_monthly_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge rating events into the stored monthly statistics, without recomputing history."""
    store = working_store(spark, data_dir, RATINGS)
    jobs.refresh_monthly_statistics(
        store, read_dataset_table(spark, data_dir, RATING_EVENTS), batch_id=0
    )
    monthly_stats_df = store.read(jobs.MONTHLY_STATISTICS)
    return monthly_stats_df.select(
        "yearmonth", "mid", "n_ratings", "n_added", mean_score().alias("avg_score")
    )


def recent_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movies by rating count over the latest three months in the data."""
    return statistics.rank_recent_popular_movies(
        read_dataset_table(spark, data_dir, RATINGS)
    )


def monthly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per month by rating count, with their rank in the previous month."""
    return statistics.rank_monthly_top_movies(
        read_dataset_table(spark, data_dir, RATINGS)
    )


def monthly_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating count, distinct users, mean score and share of ratings per genre and month."""
    return statistics.compute_monthly_genre_trends(
        *read_dataset_tables(spark, data_dir, RATINGS, MOVIES)
    )


def credit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating count, mean score and most-rated movie per director, actor and language."""
    return statistics.compute_credit_statistics(
        *read_dataset_tables(spark, data_dir, MOVIES, RATINGS)
    )


def movie_score_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score statistics per movie from each user's latest rating of it.

    Deduplicating by user prevents repeat ratings and shared accounts from biasing the results.
    """
    return statistics.build_movie_score_profiles(
        read_dataset_table(spark, data_dir, RATINGS)
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity counts, mean score and first and last activity timestamps per user."""
    return statistics.build_user_profiles(
        *read_dataset_tables(spark, data_dir, RATINGS, TAGGINGS)
    )


def top_movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags per movie by distinct user count."""
    return catalogue.top_movie_tags(read_dataset_table(spark, data_dir, TAGGINGS))


def approx_genre_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per genre, by year and overall, from stored monthly sketches."""
    return sketches.estimate_genre_audiences(
        jobs.publish_audience_sketches(working_store(spark, data_dir, RATINGS, MOVIES))
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly percentiles of user activity and movie popularity, to size rating histories and detect skew."""
    return sketches.estimate_activity_quantiles(
        read_dataset_table(spark, data_dir, RATINGS)
    )
