"""Popularity and score statistics for movies, genres and credits, and user activity statistics.

Counts include every rating row; averages use only finite scores. Ratings are pre-aggregated into additive
totals before joins, so a skewed key (a blockbuster or a shared account) contributes one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    least,
    sqrt,
    struct,
    when,
)

from reelspark.config import LIST_LENGTH
from reelspark.functions.dates import next_month, year_month
from reelspark.functions.scores import (
    is_like,
    mean_score,
    score_total_aggs,
    merge_total_aggs,
)
from reelspark.operators.catalogue import explode_credits, explode_genres
from reelspark.operators.joins import lookup
from reelspark.operators.merges import current_ratings
from reelspark.operators.ordered import (
    running_row_number,
    value_at_rank,
    with_rank_ranges,
    with_running_aggregates,
)
from reelspark.operators.ranking import top_k
from reelspark.workspace import materialize


def with_year_month(rows: DataFrame) -> DataFrame:
    """Add ``yearmonth``, the UTC month of ``ts``."""
    return rows.withColumn("yearmonth", year_month(col("ts")))


def compute_movie_totals(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and the count and sum of finite scores per movie."""
    return ratings.groupBy("mid").agg(*score_total_aggs())


def compute_monthly_totals(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and the count and sum of finite scores per month and movie."""
    return with_year_month(ratings).groupBy("yearmonth", "mid").agg(*score_total_aggs())


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Return the all-time number of rating rows per movie."""
    return compute_movie_totals(ratings).select("mid", "n_ratings")


def compute_average_scores(totals: DataFrame) -> DataFrame:
    """Compute mean scores from :func:`compute_movie_totals` output, skipping movies with no finite score."""
    return totals.filter("n_scored > 0").select("mid", mean_score().alias("avg_score"))


def get_distinct_users(ratings: DataFrame) -> DataFrame:
    """Return the distinct user ids in ``ratings``."""
    return ratings.select("uid").distinct()


def get_distinct_items(ratings: DataFrame) -> DataFrame:
    """Return the distinct movie ids in ``ratings``, including those missing from the catalogue."""
    return ratings.select("mid").distinct()


def genre_top_movies(
    genres: DataFrame, movie_metrics: DataFrame, metric_col: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` movies per genre, ranked by the ``metric_col`` column of ``movie_metrics``."""
    return top_k(
        genres.join(movie_metrics, "mid"), ["genre"], [desc(metric_col), "mid"], k
    )


def rank_recent_popular_movies(ratings: DataFrame, months: int = 3) -> DataFrame:
    """Rank all movies rated in the latest ``months`` months present in the data by rating count."""
    ratings_with_month = with_year_month(ratings)
    latest_months = (
        ratings_with_month.select("yearmonth")
        .distinct()
        .orderBy(desc("yearmonth"))
        .limit(months)
    )
    counts = materialize(
        ratings_with_month.join(broadcast(latest_months), "yearmonth", "left_semi")
        .groupBy("mid")
        .agg(count("*").alias("n_ratings"), count_distinct("uid").alias("n_users"))
    )
    return with_running_aggregates(
        counts, [], [desc("n_ratings"), "mid"], pos=running_row_number()
    )


def rank_monthly_top_movies(ratings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the ``k`` most rated movies per month, with their rank and rating count in the previous month."""
    counts = materialize(
        compute_monthly_totals(ratings).select("yearmonth", "mid", "n_ratings")
    )
    order_by = [desc("n_ratings"), "mid"]
    prev_ranks = with_running_aggregates(
        counts, ["yearmonth"], order_by, prev_pos=running_row_number()
    ).select(
        next_month(col("yearmonth")).alias("yearmonth"),
        "mid",
        "prev_pos",
        col("n_ratings").alias("prev_ratings"),
    )
    return (
        top_k(counts, ["yearmonth"], order_by, k)
        .join(prev_ranks, ["yearmonth", "mid"], "left")
        .fillna({"prev_ratings": 0})
        .select("yearmonth", "pos", "mid", "n_ratings", "prev_pos", "prev_ratings")
    )


def compute_monthly_genre_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count, distinct users, mean score and share of all ratings per month and genre."""
    ratings_with_month = with_year_month(ratings)
    monthly_counts = ratings_with_month.groupBy("yearmonth").agg(
        count("*").alias("n_month")
    )
    trends = (
        lookup(ratings_with_month, explode_genres(movies), "mid")
        .groupBy("yearmonth", "genre")
        .agg(*score_total_aggs(), count_distinct("uid").alias("n_users"))
    )
    return lookup(trends, monthly_counts, "yearmonth").select(
        "yearmonth",
        "genre",
        "n_ratings",
        "n_users",
        mean_score().alias("avg_score"),
        (col("n_ratings") / col("n_month")).alias("share"),
    )


def compute_credit_statistics(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute movie and rating counts, mean score and most rated movie per director, actor and language."""
    credits = explode_credits(movies, ("director", "actors", "lang"))
    most_rated_mid = F.min(struct(-col("n_ratings"), "mid"))["mid"]
    return (
        credits.join(compute_movie_totals(ratings), "mid", "left")
        .fillna({"n_ratings": 0})
        .groupBy("credit", "credit_name")
        .agg(
            count("*").alias("n_movies"),
            *merge_total_aggs(),
            most_rated_mid.alias("top_mid"),
        )
        .select(
            "credit",
            "credit_name",
            "n_movies",
            "n_ratings",
            mean_score().alias("avg_score"),
            "top_mid",
        )
    )


def build_movie_score_profiles(ratings: DataFrame) -> DataFrame:
    """Compute the mean, exact median and standard deviation of each movie's scores, using one rating per user."""
    histogram = materialize(
        current_ratings(ratings).groupBy("mid", "score").agg(count("*").alias("n"))
    )
    n, score = col("n"), col("score")
    means = histogram.groupBy("mid").agg((F.sum(n * score) / F.sum(n)).alias("mean"))
    median_low = value_at_rank("score", expr("(n_total + 1) div 2"))
    median_high = value_at_rank("score", expr("n_total div 2 + 1"))
    return (
        lookup(with_rank_ranges(histogram, ["mid"], "score", "n"), means, "mid")
        .groupBy("mid")
        .agg(
            F.sum(n).alias("n_votes"),
            F.sum(when(is_like(), n).otherwise(0)).alias("n_likes"),
            F.max("mean").alias("avg_score"),
            ((median_low + median_high) / 2).alias("median_score"),
            sqrt(F.sum(n * (score - col("mean")) ** 2) / F.sum(n)).alias("sd_score"),
        )
    )


def build_user_profiles(ratings: DataFrame, taggings: DataFrame) -> DataFrame:
    """Compute activity counts, mean score and first and last timestamps for each user who has rated or tagged."""
    rating_stats = ratings.groupBy("uid").agg(
        *score_total_aggs(),
        count_distinct("mid").alias("n_movies"),
        count_if(is_like()).alias("n_likes"),
        F.min("ts").alias("first_rated"),
        F.max("ts").alias("last_rated"),
    )
    tag_stats = taggings.groupBy("uid").agg(
        count_distinct("tag").alias("n_tags"),
        F.min("ts").alias("first_tagged"),
        F.max("ts").alias("last_tagged"),
    )
    count_defaults = dict.fromkeys(["n_ratings", "n_movies", "n_likes", "n_tags"], 0)
    return (
        rating_stats.join(tag_stats, "uid", "full")
        .fillna(count_defaults)
        .select(
            "uid",
            "n_ratings",
            "n_movies",
            "n_likes",
            mean_score().alias("avg_score"),
            "n_tags",
            least("first_rated", "first_tagged").alias("first_ts"),
            greatest("last_rated", "last_tagged").alias("last_ts"),
        )
    )
