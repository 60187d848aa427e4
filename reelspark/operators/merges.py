"""Upsert an incoming batch into stored data, labelling each row with an ``outcome``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, struct, when

from reelspark.functions.scores import has_finite_score
from reelspark.tables import MOVIE_TEXT_FIELDS


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating with a finite score per user and movie; ties go to the highest score."""
    latest = F.max(struct("ts", "score")).alias("latest")
    deduplicated = ratings.filter(has_finite_score()).groupBy("uid", "mid").agg(latest)
    return deduplicated.select("uid", "mid", "latest.score", "latest.ts")


def merge_movies(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert movies, returning one row per movie in either input. An incoming record fully replaces the stored one."""
    aligned = _merge_by_max(stored, incoming, ["mid"], struct(*MOVIE_TEXT_FIELDS))
    merged = aligned.withColumn("entry", coalesce("new", "old"))
    return merged.select(
        "mid", "entry.*", _merge_outcome(col("new") != col("old")), "n_stored"
    )


def merge_ratings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ratings, returning one row per user and movie. A late-arriving rating never overwrites a newer one."""
    aligned = _merge_by_max(
        stored.filter(has_finite_score()),
        incoming.filter(has_finite_score()),
        ["uid", "mid"],
        struct("ts", "score"),
    )
    merged = aligned.withColumn("entry", greatest("new", "old"))
    return merged.select(
        "uid", "mid", "entry.score", "entry.ts", _merge_outcome(col("new") > col("old"))
    )


def _merge_by_max(
    stored: DataFrame, incoming: DataFrame, keys: list[str], record: Column
) -> DataFrame:
    """Deduplicate each input to its maximum ``record`` per key and align the two in a single aggregation."""
    combined = stored.select(*keys, record.alias("old")).unionByName(
        incoming.select(*keys, record.alias("new")), allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(
        F.max("old").alias("old"),
        F.max("new").alias("new"),
        count("old").alias("n_stored"),
    )


def _merge_outcome(is_updated: Column) -> Column:
    is_inserted = col("old").isNull()
    return (
        when(is_inserted, "inserted")
        .when(is_updated, "updated")
        .otherwise("unchanged")
        .alias("outcome")
    )
