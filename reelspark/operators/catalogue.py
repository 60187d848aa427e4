"""Transformations for the movie catalogue, its tags and the search documents built from both."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from reelspark.config import LIST_LENGTH
from reelspark.functions.text import parse_pipe_list
from reelspark.operators.joins import lookup
from reelspark.operators.ranking import top_k
from reelspark.tables import MOVIE_TEXT_FIELDS

LIST_FIELDS = ("lang", "genres", "director", "actors")


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Keep one row per movie: the maximum by struct ordering, so the result does not depend on row order."""
    max_entry = F.max(struct(*MOVIE_TEXT_FIELDS)).alias("entry")
    return movies.groupBy("mid").agg(max_entry).select("mid", "entry.*")


def parse_movie_attributes(movies: DataFrame) -> DataFrame:
    """Parse the pipe-delimited languages, genres, directors and actors into arrays."""
    return movies.withColumns(
        {name: parse_pipe_list(col(name)) for name in LIST_FIELDS}
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``mid`` and ``genre``."""
    return movies.select(
        "mid", explode(parse_pipe_list(col("genres"))).alias("genre")
    ).distinct()


def explode_credits(
    movies: DataFrame, fields: tuple[str, ...] = LIST_FIELDS
) -> DataFrame:
    """Return the distinct triples of ``mid``, ``credit`` (the name of a list field) and ``credit_name``."""
    unpivoted = movies.unpivot("mid", list(fields), "credit", "names")
    credit_name = explode(parse_pipe_list(col("names"))).alias("credit_name")
    return unpivoted.select("mid", "credit", credit_name).distinct()


def concat_tags(tag: Column) -> Column:
    """Aggregate non-null tags into a pipe-delimited string in code point order, or null if there are none."""
    return when(count(tag) > 0, array_join(sort_array(collect_list(tag)), "|"))


def distinct_tags(taggings: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``mid`` and non-null ``tag``, without normalising the tags."""
    return taggings.filter(col("tag").isNotNull()).select("mid", "tag").distinct()


def movie_tags(taggings: DataFrame) -> DataFrame:
    """Return each tagged movie's distinct ``tags`` as one string, with their count.

    Tags are deduplicated across the cluster first, so a task collects only the values that are output.
    """
    tags = concat_tags(col("tag")).alias("tags")
    return distinct_tags(taggings).groupBy("mid").agg(tags, count("*").alias("n_tags"))


def movies_with_tags(movies: DataFrame, taggings: DataFrame) -> DataFrame:
    """Add ``tags`` to every row of ``movies``; it is null for untagged movies."""
    return lookup(movies, movie_tags(taggings).drop("n_tags"), "mid", "left")


def search_documents(movies: DataFrame, taggings: DataFrame) -> DataFrame:
    """Build one search document per movie from its catalogue entry and tags."""
    return deduplicate_movies(movies).join(
        movie_tags(taggings).drop("n_tags"), "mid", "left"
    )


def find_tag_changes(
    movies: DataFrame, stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the catalogue movies that gain a tag from ``incoming``, with their old and new tags."""
    affected_ids = (
        incoming.select("mid")
        .distinct()
        .join(movies.select("mid").distinct(), "mid", "left_semi")
    )
    all_tags = stored.select("mid", "tag", lit(True).alias("stored")).union(
        incoming.select("mid", "tag", lit(False))
    )
    return (
        lookup(all_tags.filter(col("tag").isNotNull()), affected_ids, "mid")
        .groupBy("mid", "tag")
        .agg(F.max("stored").alias("stored"))
        .groupBy("mid")
        .agg(
            concat_tags(when(col("stored"), col("tag"))).alias("old_tags"),
            concat_tags(col("tag")).alias("new_tags"),
            count_if(~col("stored")).alias("n_added"),
        )
        .filter("n_added > 0")
    )


def count_tag_votes(taggings: DataFrame) -> DataFrame:
    """Count distinct users per movie and non-empty tag."""
    non_empty = taggings.filter(col("tag") != "")
    return non_empty.groupBy("mid", "tag").agg(count_distinct("uid").alias("n_users"))


def top_movie_tags(taggings: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each movie's top ``k`` tags by user count, with the number of movies that have each tag."""
    votes = count_tag_votes(taggings)
    movie_counts = votes.groupBy("tag").agg(count("*").alias("n_movies"))
    top_tags = top_k(votes, ["mid"], [desc("n_users"), "tag"], k)
    return lookup(top_tags, movie_counts, "tag").select(
        "mid", "pos", "tag", "n_users", "n_movies"
    )
