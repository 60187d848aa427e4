"""Queries for item-item similarity between movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_entries, sort_array

from reelspark.config import EVIDENCE_MIN_SIM
from reelspark.operators import approximate, components, cooccurrence, neighbours, tiles
from reelspark.operators.ranking import explode_recs
from reelspark.plans import recommendations, updates
from reelspark.sources.datasets import (
    read_dataset_table,
    read_dataset_tables,
    working_store,
)
from reelspark.tables import MOVIE_FACTORS, MOVIE_NEIGHBOURS, MOVIES, RATINGS, TAGGINGS


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all movie pairs whose saved factors have a cosine similarity above 0.6."""
    return tiles.compute_cosine_pairs(
        read_dataset_table(spark, data_dir, MOVIE_FACTORS)
    )


def movie_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every movie's exact neighbour list from the saved model."""
    neighbours_df = recommendations.publish_movie_neighbours(
        working_store(spark, data_dir, MOVIE_FACTORS)
    )
    edges_df = explode_recs(neighbours_df.withColumnRenamed("mid", "owner"))
    return edges_df.select("owner", "mid", "pos", "score").toDF(
        "mid", "sim_mid", "pos", "sim"
    )


def approx_movie_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar movie pairs by approximate search, which avoids an all-pairs comparison but may miss a few."""
    return approximate.approx_cosine_pairs(
        read_dataset_table(spark, data_dir, MOVIE_FACTORS)
    )


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pairs above the similarity threshold for evidence in real-time scoring."""
    return neighbours.filter_similar_pairs(
        neighbours.explode_edges(read_dataset_table(spark, data_dir, MOVIE_NEIGHBOURS)),
        EVIDENCE_MIN_SIM,
    )


def nest_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the pairs above the evidence threshold into one list per movie, by descending similarity."""
    neighbours_df = neighbours.nest_edges(similar_pairs(spark, data_dir))
    return neighbours_df.select(
        "mid", col("recs.mid").alias("sim_mids"), col("recs.score").alias("sims")
    )


def similarity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each stored list to a neighbour-to-similarity map and return its keys and values as arrays."""
    maps_df = neighbours.to_similarity_map(
        read_dataset_table(spark, data_dir, MOVIE_NEIGHBOURS)
    )
    sorted_entries_df = maps_df.select(
        "mid", sort_array(map_entries("sims")).alias("entries")
    )
    return sorted_entries_df.select(
        "mid", col("entries.key").alias("sim_mids"), col("entries.value").alias("sims")
    )


def similarity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored neighbour lists as edges for lookup by movie pair, flagging mutual edges."""
    return recommendations.publish_similarity_lookups(
        working_store(spark, data_dir, MOVIE_NEIGHBOURS)
    )


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the similarity between consecutive movies in each user's rating history."""
    consecutive_pairs_df = neighbours.get_consecutive_movies(
        read_dataset_table(spark, data_dir, RATINGS)
    )
    return neighbours.with_pair_similarity(
        consecutive_pairs_df,
        read_dataset_table(spark, data_dir, MOVIE_NEIGHBOURS),
        "next_mid",
    )


def extend_movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge movies with no neighbour list into the stored lists and return all edges, flagging the new ones."""
    store = working_store(spark, data_dir, MOVIE_NEIGHBOURS, MOVIE_FACTORS)
    added_edges_df = updates.extend_movie_neighbours(store).select(
        "mid", "sim_mid", lit(True).alias("added")
    )
    merged_edges_df = neighbours.explode_edges(store.read(MOVIE_NEIGHBOURS))
    return merged_edges_df.join(added_edges_df, ["mid", "sim_mid"], "left").fillna(
        {"added": False}
    )


def neighbour_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's published neighbour list with the list computed from the saved model."""
    return neighbours.diff_neighbour_lists(
        *read_dataset_tables(spark, data_dir, MOVIE_NEIGHBOURS, MOVIE_FACTORS)
    )


def widen_short_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multi-hop neighbours that expand short neighbour lists to at most 20 entries."""
    return neighbours.expand_short_lists(
        read_dataset_table(spark, data_dir, MOVIE_NEIGHBOURS)
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the similarity graph's connected components; real-time recommendations never cross between them."""
    return components.find_similarity_components(
        *read_dataset_tables(spark, data_dir, MOVIE_NEIGHBOURS, MOVIES)
    )


def co_liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 20 most similar movies, based on the co-occurrence of user likes."""
    return cooccurrence.co_liked_movies(read_dataset_table(spark, data_dir, RATINGS))


def tag_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar movies using only tags, so that unrated movies also get neighbours."""
    return cooccurrence.tag_similar_movies(
        read_dataset_table(spark, data_dir, TAGGINGS)
    )
