"""Idempotent incremental jobs that update only the affected rows of a stored table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, sort_array, struct

from reelspark.operators import catalogue, merges, neighbours
from reelspark.operators.joins import lookup, build_key_filter
from reelspark.plans.loading import (
    MOVIE_FEED,
    RATING_FEED,
    TAG_FEED,
    accept_lines,
    append_rows,
)
from reelspark.sources.connectors import Collection, Connector
from reelspark.sources.store import Store
from reelspark.tables import (
    MOVIE_FACTORS,
    MOVIE_NEIGHBOURS,
    MOVIE_TEXT_FIELDS,
    MOVIES,
    RATING_SCHEMA,
    RATINGS,
    SEARCH_DOCUMENTS,
    TAGGINGS,
    Table,
)
from reelspark.workspace import run_concurrently, materialize, materialize_measured

CURRENT_RATINGS = Table("current_ratings", RATING_SCHEMA, key=("uid", "mid"))
ORIGIN_METADATA_KEY = "current_ratings_origin"
CHANGED_DOCUMENTS = Table(
    "changed_search_documents", SEARCH_DOCUMENTS.schema, format="json"
)


def merge_movie_delivery(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert raw movie lines into the catalogue, deduplicating it to one row per movie.

    Returns the rows written, each with its ``outcome``.
    """
    merged = merges.merge_movies(
        store.read(MOVIES), accept_lines(store, MOVIE_FEED, lines)
    )
    changes = materialize(
        merged.filter("outcome != 'unchanged' OR n_stored > 1").drop("n_stored")
    )
    store.upsert(MOVIES, changes)
    return changes


def merge_rating_delivery(store: Store, lines: DataFrame) -> DataFrame:
    """Upsert raw rating lines into ``CURRENT_RATINGS``, which holds one rating per user and movie.

    The table is first synced with ``RATINGS``: appends are merged incrementally, and an overwrite triggers
    a full rebuild. Returns the rows written for ``lines``, each with its ``outcome``.
    """
    _sync_current_ratings(store)
    changes = materialize(
        _get_rating_changes(store, accept_lines(store, RATING_FEED, lines))
    )
    store.upsert(CURRENT_RATINGS, changes)
    return changes


def refresh_search_documents(store: Store, lines: DataFrame) -> DataFrame:
    """Export full search documents for movies that get a new tag from ``lines``, and return the tag changes.

    The taggings and the search documents, if that table exists, are updated in the same commit. A batch
    that adds no tags, such as a replayed one, leaves the previous export in place.
    """
    movies, existing_tags = store.read_together(MOVIES, TAGGINGS)
    incoming_tags = accept_lines(store, TAG_FEED, lines)
    changes, metrics = materialize_measured(
        catalogue.find_tag_changes(movies, existing_tags, incoming_tags), n=count("*")
    )
    documents = catalogue.deduplicate_movies(movies).join(
        changes.select("mid", col("new_tags").alias("tags")), "mid"
    )
    with store.transaction() as transaction:
        writes = [
            partial(
                append_rows,
                transaction,
                TAGGINGS,
                incoming_tags.subtract(existing_tags),
            )
        ]
        if metrics["n"] or not store.has(CHANGED_DOCUMENTS):
            writes.append(partial(transaction.replace, CHANGED_DOCUMENTS, documents))
        if metrics["n"] and store.has(SEARCH_DOCUMENTS):
            writes.append(partial(transaction.upsert, SEARCH_DOCUMENTS, documents))
        run_concurrently(store.spark, writes)
    return changes


def sync_collections(
    store: Store, lines: DataFrame, movie_sink: Connector, neighbour_sink: Connector
) -> list[DataFrame]:
    """Sync two external collections with a full catalogue snapshot, given as raw movie lines.

    Afterwards ``movie_sink`` matches the snapshot exactly, and ``neighbour_sink`` holds only similarities between
    its movies. Changes are computed by diffing against each collection, so rerunning resumes an interrupted sync.
    Returns each collection's keys with their ``action``.
    """
    movies = materialize(
        catalogue.deduplicate_movies(accept_lines(store, MOVIE_FEED, lines))
    )
    movie_sink = Collection(store.spark, movie_sink, MOVIES)
    neighbour_sink = Collection(store.spark, neighbour_sink, MOVIE_NEIGHBOURS)
    run_concurrently(store.spark, [movie_sink.create, neighbour_sink.create])
    edges = neighbours.explode_edges(
        neighbour_sink.read().join(movies, "mid", "left_semi")
    )
    valid_edges = lookup(
        edges, movies.select(col("mid").alias("sim_mid")), "sim_mid", "left_semi"
    )
    sync_tasks = [
        partial(movie_sink.sync, movies, struct(*MOVIE_TEXT_FIELDS)),
        partial(
            neighbour_sink.sync, neighbours.nest_edges(valid_edges), sort_array("recs")
        ),
    ]
    return run_concurrently(store.spark, sync_tasks)


def extend_movie_neighbours(store: Store) -> DataFrame:
    """Merge movies that have factors but no neighbour list into the stored lists, and return the new edges."""
    new_edges = materialize(
        neighbours.find_missing_edges(
            store.read(MOVIE_NEIGHBOURS), store.read(MOVIE_FACTORS)
        )
    )
    existing_edges = neighbours.explode_edges(
        store.read(MOVIE_NEIGHBOURS, only=build_key_filter(new_edges, "mid"))
    )
    store.upsert(
        MOVIE_NEIGHBOURS, neighbours.nest_edges(existing_edges.unionByName(new_edges))
    )
    return new_edges


def _sync_current_ratings(store: Store) -> None:
    """Sync ``CURRENT_RATINGS`` with ``RATINGS``. The merge is idempotent, so concurrent rating changes are safe."""
    synced_state = store.note(ORIGIN_METADATA_KEY)
    source_state = {
        "replaced_at": store.replaced_at(RATINGS),
        "folders": store.folders(RATINGS),
    }
    if synced_state == source_state:
        return
    with store.transaction() as transaction:
        if synced_state and synced_state["replaced_at"] == source_state["replaced_at"]:
            transaction.upsert(
                CURRENT_RATINGS,
                _get_rating_changes(
                    store, store.read_beyond(RATINGS, synced_state["folders"])
                ),
            )
        else:
            transaction.replace(
                CURRENT_RATINGS, merges.current_ratings(store.read(RATINGS))
            )
        transaction.note(ORIGIN_METADATA_KEY, source_state)


def _get_rating_changes(store: Store, ratings: DataFrame) -> DataFrame:
    keys = ratings.select("uid", "mid").distinct()
    existing_ratings = store.read(
        CURRENT_RATINGS, only=lambda df: df.join(keys, ["uid", "mid"], "left_semi")
    )
    return merges.merge_ratings(existing_ratings, ratings).filter(
        "outcome != 'unchanged'"
    )
