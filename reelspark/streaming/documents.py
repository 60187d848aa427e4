"""Streaming updates to the tags of search documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from reelspark.config import TRIGGER_SECONDS
from reelspark.operators.catalogue import deduplicate_movies
from reelspark.sources.connectors import Connector, upsert_and_send
from reelspark.sources.store import Store, Transaction
from reelspark.streaming.sink import TriggerInterval, start_job
from reelspark.streaming.state import as_first_batch, without_repeats
from reelspark.tables import MOVIE_TEXT_FIELDS, MOVIES, SEARCH_DOCUMENTS, Table

INITIAL_MOVIES = Table("starting_movies", MOVIES.schema, format="parquet")
# A tag may contain the pipe delimiter, so the array is stored alongside the concatenated field.
LIVE_DOCUMENTS = Table(
    "live_search_documents",
    f"{SEARCH_DOCUMENTS.schema}, tag_list ARRAY<STRING>",
    key=("mid",),
)


def keep_document_tags(
    taggings: DataFrame,
    store: Store,
    interval: TriggerInterval = TRIGGER_SECONDS,
    sink: Connector | None = None,
) -> StreamingQuery:
    """Seed one untagged document per catalogue movie, then upsert newly tagged ones to the store and ``sink``.

    Each movie's catalogue entry and tags are held in streaming state, so micro-batches read no tables.
    """
    if not store.has(INITIAL_MOVIES):
        store.replace(INITIAL_MOVIES, deduplicate_movies(store.read(MOVIES)))
    movies_df = as_first_batch(store, INITIAL_MOVIES).select(
        "mid", struct(*MOVIE_TEXT_FIELDS).alias("entry")
    )
    new_tags_df = without_repeats(
        taggings.filter(col("tag").isNotNull()).select("mid", "tag")
    )
    by_movie = movies_df.unionByName(new_tags_df, allowMissingColumns=True).groupBy(
        "mid"
    )
    updates_df = by_movie.agg(
        F.max("entry").alias("entry"), sort_array(collect_list("tag")).alias("tag_list")
    )

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        tags = when(size("tag_list") > 0, array_join("tag_list", "|")).alias("tags")
        documents_df = batch_df.filter(col("entry").isNotNull()).select(
            "mid", "entry.*", tags, "tag_list"
        )
        upsert_and_send(transaction, LIVE_DOCUMENTS, documents_df, sink)

    return start_job(
        LIVE_DOCUMENTS.name,
        updates_df,
        store,
        [LIVE_DOCUMENTS],
        process_batch,
        interval,
        "update",
    )
