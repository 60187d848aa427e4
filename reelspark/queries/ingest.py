"""Queries for loading, upserting, erasing and auditing ingested data, and exporting search documents."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from reelspark.functions.lists import sort_array_by
from reelspark.operators import audits, catalogue, neighbours, records
from reelspark.plans import erasure, loading, updates
from reelspark.queries.inputs import (
    read_archived_delivery,
    restore_delivery,
    restored_files,
)
from reelspark.sources.connectors import Collection, Connector
from reelspark.sources.datasets import (
    read_dataset_table,
    read_dataset_tables,
    table_path,
    working_store,
)
from reelspark.sources.store import Store
from reelspark.tables import (
    MOVIE_LINES,
    MOVIE_NEIGHBOURS,
    MOVIE_TEXT_FIELDS,
    MOVIES,
    RATING_EVENTS,
    RATING_LINES,
    RATING_MESSAGES,
    RATINGS,
    SEARCH_DOCUMENTS,
    TAG_LINES,
    TAGGINGS,
    Table,
)
from reelspark.workspace import materialize, new_shared_path


def load_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job on the delivered files and return the published search documents."""
    store = working_store(spark, data_dir)
    loading.load_delivery(store, restore_delivery(spark, data_dir))
    return store.read(SEARCH_DOCUMENTS)


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the catalogue files into a typed table."""
    return _load_feed(spark, data_dir, loading.MOVIE_FEED)


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the rating files into a typed table."""
    return _load_feed(spark, data_dir, loading.RATING_FEED)


def load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of the tag files into a typed table."""
    return _load_feed(spark, data_dir, loading.TAG_FEED)


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every rating message, returning its parseable fields and an error reason if it is malformed."""
    parsed_df = records.parse_records(
        read_dataset_table(spark, data_dir, RATING_MESSAGES),
        records.RATING_MESSAGE_FORMAT,
        "flag",
        "payload",
    )
    return parsed_df.select("msg_id", "uid", "mid", "score", "ts", "reason")


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the delivery's malformed lines with their file name and error reason, for the data provider."""
    return loading.report_malformed(
        working_store(spark, data_dir), read_archived_delivery(spark, data_dir)
    )


def strict_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored tables only if the whole delivery is valid, and report the resulting row counts."""
    store = working_store(spark, data_dir, MOVIES, RATINGS, TAGGINGS)
    try:
        validation_results, replaced = (
            loading.load_delivery(
                store, read_archived_delivery(spark, data_dir), strict=True
            ),
            True,
        )
    except loading.MalformedDelivery as exc:
        validation_results, replaced = exc.checked, False
    report_dfs = [
        store.read(result.feed.table).agg(
            lit(result.feed.table.name).alias("table_name"),
            lit(result.n_lines).cast("long").alias("n_lines"),
            lit(result.n_malformed).cast("long").alias("n_malformed"),
            lit(replaced).alias("replaced"),
            count("*").alias("n_stored"),
        )
        for result in validation_results
    ]
    return reduce(DataFrame.union, report_dfs)


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue through a connector, using its declared schema."""
    return Connector("parquet", {"path": table_path(data_dir, MOVIES)}).read(
        spark, MOVIES
    )


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested neighbour lists to an ORC store, then read them back as one row per edge."""
    store = Store(spark, new_shared_path(spark, "store"), "orc")
    return neighbours.explode_edges(
        store.replace(
            MOVIE_NEIGHBOURS, read_dataset_table(spark, data_dir, MOVIE_NEIGHBOURS)
        )
    )


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write table copies clustered for user and movie lookups, and return per-key statistics for each copy."""
    store = working_store(spark, data_dir, *loading.LAYOUTS)
    loading.write_clustered(store)
    key_dfs = [
        store.read(clustered_table).select(
            lit(f"{table.name}_by_{clustered_table.cluster_by}").alias("layout"),
            col(clustered_table.cluster_by).alias("id"),
            (lit(None).cast("long") if table == MOVIES else col("ts")).alias("ts"),
        )
        for table, clustered_tables in loading.LAYOUTS.items()
        for clustered_table in clustered_tables
    ]
    grouped_by_key = reduce(DataFrame.union, key_dfs).groupBy("layout", "id")
    return grouped_by_key.agg(
        count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def export_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the search index feed from the stored tables and read it back."""
    return loading.export_search_documents(
        working_store(spark, data_dir, MOVIES, TAGGINGS)
    )


def refresh_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export only the documents changed by the delivered tags, and return their old and new tags."""
    store = working_store(spark, data_dir, MOVIES, TAGGINGS)
    return updates.refresh_search_documents(
        store, read_dataset_table(spark, data_dir, TAG_LINES)
    )


def movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each tagged movie's distinct tags into a pipe-delimited string."""
    return catalogue.movie_tags(read_dataset_table(spark, data_dir, TAGGINGS))


def movies_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the catalogue to each movie's aggregated tags."""
    return catalogue.movies_with_tags(
        *read_dataset_tables(spark, data_dir, MOVIES, TAGGINGS)
    )


def movie_attribute_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalogue's languages, genres, directors and actors into array columns."""
    return catalogue.parse_movie_attributes(
        read_dataset_table(spark, data_dir, MOVIES)
    ).select("mid", "title", *catalogue.LIST_FIELDS)


def merge_movie_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered movies and return the catalogue with each movie's merge outcome."""
    store = working_store(spark, data_dir, MOVIES)
    return _with_outcomes(
        store,
        MOVIES,
        updates.merge_movie_delivery(
            store, read_dataset_table(spark, data_dir, MOVIE_LINES)
        ),
    )


def merge_rating_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered ratings and return the current ratings with each user-movie pair's merge outcome."""
    store = working_store(spark, data_dir, RATINGS)
    changes_df = updates.merge_rating_delivery(
        store, read_dataset_table(spark, data_dir, RATING_LINES)
    )
    return _with_outcomes(store, updates.CURRENT_RATINGS, changes_df)


def sync_external_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue and the neighbour lists, then sync both with the delivered catalogue.

    Parquet files simulate the external collections. Returns each key's sync action and resulting value.
    """
    documents_connector, lists_connector = (
        Connector("parquet", {"path": new_shared_path(spark, name)})
        for name in ("documents", "lists")
    )
    documents_connector.write(
        catalogue.deduplicate_movies(read_dataset_table(spark, data_dir, MOVIES))
    )
    lists_connector.write(read_dataset_table(spark, data_dir, MOVIE_NEIGHBOURS))
    store = working_store(spark, data_dir)
    lines_df = read_dataset_table(spark, data_dir, MOVIE_LINES)
    document_actions_df, list_actions_df = updates.sync_collections(
        store, lines_df, documents_connector, lists_connector
    )

    def build_report(
        name: str, actions_df: DataFrame, collection: Collection, content_col: Column
    ) -> DataFrame:
        synced_df = collection.read().select("mid", content_col)
        return actions_df.join(synced_df, "mid", "left").select(
            lit(name).alias("collection_name"), "*"
        )

    doc_fields_col = array(*MOVIE_TEXT_FIELDS).alias("doc_fields")
    sorted_neighbours_col = sort_array_by("recs", lambda entry: -entry.score)[
        "mid"
    ].alias("neighbours")
    return build_report(
        "documents",
        document_actions_df,
        Collection(spark, documents_connector, MOVIES),
        doc_fields_col,
    ).unionByName(
        build_report(
            "lists",
            list_actions_df,
            Collection(spark, lists_connector, MOVIE_NEIGHBOURS),
            sorted_neighbours_col,
        ),
        allowMissingColumns=True,
    )


def erase_dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the user tables to a store, erase dormant users and return record counts per ID before and after."""
    store = working_store(spark, data_dir)
    erasure.replace_user_tables(
        store,
        {
            table: read_dataset_table(spark, data_dir, table)
            for table in erasure.USER_TABLES
        },
    )
    counts_before_df = materialize(
        erasure.count_records_by_id(store).withColumnRenamed("n", "n_before")
    )
    erasure.erase_dormant_users(
        store, read_dataset_table(spark, data_dir, RATING_EVENTS)
    )
    counts_after_df = erasure.count_records_by_id(store).withColumnRenamed(
        "n", "n_after"
    )
    return counts_before_df.join(counts_after_df, ["table_name", "id"], "left").fillna(
        {"n_after": 0}
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the stored tables, as a check before training or publishing."""
    return audits.audit_store(
        *read_dataset_tables(spark, data_dir, MOVIES, RATINGS, TAGGINGS)
    )


def event_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delay, out-of-order and duplicate metrics for rating events."""
    return audits.event_feed_health(
        *read_dataset_tables(spark, data_dir, RATING_EVENTS, MOVIE_NEIGHBOURS)
    )


def _load_feed(spark: SparkSession, data_dir: str, feed: loading.Feed) -> DataFrame:
    return loading.load_table(
        working_store(spark, data_dir),
        feed,
        restored_files(spark, data_dir, feed),
        "drop",
    )


def _with_outcomes(store: Store, table: Table, changes_df: DataFrame) -> DataFrame:
    outcomes_df = changes_df.select(*table.key, "outcome")
    return (
        store.read(table)
        .join(outcomes_df, list(table.key), "left")
        .fillna({"outcome": "unchanged"})
    )
