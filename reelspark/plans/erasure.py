"""Erase dormant users from the user tables and the movie aggregates derived from them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, lit

from reelspark.config import ACTIVE_SINCE
from reelspark.operators import histories, statistics
from reelspark.operators.joins import broadcast_if_small, lookup
from reelspark.sources.store import Store
from reelspark.tables import RATINGS, RECENT_LISTS, TAGGINGS, USER_FACTORS, Table
from reelspark.workspace import materialize_measured, scratch_scope

USER_TABLES = (RATINGS, TAGGINGS, USER_FACTORS, RECENT_LISTS)
MOVIE_COUNTS = Table("movie_counts", "mid BIGINT, n_ratings BIGINT")
MOVIE_TAGS = Table("movie_tags", "mid BIGINT, tag STRING")
ERASURE_TABLES = (*USER_TABLES, MOVIE_COUNTS, MOVIE_TAGS)


def erase_dormant_users(
    store: Store, events: DataFrame, active_since: int = ACTIVE_SINCE
) -> list[str]:
    """Erase every user who is not in ``events`` and has neither rated nor tagged since ``active_since``.

    The four user tables and two aggregates are updated in one commit, which is skipped if no user is dormant.
    Cached lists whose key contains no user id are kept. Other tables and streaming state are not modified.

    Superseded folders are deleted if ``store`` itself wrote them in this run and no other table references
    them. The rest are returned: they may contain erased rows, so erasure is complete only once they are deleted.
    """
    snapshot = dict(zip(USER_TABLES, store.read_together(*USER_TABLES)))
    with_owner = {
        table: df.withColumn("owner", _user_id_column(table))
        for table, df in snapshot.items()
    }
    recent_activity = [
        snapshot[table].filter(col("ts") >= active_since)
        for table in (RATINGS, TAGGINGS)
    ]
    activity_flags = [
        df.select("owner", lit(False).alias("active")) for df in with_owner.values()
    ]
    activity_flags += [df.select("uid", lit(True)) for df in (events, *recent_activity)]
    users = (
        reduce(DataFrame.union, activity_flags)
        .dropna()
        .groupBy("owner")
        .agg(bool_or("active").alias("active"))
    )
    with scratch_scope(store.spark):
        dormant_users, metrics = materialize_measured(
            users.filter(~col("active")).select("owner"), n=count("*")
        )
        if metrics["n"]:
            dormant_users = broadcast_if_small(dormant_users, metrics["n"])
            retained = {
                table: lookup(df, dormant_users, "owner", "left_anti")
                for table, df in with_owner.items()
            }
            replace_user_tables(store, retained)
    return [folder for table in ERASURE_TABLES for folder in store.purge(table)]


def replace_user_tables(store: Store, table_dfs: Mapping[Table, DataFrame]) -> None:
    """Overwrite all ``USER_TABLES`` and rebuild per-movie rating counts and distinct tags in the same commit."""
    with store.transaction() as transaction:
        written = dict(zip(table_dfs, transaction.replace_all(table_dfs)))
        counts = statistics.rating_counts(written[RATINGS])
        tags = written[TAGGINGS].select("mid", "tag").distinct()
        transaction.replace_all({MOVIE_COUNTS: counts, MOVIE_TAGS: tags})


def count_records_by_id(store: Store) -> DataFrame:
    """Return the count ``n`` per ``table_name`` and ``id``: a user's rows, or a movie's ratings or non-null tags."""
    *user_dfs, movie_counts, movie_tags = store.read_together(*ERASURE_TABLES)
    count_dfs = [
        df.groupBy(_user_id_column(table)).count()
        for table, df in zip(USER_TABLES, user_dfs)
    ]
    count_dfs += [movie_counts, movie_tags.groupBy("mid").agg(count("tag"))]
    labelled_dfs = [
        df.select(lit(table.name), "*") for table, df in zip(ERASURE_TABLES, count_dfs)
    ]
    return reduce(DataFrame.union, labelled_dfs).toDF("table_name", "id", "n").dropna()


def _user_id_column(table: Table) -> Column:
    return histories.parse_cache_key_uid() if table == RECENT_LISTS else col("uid")
