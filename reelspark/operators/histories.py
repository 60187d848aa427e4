"""Recent rating history per user, either current or as of an event.

Ratings are ordered by timestamp, then movie, then score. A *trigger* row holds a ``uid``, the
``trigger_mid`` that the user has just rated and their ``history``, newest first.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    get,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
)

from reelspark.config import HISTORY_LENGTH
from reelspark.functions.draws import bucket
from reelspark.functions.kernels.summaries import summarise_users
from reelspark.functions.scores import has_finite_score
from reelspark.operators import joins
from reelspark.operators.joins import HotKeys, lookup
from reelspark.operators.ordered import running_last_n, with_running_aggregates
from reelspark.operators.ranking import collect_sorted, top_k
from reelspark.operators.records import CACHE_ENTRY_FORMAT, parse_records
from reelspark.workspace import materialize

RATING_SORT_COLUMNS = ("ts", "mid", "score")
CACHE_KEY_PREFIX = "uid:"


def moment() -> Column:
    """Return a struct sort key that orders a user's ratings chronologically."""
    return struct(*RATING_SORT_COLUMNS)


def newest_first_order() -> list[Column]:
    """Return the sort expressions that order a history newest first."""
    return [desc(name) for name in RATING_SORT_COLUMNS]


def recent_ratings(ratings: DataFrame, k: int = HISTORY_LENGTH) -> DataFrame:
    """Return each user's ``k`` latest ratings with a finite score; ``pos`` 1 is the latest. Duplicates are kept."""
    latest = top_k(ratings.filter(has_finite_score()), ["uid"], newest_first_order(), k)
    return latest.select("uid", "pos", "mid", "score", "ts")


def nest_history(recent: DataFrame) -> DataFrame:
    """Collect the rows of ``recent`` into one ``history`` array per user."""
    return recent.groupBy("uid").agg(
        collect_sorted("pos", mid="mid", score="score").alias("history")
    )


def summarize_histories(
    ratings: DataFrame, k: int = HISTORY_LENGTH, keep_partials: bool = False
) -> DataFrame:
    """Return each user's ``k`` most ``recent`` ratings, newest first, and all movies they have ``seen``.

    Only ratings with a finite score count, and both columns are computed in one shuffle. Hot users (such as
    shared accounts) are sharded by movie, so their partial summaries merge without duplicates.
    ``ratings`` is read several times, so pass a scan or a materialized table.

    A caller that persists the result can save a pass with ``keep_partials``: if there are hot users, their partial
    summaries are left for :func:`merge_partial_summaries` and flagged in an extra ``is_share`` column.
    """
    valid_ratings = ratings.filter(has_finite_score() & col("uid").isNotNull()).select(
        "uid", *RATING_SORT_COLUMNS
    )
    schema = valid_ratings.select(
        "uid", array(moment()).alias("recent"), array("mid").alias("seen")
    ).schema

    def summarize_partitions(partitioned: DataFrame) -> DataFrame:
        sorted_ratings = partitioned.select(valid_ratings.columns).sortWithinPartitions(
            "uid"
        )
        return sorted_ratings.mapInArrow(
            partial(summarise_users, k=k), schema
        ).withColumn("seen", array_distinct("seen"))

    hot_keys = HotKeys.of(valid_ratings, ["uid"], joins.SALTED_ROWS)
    with_shard_counts = hot_keys.mark(valid_ratings)
    shard = bucket(col("n_shards"), "mid")
    if keep_partials and hot_keys.n_keys:
        # Route hot-user shards to dedicated partitions so that the regular partitions do not grow.
        n_partitions = int(
            ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_hot_partitions = min(hot_keys.n_shards, n_partitions)
        partition_id = when(
            col("n_shards") > 1, n_partitions + bucket(n_hot_partitions, "uid", shard)
        ).otherwise(bucket(n_partitions, "uid"))
        summaries = summarize_partitions(
            with_shard_counts.repartitionById(
                n_partitions + n_hot_partitions, partition_id
            )
        )
        return summaries.withColumn("is_share", spark_partition_id() >= n_partitions)
    regular_summaries = summarize_partitions(
        with_shard_counts.filter("n_shards = 1").repartition("uid")
    )
    if not hot_keys.n_keys:
        return regular_summaries
    partial_summaries = summarize_partitions(
        with_shard_counts.filter("n_shards > 1").repartition("uid", shard)
    )
    return regular_summaries.union(merge_partial_summaries(partial_summaries, k))


def merge_partial_summaries(
    partial_summaries: DataFrame, k: int = HISTORY_LENGTH
) -> DataFrame:
    """Merge the per-shard summaries from :func:`summarize_histories` into one row per user."""
    recent, seen = (flatten(collect_list(name)) for name in ("recent", "seen"))
    return partial_summaries.groupBy("uid").agg(
        F.slice(sort_array(recent, asc=False), 1, k).alias("recent"), seen.alias("seen")
    )


def build_latest_triggers(ratings: DataFrame, k: int = HISTORY_LENGTH) -> DataFrame:
    """Build one trigger per user from their latest rating with a finite score, with the movies they have ``seen``."""
    trigger_mid = get("recent", 0)["mid"].alias("trigger_mid")
    history = arrays_zip(
        *[col("recent")[name].alias(name) for name in ("mid", "score")]
    ).alias("history")
    return summarize_histories(ratings, k).select("uid", history, trigger_mid, "seen")


def build_event_triggers(
    events: DataFrame, ratings: DataFrame, k: int = HISTORY_LENGTH
) -> DataFrame:
    """Build one trigger per event with a finite score, with its ``event_id``, ``moment`` and point-in-time history.

    The history combines stored ratings and events, and includes the event itself and all its duplicates.
    """
    columns = ["uid", *RATING_SORT_COLUMNS]
    valid_events = events.filter(has_finite_score()).select("event_id", *columns)
    first_event_times = valid_events.groupBy("uid").agg(F.min("ts").alias("start"))
    stored = lookup(ratings.filter(has_finite_score()), first_event_times, "uid")
    # Only the latest k ratings before a user's first event can appear in any history.
    prior_ratings = top_k(
        stored.filter("ts < start"), ["uid"], newest_first_order(), k
    ).select(columns)
    stored = prior_ratings.union(stored.filter("ts >= start").select(columns))
    # Likewise, k duplicates of an event fill a history, so cap them at k. All of them use the last one's history.
    capped_events = valid_events.groupBy(columns).agg(
        least(count("*"), lit(k)).alias("n")
    )
    capped_events = capped_events.select(
        *columns, explode(sequence(lit(1), "n")).alias("copy")
    )
    combined = materialize(
        stored.withColumn("last", lit(False)).union(
            capped_events.select(*columns, col("copy") == 1)
        )
    )
    histories = with_running_aggregates(
        combined,
        ["uid"],
        [*RATING_SORT_COLUMNS, "last"],
        history=running_last_n(struct("mid", "score"), k),
    )
    return lookup(valid_events, histories.filter("last").drop("last"), columns).select(
        "event_id",
        "uid",
        col("mid").alias("trigger_mid"),
        moment().alias("moment"),
        "history",
    )


def get_rated_pairs(*tables: DataFrame) -> DataFrame:
    """Return the distinct (``uid``, ``mid``) pairs across one or more tables."""
    pairs = tables[0].select("uid", "mid")
    for table in tables[1:]:
        pairs = pairs.union(table.select("uid", "mid"))
    return pairs.distinct()


def get_first_ratings(ratings: DataFrame) -> DataFrame:
    """Return each user's earliest rating of each movie."""
    earliest = ratings.groupBy("uid", "mid").agg(
        F.min(struct("ts", "score")).alias("earliest")
    )
    return earliest.select("uid", "mid", "earliest.score", "earliest.ts")


def get_seen_items(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return the movies rated by each of ``users``, with the timestamp of the first rating."""
    user_ratings = lookup(ratings, users.select("uid").distinct(), "uid", "left_semi")
    return user_ratings.groupBy("uid", "mid").agg(F.min("ts").alias("first_ts"))


def cache_key() -> Column:
    """Return the key under which the front end caches the ratings of ``uid``."""
    return concat(lit(CACHE_KEY_PREFIX), col("uid").cast("string")).alias("cache_key")


def parse_cache_key_uid() -> Column:
    """Parse the user id from ``cache_key``; null unless the key is the prefix plus a canonical decimal id."""
    uid = substr("cache_key", lit(len(CACHE_KEY_PREFIX) + 1)).try_cast("bigint")
    return when(
        col("cache_key") == concat(lit(CACHE_KEY_PREFIX), uid.cast("string")), uid
    )


def to_cache_lists(recent: DataFrame) -> DataFrame:
    """Serialize recent ratings to the front-end cache format: 'mid:score' entries under 'uid:<uid>'."""
    entries = transform(
        "history", lambda rating: concat_ws(":", rating.mid, rating.score)
    )
    return nest_history(recent).select(cache_key(), entries.alias("entries"))


def from_cache_lists(cache_lists: DataFrame, k: int = HISTORY_LENGTH) -> DataFrame:
    """Parse the first ``k`` entries of each user's cached list, dropping invalid entries and non-user keys."""
    user_lists = cache_lists.withColumn("uid", parse_cache_key_uid()).filter(
        col("uid").isNotNull()
    )
    entries = user_lists.select(
        "uid", posexplode(F.slice("entries", 1, k)).alias("pos", "line")
    )
    return parse_records(
        entries.withColumn("pos", col("pos") + 1), CACHE_ENTRY_FORMAT, "drop"
    )
