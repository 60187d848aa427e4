"""Data quality reports for stored tables and live events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    size,
    struct,
    unix_seconds,
    when,
)

from reelspark.config import MAX_SCORE, MIN_SCORE
from reelspark.functions.dates import utc_date
from reelspark.functions.scores import finite_score
from reelspark.operators.joins import lookup
from reelspark.operators.ordered import (
    running_max,
    value_at_rank,
    with_rank_ranges,
    with_running_aggregates,
)
from reelspark.workspace import materialize

HALF_STAR_SCORES = [
    half_stars / 2 for half_stars in range(int(2 * MIN_SCORE), int(2 * MAX_SCORE) + 1)
]


def audit_store(
    movies: DataFrame, ratings: DataFrame, taggings: DataFrame
) -> DataFrame:
    """Count duplicates, invalid values and orphaned ids, returning one row per table and finding.

    Each table is scanned once and aggregated per movie before the three are joined.
    """
    rating_counts = (
        _count_row_copies(ratings)
        .groupBy("mid")
        .agg(
            F.sum("copies").alias("ratings"),
            count("*").alias("distinct_ratings"),
            count_distinct("uid").alias("raters"),
            _count_rows_where(finite_score().isNull()).alias("no_score"),
            _count_rows_where(~finite_score().isin(HALF_STAR_SCORES)).alias(
                "off_scale"
            ),
        )
    )
    tagging_counts = (
        _count_row_copies(taggings)
        .groupBy("mid")
        .agg(
            F.sum("copies").alias("taggings"),
            count("*").alias("distinct_taggings"),
            _count_rows_where(coalesce("tag", lit("")) == "").alias("no_tag"),
        )
    )
    per_movie = (
        movies.groupBy("mid")
        .agg(count("*").alias("movies"))
        .join(rating_counts, "mid", "full")
        .join(tagging_counts, "mid", "full")
    )
    is_unknown_movie = col("movies").isNull()
    findings = [
        ("movies", "repeated_key", col("movies") - 1),
        ("movies", "unrated", when(col("ratings").isNull(), col("movies"))),
        ("ratings", "repeated_row", col("ratings") - col("distinct_ratings")),
        ("ratings", "repeated_key", col("ratings") - col("raters")),
        ("ratings", "no_score", col("no_score")),
        ("ratings", "off_scale", col("off_scale")),
        ("ratings", "unknown_movie", when(is_unknown_movie, col("ratings"))),
        ("taggings", "repeated_row", col("taggings") - col("distinct_taggings")),
        ("taggings", "no_tag", col("no_tag")),
        ("taggings", "unknown_movie", when(is_unknown_movie, col("taggings"))),
    ]
    report = [
        struct(
            lit(table).alias("table_name"),
            lit(finding).alias("finding"),
            coalesce(F.sum(n_affected), lit(0)).alias("n_rows"),
            coalesce(F.sum(table), lit(0)).alias("n_total"),
        )
        for table, finding, n_affected in findings
    ]
    return per_movie.agg(array(*report).alias("report")).select(inline("report"))


def _count_row_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("copies")))


def event_feed_health(events: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Report the delay, out-of-order count and duplicate count of live rating events per arrival day.

    Also counts the events that cannot trigger a recommendation because their movie has no neighbours.
    """
    arrival_ts = unix_seconds("arrived_at")
    with_delay = events.withColumns(
        {"arrival_day": utc_date(arrival_ts), "delay": arrival_ts - col("ts")}
    )
    with_max_ts = with_running_aggregates(
        with_delay.drop("score"),
        ["uid"],
        ["arrived_at", "event_id"],
        newest=running_max("ts"),
    )
    movies_with_neighbours = neighbours.filter(size("recs") > 0).select(
        "mid", lit(True).alias("served")
    )
    delay_histogram = materialize(
        lookup(with_max_ts, movies_with_neighbours, "mid", "left")
        .groupBy("arrival_day", "delay")
        .agg(
            count("*").alias("n"),
            count_if(col("ts") < col("newest")).alias("n_out_of_order"),
            count_if(col("served").isNull()).alias("n_no_neighbours"),
        )
    )
    daily_stats = (
        with_rank_ranges(delay_histogram, ["arrival_day"], "delay", "n")
        .groupBy("arrival_day")
        .agg(
            F.sum("n").alias("n_events"),
            F.sum("n_out_of_order").alias("n_out_of_order"),
            F.sum("n_no_neighbours").alias("n_no_neighbours"),
            value_at_rank("delay", expr("(99 * n_total + 99) div 100")).alias(
                "p99_delay"
            ),
            F.max("delay").alias("max_delay"),
        )
    )
    first_arrival_counts = (
        with_delay.groupBy("uid", "mid", "ts")
        .agg(F.min("arrival_day").alias("arrival_day"))
        .groupBy("arrival_day")
        .agg(count("*").alias("n_originals"))
    )
    return daily_stats.join(first_arrival_counts, "arrival_day", "left").select(
        "arrival_day",
        "n_events",
        "n_out_of_order",
        (col("n_events") - coalesce("n_originals", lit(0))).alias("n_retries"),
        "n_no_neighbours",
        "p99_delay",
        "max_delay",
    )
