"""Approximate statistics computed from bounded-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from reelspark.functions.dates import utc_date
from reelspark.operators.catalogue import explode_genres
from reelspark.operators.joins import lookup
from reelspark.operators.ranking import top_k
from reelspark.operators.statistics import with_year_month

# 2^13 registers take at most 8 KB and give a standard error of 1.2%.
HLL_LG_CONFIG_K = 13
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A frequent id is undercounted by at most 1 / (MISRA_GRIES_COUNTERS + 1) of all rows.
MISRA_GRIES_COUNTERS = 999


def unpivot_ids(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot ``uid`` and ``mid`` into two rows with an ``id`` and a ``kind`` of 'user' or 'movie'."""
    renamed = df.select(*keep_cols, col("uid").alias("user"), col("mid").alias("movie"))
    return renamed.unpivot(list(keep_cols), ["user", "movie"], "kind", "id")


def build_genre_audience_sketches(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count and a HyperLogLog sketch of distinct users per genre and month."""
    return (
        lookup(with_year_month(ratings), explode_genres(movies), "mid")
        .groupBy("genre", "yearmonth")
        .agg(
            count("*").alias("n_ratings"),
            hll_sketch_agg("uid", HLL_LG_CONFIG_K).alias("raters"),
        )
    )


def estimate_genre_audiences(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each genre's distinct users per year and overall (period 'all')."""
    year = format_string("%04d", floor(col("yearmonth") / 100))
    approx_users = hll_sketch_estimate(hll_union_agg("raters"))
    return (
        sketches.withColumn("period", explode(array(year, lit("all"))))
        .groupBy("genre", "period")
        .agg(F.sum("n_ratings").alias("n_ratings"), approx_users.alias("approx_users"))
    )


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the rating count per user and per movie for each year."""
    ratings_with_year = ratings.withColumn("rating_year", F.year(utc_date(col("ts"))))
    estimates = percentile_approx(
        "n", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        unpivot_ids(ratings_with_year, "rating_year")
        .groupBy("kind", "rating_year", "id")
        .agg(count("*").alias("n"))
        .groupBy("kind", "rating_year")
        .agg(count("*").alias("n_ids"), estimates.alias("estimates"))
        .select("*", explode(percentile_map).alias("pct", "n_ratings"))
        .select("kind", "rating_year", "pct", "n_ids", "n_ratings")
    )


def update_frequent_ids(
    summary: DataFrame, events: DataFrame, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Merge ``events`` into a Misra-Gries summary with columns ``kind``, ``id`` and ``n``.

    For each kind, the summary keeps at most ``counters`` ids, plus a null-id row with the total event count.
    See Agarwal et al., "Mergeable Summaries" (2012).
    """
    increments = unpivot_ids(events).select(
        "kind", explode(array("id", lit(None))).alias("id"), lit(1).alias("n")
    )
    merged = (
        summary.unionByName(increments).groupBy("kind", "id").agg(F.sum("n").alias("n"))
    )
    is_total = col("id").isNull()
    top_counts = top_k(
        merged.withColumn("is_total", is_total),
        ["kind", "is_total"],
        [desc("n"), "id"],
        counters + 1,
    )
    overflow = when(col("pos") > counters, col("n")).otherwise(0)
    decremented = col("n") - F.max(overflow).over(
        Window.partitionBy("kind", "is_total")
    )
    return top_counts.select("kind", "id", decremented.alias("n")).filter("n > 0")


def heavy_hitters(
    summary: DataFrame, min_share: float = 0.01, counters: int = MISRA_GRIES_COUNTERS
) -> DataFrame:
    """Return the ids in ``summary`` that may account for at least ``min_share`` of events, with no false negatives."""
    n_total = F.max(when(col("id").isNull(), col("n"))).over(Window.partitionBy("kind"))
    upper_bound = col("n") + col("n_total") / (counters + 1)
    return (
        summary.withColumn("n_total", n_total)
        .filter(col("id").isNotNull() & (upper_bound >= min_share * col("n_total")))
        .select("kind", "id", col("n").alias("approx_events"), "n_total")
    )
