"""Operators to reshape, extend and compare stored similarity lists.

``neighbours`` is the nested table with columns ``mid`` and ``recs``. Its exploded form, *edges*, has
one row of ``mid``, ``sim_mid`` and ``sim`` per list entry.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    isnan,
    lit,
    map_from_entries,
    nth_value,
    posexplode,
    size,
)

from reelspark.config import CANDIDATE_LIMIT, NEIGHBOUR_MIN_SIM
from reelspark.functions.lists import sort_array_by
from reelspark.functions.scores import fast_round
from reelspark.operators.joins import lookup
from reelspark.operators.ordered import (
    running_row_number,
    running_lag,
    with_running_aggregates,
)
from reelspark.operators.ranking import nest_recs, top_k
from reelspark.operators.tiles import (
    symmetrize_pairs,
    cosine_similarity_join,
    compute_cosine_pairs,
)
from reelspark.workspace import materialize

# Path strengths are rounded to this many decimal places for ranking; equal values are ties.
PATH_DECIMALS = 12


def explode_edges(neighbours: DataFrame) -> DataFrame:
    """Explode the neighbour lists into one row per edge."""
    return neighbours.select("mid", inline("recs").alias("sim_mid", "sim"))


def nest_edges(edges: DataFrame) -> DataFrame:
    """Group edges into one list per movie, sorted by descending similarity, with no length limit."""
    return nest_recs(edges, "mid", "sim_mid", "sim", order=-fast_round("sim"))


def filter_similar_pairs(
    pairs: DataFrame, min_sim: float = NEIGHBOUR_MIN_SIM
) -> DataFrame:
    """Keep edges with similarity strictly above ``min_sim``, excluding NaN, which Spark sorts highest."""
    return pairs.filter((col("sim") > min_sim) & ~isnan("sim"))


def to_sorted_arrays(neighbours: DataFrame) -> DataFrame:
    """Convert each list to arrays ``sim_mids`` and ``sims``, sorted by descending similarity, then by id."""
    sorted_lists = neighbours.withColumn(
        "recs", sort_array_by("recs", lambda entry: -entry.score)
    )
    return sorted_lists.withColumns(
        {"sim_mids": col("recs.mid"), "sims": col("recs.score")}
    ).drop("recs")


def to_similarity_map(neighbours: DataFrame) -> DataFrame:
    """Convert each list to a map column ``sims`` from neighbour id to similarity."""
    return neighbours.select("mid", map_from_entries("recs").alias("sims"))


def build_similarity_edges(neighbours: DataFrame) -> DataFrame:
    """Return edges with their list position and a ``mutual`` flag for whether the reverse edge exists."""
    entries = to_sorted_arrays(neighbours).select(
        "mid", posexplode(arrays_zip("sim_mids", "sims"))
    )
    ranked = entries.select(
        "mid",
        col("col.sim_mids").alias("sim_mid"),
        (col("pos") + 1).alias("pos"),
        col("col.sims").alias("sim"),
    )
    reverse_edges = (
        explode_edges(neighbours)
        .select("sim_mid", "mid", lit(True))
        .toDF("mid", "sim_mid", "mutual")
    )
    return ranked.join(reverse_edges, ["mid", "sim_mid"], "left").fillna(
        {"mutual": False}
    )


def with_pair_similarity(
    pairs: DataFrame, neighbours: DataFrame, neighbour_col: str = "sim_mid"
) -> DataFrame:
    """Add ``sim``, the stored similarity from ``mid`` to ``neighbour_col``, defaulting to 0.0."""
    edges = explode_edges(neighbours).withColumnRenamed("sim_mid", neighbour_col)
    return lookup(pairs, edges, ["mid", neighbour_col], "left").fillna({"sim": 0.0})


def get_consecutive_movies(ratings: DataFrame) -> DataFrame:
    """Return each user's consecutively rated ``mid`` and ``next_mid``, numbered chronologically in ``step``."""
    rated_movies = ratings.select("uid", "ts", col("mid").alias("next_mid"))
    lagged = with_running_aggregates(
        rated_movies,
        ["uid"],
        ["ts", "next_mid"],
        nth=running_row_number(),
        mid=running_lag("next_mid"),
    )
    return lagged.filter("nth > 1").select(
        "uid", (col("nth") - 1).alias("step"), "mid", "next_mid"
    )


def find_missing_edges(
    neighbours: DataFrame, vectors: DataFrame, min_sim: float = NEIGHBOUR_MIN_SIM
) -> DataFrame:
    """Return the edges not yet stored to and from movies that have a vector but no neighbour list."""
    existing_mids = neighbours.select("mid")
    new_vectors = materialize(vectors.join(existing_mids, "mid", "left_anti"))
    existing_vectors = vectors.join(existing_mids, "mid", "left_semi")
    edges = compute_cosine_pairs(new_vectors, min_sim).union(
        symmetrize_pairs(cosine_similarity_join(new_vectors, existing_vectors, min_sim))
    )
    return edges.join(explode_edges(neighbours), ["mid", "sim_mid"], "left_anti")


def diff_neighbour_lists(
    neighbours: DataFrame, vectors: DataFrame, min_sim: float = NEIGHBOUR_MIN_SIM
) -> DataFrame:
    """Compare each movie's stored neighbour list with the list recomputed from ``vectors``."""
    old_edges = explode_edges(neighbours).withColumnRenamed("sim", "old")
    new_edges = compute_cosine_pairs(vectors, min_sim).withColumnRenamed("sim", "new")
    abs_diff = F.abs(col("new") - col("old"))
    changes = (
        old_edges.join(new_edges, ["mid", "sim_mid"], "full")
        .groupBy("mid")
        .agg(
            count(abs_diff).alias("n_kept"),
            count_if(col("old").isNull()).alias("n_added"),
            count_if(col("new").isNull()).alias("n_removed"),
            (count(abs_diff) / count("*")).alias("overlap"),
            avg(abs_diff).alias("mean_shift"),
        )
    )
    movies = neighbours.select("mid").union(vectors.select("mid")).distinct()
    return movies.join(changes, "mid", "left").fillna(
        0, ["n_kept", "n_added", "n_removed"]
    )


def expand_short_lists(
    neighbours: DataFrame, target_length: int = CANDIDATE_LIMIT, max_hops: int = 3
) -> DataFrame:
    """Return entries that backfill lists shorter than ``target_length``, using the strongest multi-hop paths.

    A path's strength is the product of its similarities. Paths are built backwards from the destination
    and pruned at each hop to those that can still rank, so the cost is linear in the number of edges.
    """
    if max_hops < 2:
        raise ValueError(f"a path to a new movie takes at least 2 hops, not {max_hops}")
    edges = explode_edges(neighbours)
    direct_paths = edges.withColumnRenamed("sim", "strength")

    def extend_paths(first_edges: DataFrame, suffixes: DataFrame) -> DataFrame:
        top_suffixes = _prune_paths(suffixes, target_length + 1).toDF(
            "sim_mid", "end", "onward"
        )
        paths = lookup(first_edges, top_suffixes, "sim_mid")
        return paths.select(
            "mid",
            col("end").alias("sim_mid"),
            (col("sim") * col("onward")).alias("strength"),
        )

    def keep_strongest_paths(paths: DataFrame) -> DataFrame:
        return paths.groupBy("mid", "sim_mid").agg(F.max("strength").alias("strength"))

    reachable = direct_paths
    for _ in range(max_hops - 2):
        reachable = keep_strongest_paths(
            direct_paths.union(extend_paths(edges, reachable))
        )
    short_lists = neighbours.filter(size("recs") < target_length)
    new_neighbours = (
        keep_strongest_paths(extend_paths(explode_edges(short_lists), reachable))
        .join(short_lists.select("mid", col("recs.mid").alias("listed")), "mid")
        .filter(
            (col("sim_mid") != col("mid")) & ~array_contains("listed", col("sim_mid"))
        )
        .withColumn("listed", size("listed"))
    )
    ranked = top_k(
        new_neighbours,
        ["mid"],
        [fast_round("strength", PATH_DECIMALS).desc(), "sim_mid"],
        target_length,
    )
    new_entries = ranked.select(
        "mid", (col("pos") + col("listed")).alias("pos"), "sim_mid", "strength"
    )
    return new_entries.filter(col("pos") <= target_length)


def _prune_paths(paths: DataFrame, k: int) -> DataFrame:
    """Keep each movie's ``k`` strongest destinations, plus any that could tie with them after rounding."""
    capped_ties = top_k(paths, ["mid", "strength"], ["sim_mid"], k)
    by_strength = Window.partitionBy("mid").orderBy(desc("strength"))
    cutoff = nth_value("strength", k).over(
        by_strength.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    meets_cutoff = col("cut").isNull() | (
        col("strength") >= col("cut") - 10.0 ** (2 - PATH_DECIMALS)
    )
    return (
        capped_ties.withColumn("cut", cutoff)
        .filter(meets_cutoff)
        .select("mid", "sim_mid", "strength")
    )
