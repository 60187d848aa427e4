"""Model-free movie similarity based on co-occurring likes and tags.

Generating all movie pairs per user or tag is quadratic in the size of the largest group. Both operators
are exact, but exclude the most active users and the most common tags from pair generation.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from reelspark.config import CANDIDATE_LIMIT, NEIGHBOUR_MIN_SIM
from reelspark.functions.draws import bucket
from reelspark.functions.kernels.search import most_shared
from reelspark.functions.scores import is_like, fast_round
from reelspark.operators import tiles
from reelspark.operators.catalogue import count_tag_votes
from reelspark.operators.joins import (
    TILE_BYTES,
    broadcast_if_small,
    partition_by_tile,
    lookup,
    copartitioned_lookup,
)
from reelspark.operators.ordered import running_sum, with_running_aggregates
from reelspark.operators.ranking import top_k
from reelspark.workspace import materialize, materialize_measured

# A user is heavy if their like count exceeds both this fraction of all liked movies and the minimum below.
HEAVY_SHARE = 1 / 8
MIN_HEAVY_LIKES = 64
# Maximum number of matrix cells (movies x heavy users) on each side of a tile.
TILE_CELLS = 1 << 24
# Minimum number of shared fans or tags for two movies to form a pair.
MIN_SHARED = 2
# Movies per chunk of one user or tag; a task cross-joins two chunks at a time.
CHUNK_MEMBERS = 256
# Bounds on the like pairs counted per tile: enough to justify the task overhead, few enough to fit in memory.
MIN_TILE_PAIRS = 50_000
MAX_TILE_PAIRS = 4_000_000


def co_liked_movies(ratings: DataFrame, k: int = CANDIDATE_LIMIT) -> DataFrame:
    """Return the top ``k`` similar movies for each movie, by cosine similarity of their sets of fans.

    A pair requires two common fans. Heavy users, however many, are excluded from pair generation. Instead,
    each movie carries an array of its heavy fans, and the intersection of two arrays gives their contribution
    to a pair's count. Pairs that share only heavy fans are found by a tiled search.
    """
    distinct_likes = ratings.filter(is_like()).select("uid", "mid").distinct()
    likes, stats = materialize_measured(
        distinct_likes, n_movies=approx_count_distinct("mid")
    )
    is_heavy = col("n_members") > max(stats["n_movies"] * HEAVY_SHARE, MIN_HEAVY_LIKES)
    like_counts = likes.groupBy("uid").agg(count("*").alias("n_members"))
    n_movies = stats["n_movies"]
    n_pairs = F.sum(when(~is_heavy, col("n_members") * (col("n_members") - 1) / 2))
    like_counts, stats = materialize_measured(
        like_counts, n_heavy=count_if(is_heavy), n_pairs=n_pairs
    )
    heavy_users = broadcast_if_small(
        like_counts.filter(is_heavy).select("uid", col("uid").alias("heavy")),
        stats["n_heavy"],
    )
    likes = lookup(likes, heavy_users, "uid", "left")
    heavy_fans = sort_array(collect_list("heavy")).alias("heavy_fans")
    movies = materialize(
        likes.groupBy("mid").agg(count("*").alias("n_fans"), heavy_fans)
    )

    cores = ratings.sparkSession.sparkContext.defaultParallelism
    n_pairs = stats["n_pairs"] or 0
    n_tiles = max(n_pairs / MAX_TILE_PAIRS, min(n_pairs / MIN_TILE_PAIRS, 2 * cores), 1)
    # The grid is triangular (one tile per unordered block pair), so use more blocks to match a square grid's tile size.
    n_blocks = math.sqrt(2) * math.ceil(math.sqrt(n_tiles))
    n_blocks = math.ceil(
        max(n_blocks, n_movies * (64 + 8 * stats["n_heavy"]) / TILE_BYTES)
    )

    def join_within_tiles(pairs: DataFrame, table: DataFrame, key: str) -> DataFrame:
        """Join by replicating the movies to the tiles where the pairs were counted, to avoid reshuffling the pairs."""
        own_block = bucket(n_blocks, key)
        other_block = col("_other")
        replicated = table.withColumn("_other", tiles.explode_block_ids(n_blocks))
        replicated = replicated.filter(
            own_block <= other_block if key == "mid" else own_block >= other_block
        )
        return copartitioned_lookup(
            pairs,
            _assign_block_pair_tiles(replicated, own_block, other_block, n_blocks).drop(
                "_other"
            ),
            [key],
        )

    def score_pairs(
        pairs: DataFrame,
        join: Callable[[DataFrame, DataFrame, str], DataFrame] = lookup,
    ) -> DataFrame:
        pairs = join(
            join(pairs, movies, "mid"),
            movies.toDF("sim_mid", "other_fans", "other_heavy"),
            "sim_mid",
        )
        n_common = col("n_ordinary").cast("long") + size(
            array_intersect("heavy_fans", "other_heavy")
        )
        sim = n_common / sqrt(col("n_fans").cast("double") * col("other_fans"))
        pairs = pairs.select(
            "mid", "sim_mid", n_common.alias("n_common"), sim.alias("sim")
        )
        return pairs.filter(
            (col("n_common") >= MIN_SHARED) & (col("mid") != col("sim_mid"))
        )

    non_heavy_likes = likes.filter(isnull("heavy")).select(
        "uid", col("mid").alias("member")
    )
    pair_counts = _count_pairs_in_tiles(
        _member_pairs(non_heavy_likes, like_counts, "uid"), n_blocks
    )
    order = [fast_round("sim").desc(), "sim_mid"]
    top_pairs = top_k(
        tiles.symmetrize_pairs(score_pairs(pair_counts, join_within_tiles)),
        ["mid"],
        order,
        k,
    )
    if stats["n_heavy"] >= MIN_SHARED:
        # If both paths find a pair, the heavy-only path undercounts it, so the larger count is correct.
        # If the correct row misses the first top-k, the undercounted row cannot make the second.
        heavy_only_pairs = _top_k_by_heavy_users(
            movies, k + 1, stats["n_heavy"]
        ).withColumn("n_ordinary", lit(0))
        grouped = (
            top_pairs.drop("pos")
            .union(score_pairs(heavy_only_pairs))
            .groupBy("mid", "sim_mid")
        )
        top_pairs = top_k(
            grouped.agg(F.max("n_common").alias("n_common"), F.max("sim").alias("sim")),
            ["mid"],
            order,
            k,
        )
    return top_pairs.select("mid", "pos", "sim_mid", "n_common", "sim")


def _count_pairs_in_tiles(lists: DataFrame, n_blocks: int) -> DataFrame:
    """Count each movie pair in the output of :func:`_member_pairs`; ``mid`` is the movie in the lower block.

    The lists are split by block and only exploded within their tile, so m * n pairs shuffle as m + n ids.
    """

    def block_id(mid: Column | str) -> Column:
        return bucket(n_blocks, mid)

    def split_by_block(side: str) -> Column:
        blocks = array_distinct(transform(side, block_id))
        return transform(
            blocks, lambda block: F.filter(side, lambda mid: block_id(mid) == block)
        )

    sublists = lists.withColumns(
        {"left": split_by_block("left"), "right": split_by_block("right")}
    )
    sublists = sublists.withColumn("left", explode_outer("left")).withColumn(
        "right", explode_outer("right")
    )
    left_block = block_id(get("left", 0))
    right_block = block_id(get("right", 0))
    sublists = sublists.withColumn("apart", col("apart") | (left_block < right_block))
    sublists = sublists.filter(
        col("apart") | ((left_block == right_block) & (size("left") > 1))
    )
    pairs = _explode_pairs(
        _assign_block_pair_tiles(sublists, left_block, right_block, n_blocks)
    )
    pair_counts = pairs.groupBy("_tile", "first", "second").agg(
        count("*").alias("n_ordinary")
    )
    in_order = block_id("first") <= block_id("second")
    first = col("first")
    second = col("second")
    mid = when(in_order, first).otherwise(second)
    sim_mid = when(in_order, second).otherwise(first)
    return pair_counts.select(
        "_tile", mid.alias("mid"), sim_mid.alias("sim_mid"), "n_ordinary"
    )


def _assign_block_pair_tiles(
    rows: DataFrame, block: Column, other: Column, n_blocks: int
) -> DataFrame:
    """Partition ``rows`` by the tile of the unordered block pair (``block``, ``other``)."""
    low = least(block, other)
    high = greatest(block, other)
    return partition_by_tile(
        rows, (high * (high + 1) / 2).cast("int") + low, n_blocks * (n_blocks + 1) // 2
    )


def _top_k_by_heavy_users(movies: DataFrame, k: int, n_heavy: int) -> DataFrame:
    """Return the top ``k`` similar movies for each ``mid``, itself included, counting only shared heavy users.

    Movies with identical heavy fans share one query, and only the ``k`` of them with the fewest fans are candidates.
    """
    movie_features = movies.filter(size("heavy_fans") >= MIN_SHARED).withColumnRenamed(
        "heavy_fans", "features"
    )
    candidates = materialize(top_k(movie_features, ["features"], ["n_fans", "mid"], k))
    queries = candidates.filter("pos = 1")
    block_size = min(max(TILE_CELLS // n_heavy, 1), tiles.TileSize.columns)
    grid = tiles.Grid.covering(
        queries, candidates, tiles.TileSize(block_size, block_size)
    )
    row_input = tiles.to_kernel_input(
        queries,
        "row",
        "mid",
        bucket(grid.n_rows, "mid"),
        tiles.explode_block_ids(grid.n_columns),
    )
    column_block = bucket(grid.n_columns, "mid")
    column_input = tiles.to_kernel_input(
        candidates,
        "column",
        "mid",
        tiles.explode_block_ids(grid.n_rows),
        column_block,
        other=col("n_fans"),
    )
    top_matches = grid.apply(
        row_input.union(column_input),
        partial(most_shared, k=k, at_least=MIN_SHARED),
        "id BIGINT, other BIGINT",
    )
    with_query_id = lookup(
        movie_features, queries.select("features", col("mid").alias("id")), "features"
    )
    return lookup(with_query_id, top_matches, "id").select(
        "mid", col("other").alias("sim_mid")
    )


def tag_similar_movies(
    taggings: DataFrame, min_sim: float = NEIGHBOUR_MIN_SIM
) -> DataFrame:
    """Return all movie pairs that share at least two tags and have a tag-vote cosine above ``min_sim``.

    Uses prefix filtering. With each movie's tags ordered from common to rare, a pair's cosine is at most
    the product of the two vectors' prefix norms up to their rarest shared tag. Candidates are generated only
    from tags where that bound can reach the threshold, and never from a movie's most common tag. See
    Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search" (2007).
    """
    votes = materialize(count_tag_votes(taggings))
    squared_votes = col("n_users").cast("double") * col("n_users")
    movies = materialize(
        votes.groupBy("mid").agg(
            F.sum(squared_votes).alias("whole"), count("*").alias("n_tags")
        )
    )
    tag_frequencies = (
        votes.groupBy("tag").agg(count("*").alias("n_movies")).filter("n_movies > 1")
    )
    shared_tag_votes = materialize(lookup(votes, tag_frequencies, "tag"))

    prefix_sums = with_running_aggregates(
        shared_tag_votes,
        ["mid"],
        [desc("n_movies"), "tag"],
        so_far=running_sum(squared_votes),
    )
    prefix_norm = sqrt(col("so_far") / col("whole"))
    member = struct("n_tags", "mid", "whole", prefix_norm.alias("length")).alias(
        "member"
    )
    inverted_index = materialize(
        lookup(prefix_sums, movies, "mid")
        .filter((col("so_far") > squared_votes) & (prefix_norm >= min_sim))
        .select("tag", member)
    )
    group_sizes = inverted_index.groupBy("tag").agg(count("*").alias("n_members"))
    candidates = (
        _explode_pairs(_member_pairs(inverted_index, group_sizes, "tag"))
        .filter(col("first.length") * col("second.length") >= min_sim)
        .select(
            "first.mid",
            col("second.mid").alias("sim_mid"),
            expr("sqrt(first.whole * second.whole) AS lengths"),
        )
        .distinct()
    )
    # The first movie of a pair has fewer tags, so expand its tags and look each one up in the second.
    matched_votes = lookup(candidates, shared_tag_votes.drop("n_movies"), "mid").join(
        shared_tag_votes.select("mid", "tag", "n_users").toDF(
            "sim_mid", "tag", "other_users"
        ),
        ["sim_mid", "tag"],
    )
    dot_product = F.sum(col("n_users").cast("double") * col("other_users"))
    pairs = matched_votes.groupBy("mid", "sim_mid").agg(
        count("*").alias("n_shared"), (dot_product / F.max("lengths")).alias("sim")
    )
    return tiles.symmetrize_pairs(
        pairs.filter((col("n_shared") >= MIN_SHARED) & (fast_round("sim") > min_sim))
    )


def _member_pairs(rows: DataFrame, group_sizes: DataFrame, key: str) -> DataFrame:
    """Return the pairs of distinct ``member`` values per ``key``, as ``left`` and ``right`` arrays to cross-join.

    Each group is split into chunks according to ``group_sizes``, and chunk pairs are distributed across tasks.
    When ``apart`` is false, both arrays are the same chunk.
    """
    n_chunks = ceil(col("n_members") / CHUNK_MEMBERS).cast("int").alias("n_chunks")
    large_groups = group_sizes.filter(col("n_members") > CHUNK_MEMBERS).select(
        key, n_chunks
    )
    chunks = (
        lookup(rows, large_groups, key, "left")
        .fillna({"n_chunks": 1})
        .groupBy(key, "n_chunks", bucket(col("n_chunks"), "member").alias("own"))
        .agg(collect_list("member").alias("members"))
        .withColumn("with", explode(sequence(lit(0), col("n_chunks") - 1)))
        .select(
            key,
            least("own", "with").alias("low"),
            greatest("own", "with").alias("high"),
            "members",
        )
    )
    # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_pairs = chunks.repartition(n_partitions, key, "low", "high").groupBy(
        key, "low", "high"
    )
    return (
        chunk_pairs.agg(collect_list("members").alias("sides"))
        .filter("low = high OR size(sides) = 2")
        .select(
            expr("low < high AS apart"),
            get("sides", 0).alias("left"),
            element_at("sides", -1).alias("right"),
        )
    )


def _explode_pairs(lists: DataFrame) -> DataFrame:
    """Explode the output of :func:`_member_pairs` to one row per pair, with ``first`` < ``second``."""
    return (
        lists.withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .filter(col("apart") | (col("left") < col("right")))
        .withColumns(
            {"first": least("left", "right"), "second": greatest("left", "right")}
        )
        .drop("apart", "left", "right")
    )
