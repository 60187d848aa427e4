"""Approximate nearest-neighbour search, for catalogues too large for exact search.

Movies are hash-partitioned into blocks, and each block is clustered once into cells of similar direction.
A query is compared with a block's cell centroids and then only with the movies of the cells it probes. The
probe count adapts to the query and the cells, so it needs no tuning: the less clustered the vectors are,
the more cells are scanned. Only candidate selection is approximate; every reported score is exact.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit

from reelspark.config import LIST_LENGTH, NEIGHBOUR_MIN_SIM, SEED
from reelspark.functions.draws import bucket
from reelspark.functions.kernels.arrays import to_matrix
from reelspark.functions.kernels.cells import (
    assign_cells,
    probed_pairs,
    probed_products,
)
from reelspark.functions.vectors import is_nonzero
from reelspark.operators import tiles
from reelspark.operators.ranking import top_k

# Standard deviations a cell may fall below the threshold and still be probed. Higher improves recall but scans more.
PRUNING_MARGIN = 1.5
# Pruning cells makes larger tiles affordable, so each vector is shuffled less often than in an exact search.
TILE_SIZE = tiles.TileSize(rows=65_536, columns=131_072)


def approx_cosine_pairs(
    vectors: DataFrame,
    min_sim: float = NEIGHBOUR_MIN_SIM,
    caution: float = PRUNING_MARGIN,
    seed: int = SEED,
    size: tiles.TileSize = TILE_SIZE,
) -> DataFrame:
    """Approximate :func:`tiles.compute_cosine_pairs`.

    A pair is returned if the search from either movie finds it. Identical vectors are always found.
    """
    vectors = vectors.filter(is_nonzero("features"))
    kernel = partial(probed_pairs, min_sim=min_sim, caution=caution)
    pairs = _run_clustered_search(
        vectors, "mid", vectors, kernel, tiles.PAIR_SCHEMA, seed, size
    )
    pair_keys = [
        least("mid", "sim_mid").alias("low"),
        greatest("mid", "sim_mid").alias("high"),
    ]
    return tiles.symmetrize_pairs(
        pairs.groupBy(*pair_keys).agg(F.max("sim")).toDF("mid", "sim_mid", "sim")
    )


def approx_user_recs(
    users: DataFrame,
    movies: DataFrame,
    k: int = LIST_LENGTH,
    caution: float = PRUNING_MARGIN,
    seed: int = SEED,
    size: tiles.TileSize = TILE_SIZE,
) -> DataFrame:
    """Approximate each user's top ``k`` movies with a positive prediction. The next best replace any that are missed."""
    users, movies = (
        vectors.filter(is_nonzero("features")) for vectors in (users, movies)
    )
    kernel = partial(probed_products, k=k, caution=caution)
    candidates = _run_clustered_search(
        users, "uid", movies, kernel, "uid BIGINT, mid BIGINT, score DOUBLE", seed, size
    )
    return top_k(candidates, ["uid"], [desc("score"), "mid"], k).select(
        "uid", "pos", "mid", "score"
    )


def _run_clustered_search(
    queries: DataFrame,
    key: str,
    movies: DataFrame,
    kernel: tiles.Kernel,
    schema: str,
    seed: int,
    size: tiles.TileSize,
) -> DataFrame:
    """Run ``kernel`` on every pair of a ``queries`` block and a clustered ``movies`` block."""

    def cluster_block(block: pa.Table) -> pa.Table:
        block = block.drop_columns("cell").sort_by("mid")
        return block.append_column(
            "cell", pa.array(assign_cells(to_matrix(block["features"]), seed))
        )

    grid = tiles.Grid.covering(queries, movies, size)
    block_id = bucket(grid.n_columns, "mid").alias("block")
    null_cell = lit(None).cast("long").alias("cell")
    blocks = movies.select("mid", "features", block_id, null_cell).repartitionById(
        grid.n_columns, "block"
    )
    clustered = blocks.groupBy("block").applyInArrow(cluster_block, blocks.schema)
    query_input = tiles.to_kernel_input(
        queries,
        "row",
        key,
        bucket(grid.n_rows, key),
        tiles.explode_block_ids(grid.n_columns),
    )
    movie_input = tiles.to_kernel_input(
        clustered,
        "column",
        "mid",
        tiles.explode_block_ids(grid.n_rows),
        col("block"),
        other=col("cell"),
    )
    return grid.apply(query_input.union(movie_input), kernel, schema)
