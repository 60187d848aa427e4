"""User and movie rating biases, which separate a movie's quality from its raters' tendency to score high or low.

The optimal user biases have a closed form given the movie biases, which leaves one linear system in the
movie biases. The conjugate gradient method solves it in far fewer passes over the ratings than alternating
between the two sides would take. The ratings stay cached in blocks partitioned by user, so a pass shuffles
only one value per movie and block.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, lit

from reelspark.functions.draws import bucket
from reelspark.functions.scores import has_finite_score
from reelspark.operators.joins import partition_by_tile, lookup, copartitioned_lookup
from reelspark.workspace import materialize, materialize_measured

# User-movie pairs per block: enough to amortise task overhead, and few enough to hold one value per id in memory.
MIN_BLOCK_PAIRS = 50_000
MAX_BLOCK_PAIRS = 12_000_000


def fit_rating_biases(
    ratings: DataFrame,
    damping: float = 10.0,
    tolerance: float = 1e-9,
    max_iterations: int = 200,
) -> DataFrame:
    """Fit score = mean + user bias + movie bias, with an L2 penalty on the biases weighted by ``damping``.

    Returns ``kind``, ``id``, ``n_ratings`` and ``adjusted_score`` (the mean plus the bias). Converges
    when refitting any one movie's bias would change it by no more than ``tolerance``.
    """
    grouped = ratings.filter(has_finite_score()).groupBy("uid", "mid")
    pairs = grouped.agg(count("*").alias("n"), F.sum("score").alias("total"))
    pairs, metrics = materialize_measured(
        pairs, mean=F.sum("total") / F.sum("n"), n_pairs=count("*")
    )
    mean, n = metrics["mean"] or 0.0, col("n")
    centred_total = col("total") - n * mean
    n_ratings = F.sum(n).alias("n_ratings")
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    n_pairs = metrics["n_pairs"]
    n_blocks = max(
        min(
            math.ceil(n_pairs / MAX_BLOCK_PAIRS / parallelism) * parallelism,
            n_pairs // MIN_BLOCK_PAIRS,
        ),
        1,
    )
    blocks = partition_by_tile(pairs, bucket(n_blocks, "uid"), n_blocks)

    def join_movie_column(movies: DataFrame, column: str) -> DataFrame:
        replicated = partition_by_tile(movies, explode("rated_in"), n_blocks).select(
            "_tile", "mid", column
        )
        return copartitioned_lookup(blocks, replicated, ["mid"])

    def compute_user_biases(df: DataFrame, pair_residual: Column) -> DataFrame:
        bias = F.sum(pair_residual) / (F.sum(n) + damping)
        return df.groupBy("_tile", "uid").agg(n_ratings, bias.alias("user_bias"))

    def aggregate_by_movie(users: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            copartitioned_lookup(blocks, users.drop("n_ratings"), ["uid"])
            .groupBy("mid")
            .agg(*aggregates)
        )

    def apply_system_matrix(movies: DataFrame) -> DataFrame:
        """Add ``effect``, the product of the system matrix (with user biases eliminated) and ``direction``."""
        user_deltas = compute_user_biases(
            join_movie_column(movies, "direction"), n * col("direction")
        )
        user_corrections = aggregate_by_movie(
            user_deltas, F.sum(n * col("user_bias")).alias("absorbed")
        )
        product = col("diagonal") * col("direction") - col("absorbed")
        return (
            movies.join(user_corrections, "mid")
            .withColumn("effect", product)
            .drop("absorbed")
        )

    residual = F.sum(centred_total - n * col("user_bias")).alias("residual")
    diagonal = (F.sum(n) + damping).alias("diagonal")
    block_ids = collect_list("_tile").alias("rated_in")
    blocks.persist()
    try:
        routing_table = materialize(
            blocks.select("_tile", "mid").distinct().groupBy("mid").agg(block_ids)
        )
        initial_state = lookup(
            aggregate_by_movie(
                compute_user_biases(blocks, centred_total),
                n_ratings,
                residual,
                diagonal,
            ),
            routing_table,
            "mid",
        )
        movies = _solve_conjugate_gradient(
            initial_state, apply_system_matrix, tolerance, max_iterations
        )
        users = materialize(
            compute_user_biases(
                join_movie_column(movies, "solution"),
                centred_total - n * col("solution"),
            )
        )
    finally:
        blocks.unpersist()
    adjusted_scores = users.select(
        lit("user"), "uid", "n_ratings", col("user_bias") + mean
    ).union(movies.select(lit("movie"), "mid", "n_ratings", col("solution") + mean))
    return adjusted_scores.toDF("kind", "id", "n_ratings", "adjusted_score")


def _solve_conjugate_gradient(
    unknowns: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Add the ``solution`` of a linear system with one row per unknown, preconditioned by its ``diagonal``.

    ``residual`` starts as the right-hand side. ``matvec`` adds ``effect``: the matrix times ``direction``.
    """
    state = unknowns.withColumns({"solution": lit(0.0), "direction": lit(0.0)})
    residual = col("residual")
    direction = col("direction")
    rho = None
    preconditioned = residual / col("diagonal")
    for _ in range(max_iterations + 1):
        state, metrics = materialize_measured(
            state,
            energy=F.sum(residual * preconditioned),
            largest=F.max(F.abs(preconditioned)),
        )
        if (metrics["largest"] or 0.0) <= tolerance:
            return state
        beta = metrics["energy"] / rho if rho else 0.0
        rho = metrics["energy"]
        state = matvec(state.withColumn("direction", preconditioned + beta * direction))
        state, direction_metrics = materialize_measured(
            state, curvature=F.sum(direction * col("effect"))
        )
        alpha = rho / direction_metrics["curvature"]
        state = state.withColumn("solution", col("solution") + alpha * direction)
        state = state.withColumn("residual", residual - alpha * col("effect"))
    raise RuntimeError(
        f"biases still move by {metrics['largest']} after {max_iterations} iterations"
    )
