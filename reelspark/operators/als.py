"""Matrix factorisation by alternating least squares.

``pyspark.ml``'s ALS takes only 32-bit ids, holds all ratings of one id in one task's memory and
cannot warm-start from saved factors. Alternating :class:`SideSolver` steps has none of these limits,
and fits several models in the same passes over the ratings.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, takewhile

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    log1p,
    posexplode,
    sequence,
    size,
    transform,
    zip_with,
)

from reelspark.config import REG_PARAM, AlsSettings
from reelspark.functions.draws import uniform
from reelspark.functions.kernels.arrays import gram_of_batches
from reelspark.functions.kernels.ridge import Ridge
from reelspark.functions.scores import has_finite_score
from reelspark.functions.vectors import dot, is_finite
from reelspark.operators import joins
from reelspark.operators.joins import (
    HotKeys,
    JoinGrid,
    WideTable,
    lookup,
    salted_lookup,
)
from reelspark.operators.least_squares import (
    Observations,
    SideSolver,
    alternating,
    as_known,
    as_vectors,
)
from reelspark.workspace import materialize, removable

IMPLICIT_SETTINGS = AlsSettings(rank=50, reg_param=30.0)


@dataclass(frozen=True)
class FactorModel:
    """Latent factors: ``users`` has ``uid`` and ``features``; ``movies`` has ``mid`` and ``features``."""

    users: DataFrame
    movies: DataFrame

    def predict(
        self,
        rows: DataFrame,
        keep_unknown: bool = False,
        name: str = "prediction",
        movie_facts: DataFrame | None = None,
    ) -> DataFrame:
        """Add the unclamped prediction. Rows with an unknown id are dropped, or get null with ``keep_unknown``.

        ``rows`` is read several times, so pass a scan or a materialized table. The columns of ``movie_facts``,
        one row per ``mid``, are added too; joining them to the factors first avoids another shuffle of ``rows``.
        """
        how = "left" if keep_unknown else "inner"
        users = self.users.select("uid", col("features").alias("_user"))
        movies = self.movies.select("mid", col("features").alias("_movie"))
        if movie_facts is not None:
            metadata = movie_facts.withColumnRenamed("mid", "_mid")
            enriched = movies.join(
                metadata,
                col("mid").eqNullSafe(col("_mid")),
                "full" if keep_unknown else "left",
            )
            movies = enriched.withColumn("mid", coalesce("mid", "_mid")).drop("_mid")
        if grid := _plan_prediction_grid(rows, users, movies):
            joined = grid.lookup(
                rows, how, HotKeys.of(rows, ["uid"], joins.SALTED_ROWS)
            )
        else:
            joined = lookup(
                salted_lookup(rows, users, ["uid"], how), movies, "mid", how
            )
        return joined.select(
            *rows.columns, dot("_user", "_movie").alias(name), *movies.columns[2:]
        )

    def stacked(self) -> DataFrame:
        """Union the user and movie factors into one table, keyed by ``kind`` ('user' or 'movie') and ``id``."""
        users = self.users.withColumnRenamed("uid", "id").select(
            lit("user").alias("kind"), "*"
        )
        return users.union(self.movies.select(lit("movie"), "*"))


@dataclass(frozen=True)
class TrainingProgress:
    """The model after one iteration, with its training RMSE and regularised loss."""

    model: FactorModel
    n_ratings: int
    rmse: float | None
    loss: float | None


def select_rating_triples(ratings: DataFrame) -> DataFrame:
    """Select ``uid``, ``mid`` and ``score`` from the ratings with a finite score."""
    return ratings.filter(has_finite_score()).select("uid", "mid", "score")


def get_item_factors(model: FactorModel) -> DataFrame:
    """Return the movie factors in double precision."""
    return model.movies.select("mid", col("features").cast("array<double>"))


def infer_rank(vectors: DataFrame) -> int:
    """Return the length of the ``features`` vectors, or 1 if the table is empty."""
    first_row = vectors.select(size("features")).first()
    return first_row[0] if first_row else 1


def train_als(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Train an explicit-feedback model. Each id is regularised in proportion to its number of ratings."""
    return train_many(ratings, [settings])[0]


def train_many(
    ratings: DataFrame,
    param_grid: Sequence[AlsSettings],
    held_out_folds: Sequence[int] | None = None,
) -> list[FactorModel]:
    """Train one model per entry of ``param_grid``. Models that fit in one block share each pass over the ratings.

    With ``held_out_folds``, each model excludes the ratings whose ``fold`` equals its entry in that sequence.
    """
    return list(train_lazily(ratings, param_grid, held_out_folds, keep=True))


def train_lazily(
    ratings: DataFrame,
    param_grid: Sequence[AlsSettings],
    held_out_folds: Sequence[int] | None = None,
    keep: bool = False,
) -> Iterator[FactorModel]:
    """Yield the models of :func:`train_many`, training them on demand.

    Without ``keep``, a model may be deleted as soon as the next is requested, which bounds disk usage on large grids.
    """
    with removable(ratings.sparkSession) as remove_observations:
        observations = Observations.of_ratings(
            ratings, *(["fold"] if held_out_folds else [])
        )
    pending = list(
        zip(param_grid, held_out_folds or [None] * len(param_grid), strict=True)
    )
    batches = []
    while pending:
        batch_size = _count_batchable_settings(
            [settings for settings, _ in pending], observations.free_width()
        )
        batches.append(pending[:batch_size])
        del pending[:batch_size]

    def sum_ranks(batch: list[tuple[AlsSettings, int | None]]) -> int:
        return sum(settings.rank for settings, _ in batch)

    # Consecutive batches with the same block counts, such as those of all folds, reuse one partitioning of the ratings.
    for _, (*batch_group,) in groupby(
        batches, lambda batch: observations.block_counts(sum_ranks(batch))
    ):
        with alternating(observations, max(map(sum_ranks, batch_group))) as solvers:
            for batch in batch_group:
                with removable(ratings.sparkSession) as remove_models:
                    models = _train_batch(
                        observations,
                        [solver.anew() for solver in solvers],
                        *zip(*batch),
                    )
                yield from models
                if not keep:
                    remove_models()
    remove_observations()


def continue_training(
    ratings: DataFrame, movie_factors: DataFrame, reg_param: float = REG_PARAM
) -> Iterator[TrainingProgress]:
    """Warm-start from ``movie_factors`` and yield progress after each iteration, indefinitely.

    Only ratings of those movies are used. An iteration's model is deleted when the next is requested.
    """
    training_ratings = lookup(
        select_rating_triples(ratings), movie_factors.select("mid"), "mid", "left_semi"
    )
    n_ratings, sum_squared_scores = training_ratings.agg(
        count("*"), F.sum(col("score") * col("score"))
    ).first()
    problems = [Ridge(reg_param)]
    with alternating(
        Observations.of_ratings(training_ratings),
        2 * infer_rank(movie_factors),
        "DOUBLE",
    ) as (user_solver, movie_solver):
        movie_factors = user_solver.needed(as_known(movie_factors, "mid"))
        while True:
            user_solver.discard_solutions()
            user_factors = user_solver.solve(movie_factors, problems)
            movie_solver.discard_solutions()
            movie_factors = movie_solver.solve(user_factors, problems)
            yield _compute_progress(
                user_factors, movie_factors, n_ratings, sum_squared_scores
            )


def train_implicit(
    interactions: DataFrame,
    settings: AlsSettings = IMPLICIT_SETTINGS,
    confidence: float = 3.0,
) -> FactorModel:
    """Train an implicit-feedback model, treating unobserved pairs as low-confidence zeros.

    See Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets" (2008). A
    pair's confidence grows with the logarithm of its count, so a shared account cannot dominate.
    """
    weight = (confidence * log1p(count("*"))).alias("weight")
    pairs = (
        interactions.groupBy("uid", "mid")
        .agg(weight)
        .withColumn("total", col("weight") + 1)
    )
    observations = Observations.of(pairs)
    movie_factors = _initialize_factors(observations, [settings])
    with alternating(observations, settings.rank) as (user_solver, movie_solver):
        for _ in range(settings.iterations):
            user_solver.discard_solutions()
            user_factors = user_solver.solve(
                movie_factors, [_build_implicit_ridge(movie_factors, settings)]
            )
            movie_solver.discard_solutions()
            movie_factors = movie_solver.solve(
                user_factors, [_build_implicit_ridge(user_factors, settings)]
            )
    model = _extract_model(user_factors, movie_factors)
    return FactorModel(model.users.drop("n_ratings"), model.movies.drop("n_ratings"))


def fold_in(
    ratings: DataFrame, model: FactorModel, side: str, reg_param: float = REG_PARAM
) -> DataFrame:
    """Compute double-precision factors for the ids of ``side`` ('uid' or 'mid') that are missing from the model."""
    target_factors, fixed_factors, fixed_side = _resolve_sides(model, side)
    new_id_ratings = lookup(
        select_rating_triples(ratings), target_factors.select(side), side, "left_anti"
    )
    solver = SideSolver(
        Observations.of_ratings(new_id_ratings),
        side,
        2 * infer_rank(fixed_factors),
        "DOUBLE",
    )
    return as_vectors(
        solver.solve(
            solver.needed(as_known(fixed_factors, fixed_side)), [Ridge(reg_param)]
        ),
        side,
    )


def nudge(
    ratings: DataFrame, model: FactorModel, side: str, rank: int, damping: float
) -> DataFrame:
    """Incrementally update the factors of ``side`` from new ``ratings``, and return only the updated ones.

    Each vector changes by the d that minimises its squared errors plus ``damping`` * |d|^2, which cannot
    overshoot however many ratings one id has.
    """
    target_factors, fixed_factors, fixed_side = _resolve_sides(model, side)
    target_factors, fixed_factors = (
        factors.filter(is_finite("features"))
        for factors in (target_factors, fixed_factors)
    )
    solver = SideSolver(
        Observations.of_ratings(ratings), side, 2 * rank, "DOUBLE", start=target_factors
    )
    required_factors = solver.needed(as_known(fixed_factors, fixed_side))
    steps = as_vectors(
        solver.solve(required_factors, [Ridge(damping, weighted=False)]), side
    )
    updated_features = zip_with(
        "features", "step", lambda value, step: value + step.cast("float")
    ).alias("features")
    return target_factors.join(
        steps.withColumnRenamed("features", "step"), side
    ).select(side, updated_features)


def _plan_prediction_grid(
    rows: DataFrame, users: DataFrame, movies: DataFrame
) -> JoinGrid | None:
    """Plan a grid join of ``rows`` with both factor tables, if cheaper than shuffling a vector with every row."""
    n_movies, rank = movies.agg(count("*"), F.max(size("_movie"))).first()
    row_bytes = 4 * (rank or 0) + 32
    if n_movies * row_bytes <= joins.SMALL_BYTES:
        return None
    n_users = users.count()
    user_table = WideTable(users, ["uid"], n_users, n_users * row_bytes)
    return JoinGrid.if_cheaper(
        rows.count(),
        user_table,
        WideTable(movies, ["mid"], n_movies, n_movies * row_bytes),
    )


def _count_batchable_settings(
    param_grid: Sequence[AlsSettings], free_width: int
) -> int:
    """Count the leading settings with the same iteration count whose total rank fits ``free_width``; at least one."""
    compatible = takewhile(
        lambda settings: settings.iterations == param_grid[0].iterations, param_grid
    )
    return max(
        sum(
            total_rank <= free_width
            for total_rank in accumulate(settings.rank for settings in compatible)
        ),
        1,
    )


def _train_batch(
    observations: Observations,
    solvers: Sequence[SideSolver],
    param_grid: Sequence[AlsSettings],
    held_out_folds: Sequence[int | None],
) -> list[FactorModel]:
    problems = [
        Ridge(settings.reg_param, held_out_fold=fold)
        for settings, fold in zip(param_grid, held_out_folds)
    ]
    (user_solver, movie_solver), movie_factors = solvers, _initialize_factors(
        observations, param_grid
    )
    for remaining_iterations in reversed(range(param_grid[0].iterations)):
        user_solver.discard_solutions()
        user_factors = user_solver.solve(
            movie_factors, problems, as_bytes=remaining_iterations > 0
        )
        movie_solver.discard_solutions()
        movie_factors = movie_solver.solve(
            user_factors, problems, as_bytes=remaining_iterations > 0
        )
    return [
        _extract_model(user_factors, movie_factors, index)
        for index in range(len(param_grid))
    ]


def _resolve_sides(model: FactorModel, side: str) -> tuple[DataFrame, DataFrame, str]:
    if side not in ("uid", "mid"):
        raise ValueError(f"side must be 'uid' or 'mid', not {side!r}")
    return (
        (model.users, model.movies, "mid")
        if side == "uid"
        else (model.movies, model.users, "uid")
    )


def _compute_progress(
    users: DataFrame,
    movies: DataFrame,
    n_ratings: int,
    sum_squared_scores: float | None,
) -> TrainingProgress:
    """Derive the RMSE and loss from the normal equations, which avoids another pass over the ratings."""
    if not n_ratings:
        return TrainingProgress(_extract_model(users, movies), 0, None, None)
    loss_terms = movies.select(
        (col("explained") + col("penalty")).alias("gain"), "penalty"
    )
    gain, penalty = (
        loss_terms.union(users.select(lit(0.0), "penalty"))
        .agg(F.sum("gain"), F.sum("penalty"))
        .first()
    )
    sse = max(sum_squared_scores - gain, 0.0)
    return TrainingProgress(
        _extract_model(users, movies),
        n_ratings,
        math.sqrt(sse / n_ratings),
        (sse + penalty) / n_ratings,
    )


def _extract_model(users: DataFrame, movies: DataFrame, index: int = 0) -> FactorModel:
    return FactorModel(
        as_vectors(users, "uid", index), as_vectors(movies, "mid", index)
    )


def _initialize_factors(
    observations: Observations, param_grid: Sequence[AlsSettings]
) -> DataFrame:
    """Initialise movie factors as seeded noise around a shared direction, so the first step learns the mean score."""

    def init_vector(settings: AlsSettings) -> Column:
        def init_element(dim: Column) -> Column:
            noise = math.sqrt(12) * (uniform("id", dim, seed=settings.seed) - 0.5)
            return ((1 + noise) / math.sqrt(settings.rank)).cast("float")

        return transform(sequence(lit(1), lit(settings.rank)), init_element)

    parallelism = observations.rows.sparkSession.sparkContext.defaultParallelism
    ids = (
        observations.rows.select(col("mid").alias("id"))
        .distinct()
        .repartition(parallelism, "id")
    )
    return materialize(
        ids.select(
            "id",
            posexplode(array(*map(init_vector, param_grid))).alias("model", "features"),
        )
    )


def _build_implicit_ridge(fixed_factors: DataFrame, settings: AlsSettings) -> Ridge:
    """Reduce the implicit problem to ridge regression by folding the all-pairs Gram matrix into its basis."""
    partial_grams = fixed_factors.select("features").mapInArrow(
        gram_of_batches, "gram ARRAY<DOUBLE>"
    )
    entries = (
        partial_grams.select(posexplode("gram"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    gram = settings.reg_param * np.eye(settings.rank)
    gram.flat[[entry[0] for entry in entries]] += [entry[1] for entry in entries]
    return Ridge(1.0, weighted=False, basis=np.linalg.inv(np.linalg.cholesky(gram)).T)
