"""Jobs that train, tune, extend and promote the production factor model."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelspark.config import (
    REG_PARAM,
    SEED,
    TEST_FRACTION,
    TUNING_RANKS,
    TUNING_REG_PARAMS,
    AlsSettings,
)
from reelspark.operators import als, backtests, clusters, evaluation
from reelspark.operators.als import FactorModel
from reelspark.sources.store import Store, Transaction
from reelspark.tables import (
    MOVIE_FACTORS,
    MOVIE_NEIGHBOURS,
    RATING_SCHEMA,
    RATINGS,
    USER_FACTORS,
    Table,
)
from reelspark.workspace import run_concurrently, scratch_scope

MODEL_METADATA_KEY = "model_settings"
RANKER_METADATA_KEY = "candidate_ranker"

# Training also records the number of ratings used to fit each vector; other jobs need not read that column.
TRAINED_USER_FACTORS = replace(
    USER_FACTORS, schema=f"{USER_FACTORS.schema}, n_ratings BIGINT"
)
TRAINED_MOVIE_FACTORS = replace(
    MOVIE_FACTORS, schema=f"{MOVIE_FACTORS.schema}, n_ratings BIGINT"
)
TUNING_RESULTS = Table(
    "tuning_results",
    "grid_index INT, model_rank INT, reg_param DOUBLE, n_train BIGINT, n_test BIGINT, "
    "n_scored BIGINT, rmse DOUBLE, is_best BOOLEAN",
)
WARM_START_LOG = Table(
    "warm_start_log",
    "run STRING, round_no INT, n_ratings BIGINT, rmse DOUBLE, loss DOUBLE",
)
MODEL_COMPARISON = Table(
    "model_comparison",
    "model_name STRING, n_covered BIGINT, n_compared BIGINT, rmse DOUBLE, in_service BOOLEAN",
)
SPLIT_TABLES = {
    name: Table(f"{name}_ratings", RATING_SCHEMA) for name in ("train", "test")
}
MOVIE_CLUSTERS = Table(
    "movie_clusters",
    "mid BIGINT, cluster_id BIGINT, cluster_size BIGINT, distance DOUBLE",
)
CLUSTER_MEANS = Table(
    "cluster_means", "cluster_id BIGINT, cluster_size BIGINT, mean ARRAY<DOUBLE>"
)
RANKED_CANDIDATES = Table(
    "ranked_candidates",
    "event_id BIGINT, uid BIGINT, mid BIGINT, pos INT, fixed_pos INT, chance DOUBLE, "
    "liked_later BOOLEAN, held_out BOOLEAN",
)
RANKER_QUALITY = Table("ranker_quality", "method STRING, n_likes BIGINT, mrr DOUBLE")


def load_model(store: Store) -> FactorModel:
    """Load the production model, reading user and movie factors from the same commit."""
    return FactorModel(*store.read_together(USER_FACTORS, MOVIE_FACTORS))


def save_model(
    transaction: Transaction, model: FactorModel, settings: AlsSettings | None = None
) -> FactorModel:
    """Write the user and movie factors, which become the production model when ``transaction`` commits."""
    if settings:
        transaction.note(MODEL_METADATA_KEY, asdict(settings))
    return FactorModel(
        *transaction.replace_all(
            {TRAINED_USER_FACTORS: model.users, TRAINED_MOVIE_FACTORS: model.movies}
        )
    )


def train(store: Store, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Fit a model to all stored ratings and save it as the production model."""
    with store.transaction() as transaction:
        return save_model(
            transaction, als.train_als(store.read(RATINGS), settings), settings
        )


def tune(
    store: Store,
    ranks: Sequence[int] = TUNING_RANKS,
    reg_params: Sequence[float] = TUNING_REG_PARAMS,
    base: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Run a grid search over rank and regularisation, and store the held-out error of each combination."""
    param_grid = [
        replace(base, rank=rank, reg_param=reg_param)
        for rank in ranks
        for reg_param in reg_params
    ]
    return store.replace(
        TUNING_RESULTS,
        evaluation.tune_als(store.read(RATINGS), param_grid, seed=base.seed),
    )


def load_tuned_settings(store: Store, base: AlsSettings = AlsSettings()) -> AlsSettings:
    """Return ``base`` with the best rank and regularisation from the last :func:`tune` run."""
    best_params = evaluation.select_best_params(store.read(TUNING_RESULTS)).first()
    return replace(base, rank=best_params.model_rank, reg_param=best_params.reg_param)


def write_split(
    store: Store, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> None:
    """Split the ratings and overwrite the train and test tables in one transaction."""
    split = evaluation.split_ratings(store.read(RATINGS), test_fraction, seed)
    with store.transaction() as transaction:
        transaction.replace_all(
            {
                table: split.filter(col("subset") == name)
                for name, table in SPLIT_TABLES.items()
            }
        )


def warm_start(
    store: Store, run: str, iterations: int = 5, reg_param: float = REG_PARAM
) -> DataFrame:
    """Continue training from the saved movie factors and return the error after each iteration.

    Every iteration is checkpointed, so rerunning with the same ``run`` name executes only the remaining ones.
    Movies without ratings keep their existing factors.
    """
    checkpoint_key = f"warm_start/{run}"
    initial_factors = store.read(MOVIE_FACTORS)
    steps = als.continue_training(store.read(RATINGS), initial_factors, reg_param)
    for iteration, step in zip(
        range((store.note(checkpoint_key) or 0) + 1, iterations + 1), steps
    ):
        unrated = initial_factors.join(
            step.model.movies, "mid", "left_anti"
        ).withColumn("n_ratings", lit(0))
        model = replace(step.model, movies=step.model.movies.unionByName(unrated))
        log_entry = {
            "run": run,
            "round_no": iteration,
            "n_ratings": step.n_ratings,
            "rmse": step.rmse,
            "loss": step.loss,
        }
        log_entry = store.spark.range(1, numPartitions=1).select(
            evaluation.explode_records([log_entry])
        )
        with store.transaction() as transaction:
            append_log = partial(transaction.append, WARM_START_LOG, log_entry)
            run_concurrently(
                store.spark, [partial(save_model, transaction, model), append_log]
            )
            transaction.note(checkpoint_key, iteration)
    return store.read(WARM_START_LOG).filter(col("run") == run).drop("run")


def retrain_and_promote(
    store: Store, events: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Retrain on the stored ratings and promote the new model only if it outperforms production on ``events``."""
    with scratch_scope(store.spark), store.transaction() as transaction:
        challenger = als.train_als(store.read(RATINGS), settings)
        comparison = transaction.replace(
            MODEL_COMPARISON,
            evaluation.compare_models(load_model(store), challenger, events),
        )
        if comparison.filter("in_service").first().model_name == "fresh":
            save_model(transaction, challenger, settings)
    return comparison


def fold_in_movies(store: Store, events: DataFrame) -> DataFrame:
    """Fit factors for movies missing from the model using stored and live ratings, then upsert and return them."""
    ratings = als.select_rating_triples(store.read(RATINGS)).union(
        als.select_rating_triples(events)
    )
    new_factors = als.fold_in(ratings, load_model(store), "mid")
    store.upsert(TRAINED_MOVIE_FACTORS, new_factors)
    return new_factors


def cluster_movies(
    store: Store, k: int = clusters.NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster the movies and overwrite the cluster assignments and centroids in one transaction."""
    assignments, centroids = clusters.movie_clusters(store.read(MOVIE_FACTORS), k, seed)
    with store.transaction() as transaction:
        return transaction.replace_all(
            {MOVIE_CLUSTERS: assignments, CLUSTER_MEANS: centroids}
        )[0]


def train_candidate_ranker(
    store: Store, events: DataFrame, seed: int = SEED
) -> DataFrame:
    """Train a ranker on replayed ``events`` and store its weights, ranked candidates and held-out metrics."""
    features = backtests.build_candidate_features(
        events, store.read(RATINGS), store.read(MOVIE_NEIGHBOURS), load_model(store)
    )
    ranker, ranked = backtests.train_ranker(features, seed=seed)
    with store.transaction() as transaction:
        transaction.note(RANKER_METADATA_KEY, asdict(ranker))
        ranked = transaction.replace(RANKED_CANDIDATES, ranked)
        transaction.replace(RANKER_QUALITY, backtests.ranker_quality(ranked))
    return ranked
