"""Monitoring and incremental updates of the factor model between full training runs."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, try_divide
from pyspark.sql.streaming import StreamingQuery

from reelspark.config import TRIGGER_SECONDS
from reelspark.functions.dates import utc_date
from reelspark.functions.scores import has_finite_score
from reelspark.operators import als
from reelspark.operators.clusters import compute_centroids
from reelspark.operators.evaluation import rmse
from reelspark.operators.joins import build_key_filter
from reelspark.plans.models import load_model
from reelspark.sources.store import Store, Transaction
from reelspark.streaming.sink import TriggerInterval, start_job
from reelspark.tables import MOVIE_FACTORS, USER_FACTORS, Table
from reelspark.workspace import run_concurrently, materialize

MEAN_VECTORS_METADATA_KEY = "typical_vectors"
MODEL_ERROR = Table(
    "model_error",
    "event_day DATE, n_events BIGINT, n_scored BIGINT, rmse DOUBLE, mae DOUBLE",
    key=("event_day",),
)


def watch_model_error(
    events: DataFrame, store: Store, interval: TriggerInterval = TRIGGER_SECONDS
) -> StreamingQuery:
    """Track the coverage and prediction error of the model loaded at startup, per UTC day of ``ts``.

    Each micro-batch reads only the vectors for its own IDs and joins them in batch mode, where skewed
    user partitions can be split. A stream-static join before a stateful aggregation cannot do that.
    """
    model = load_model(store)
    n_scored = col("n_scored")

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        batch_model = als.FactorModel(
            build_key_filter(batch_df, "uid")(model.users),
            build_key_filter(batch_df, "mid")(model.movies),
        )
        batch_metrics_df = (
            batch_model.predict(batch_df, keep_unknown=True)
            .groupBy("event_day")
            .agg(
                count("*").alias("n_events"),
                count("prediction").alias("n_scored"),
                rmse().alias("rmse"),
                avg(F.abs(col("prediction") - col("score"))).alias("mae"),
            )
        )
        stored_metrics_df = store.read(MODEL_ERROR).join(
            batch_df.select("event_day").distinct(), "event_day", "left_semi"
        )
        merged_metrics_df = (
            batch_metrics_df.unionByName(stored_metrics_df)
            .groupBy("event_day")
            .agg(
                F.sum("n_events").alias("n_events"),
                F.sum(n_scored).alias("n_scored"),
                sqrt(
                    try_divide(F.sum(n_scored * col("rmse") ** 2), F.sum(n_scored))
                ).alias("rmse"),
                try_divide(F.sum(n_scored * col("mae")), F.sum(n_scored)).alias("mae"),
            )
        )
        transaction.upsert(MODEL_ERROR, merged_metrics_df)

    ratings_df = events.filter(has_finite_score()).select(
        "uid", "mid", "score", utc_date(col("ts")).alias("event_day")
    )
    return start_job(
        MODEL_ERROR.name, ratings_df, store, [MODEL_ERROR], process_batch, interval
    )


def update_factors(
    events: DataFrame,
    store: Store,
    interval: TriggerInterval = TRIGGER_SECONDS,
    regularization: float = 30.0,
) -> StreamingQuery:
    """Update the saved model from each micro-batch: user factors first, then movie factors.

    Unseen users and movies are initialized to the mean vectors from the job's first run. Higher
    ``regularization`` keeps vectors closer to their previous values. Both tables are committed atomically.
    """
    if store.note(MEAN_VECTORS_METADATA_KEY) is None:
        initial_model = load_model(store)
        with store.transaction() as transaction:
            transaction.note(
                MEAN_VECTORS_METADATA_KEY,
                [
                    _compute_mean_vector(initial_model.users),
                    _compute_mean_vector(initial_model.movies),
                ],
            )
    mean_user_vector, mean_movie_vector = store.note(MEAN_VECTORS_METADATA_KEY)
    rank = max(len(mean_user_vector), len(mean_movie_vector), 1)

    def load_factors(
        batch_df: DataFrame, table: Table, default_vector: list[float]
    ) -> DataFrame:
        (id_col,) = table.key
        factors_df = (
            batch_df.select(id_col)
            .distinct()
            .join(
                store.read(table, only=build_key_filter(batch_df, id_col)),
                id_col,
                "left",
            )
        )
        return materialize(
            factors_df.withColumn(
                "features", coalesce("features", lit(default_vector or [0.0] * rank))
            )
        )

    def process_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        factor_specs = (
            (USER_FACTORS, mean_user_vector),
            (MOVIE_FACTORS, mean_movie_vector),
        )
        model = als.FactorModel(
            *run_concurrently(
                store.spark,
                [partial(load_factors, batch_df, *spec) for spec in factor_specs],
            )
        )
        users_df = transaction.upsert(
            USER_FACTORS, als.nudge(batch_df, model, "uid", rank, regularization)
        )
        transaction.upsert(
            MOVIE_FACTORS,
            als.nudge(
                batch_df, replace(model, users=users_df), "mid", rank, regularization
            ),
        )

    ratings_df = als.select_rating_triples(events)
    return start_job(
        "factor_updates",
        ratings_df,
        store,
        [USER_FACTORS, MOVIE_FACTORS],
        process_batch,
        interval,
    )


def _compute_mean_vector(factors_df: DataFrame) -> list[float]:
    centroid = compute_centroids(
        factors_df.withColumn("everyone", lit(0)), "everyone"
    ).first()
    return centroid.features if centroid else []
