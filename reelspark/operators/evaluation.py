"""Evaluate models and recommendation lists on held-out ratings."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    log2,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from reelspark.config import LIST_LENGTH, SEED, TEST_FRACTION, AlsSettings
from reelspark.functions.draws import bucket, uniform
from reelspark.functions.scores import (
    has_finite_score,
    is_like,
    mean_score,
    merge_total_aggs,
)
from reelspark.operators.als import FactorModel, select_rating_triples, train_lazily
from reelspark.operators.histories import get_rated_pairs
from reelspark.operators.joins import lookup
from reelspark.operators.ranking import top_k_unseen
from reelspark.operators.serving import chart, user_recs
from reelspark.operators.statistics import (
    compute_average_scores,
    compute_movie_totals,
    rating_counts,
)
from reelspark.workspace import materialize


def split_ratings(
    ratings: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``subset`` column, 'train' or 'test', to the ratings with a finite score.

    The split hashes each row, so it is independent of partitioning and keeps duplicates in the same subset.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must be between 0 and 1, not {test_share}")
    random_value = uniform("uid", "mid", "score", "ts", seed=seed)
    return ratings.filter(has_finite_score()).withColumn(
        "subset", when(random_value < test_share, "test").otherwise("train")
    )


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return an aggregate for the RMSE against ``score``. It is null, not 0, if there are no predictions."""
    error = (col(prediction) if isinstance(prediction, str) else prediction) - col(
        "score"
    )
    return sqrt(avg(error * error))


def predict_by_model(
    df: DataFrame, models: Iterable[FactorModel], index_col: str
) -> DataFrame:
    """Add a ``prediction`` from the model whose 1-based index is in ``index_col``; null for unknown ids.

    Models are applied sequentially, so only one model's shuffled vectors are on disk at a time. A model is
    not read again once the iterator has advanced past it.
    """
    model_index = col(index_col)
    predictions = [
        materialize(model.predict(df.filter(model_index == i), keep_unknown=True))
        for i, model in enumerate(models, 1)
    ]
    unmatched = df.filter(
        model_index.isNull() | ~model_index.between(1, len(predictions))
    )
    return reduce(
        DataFrame.union,
        [*predictions, unmatched.withColumn("prediction", lit(None).cast("double"))],
    )


def tune_als(
    ratings: DataFrame,
    grid: Sequence[AlsSettings],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Run a grid search on a single train/test split and return the held-out RMSE, one row per grid point."""
    split = split_ratings(ratings, test_share, seed)
    is_test = col("subset") == "test"
    models = train_lazily(split.filter(~is_test), grid)
    test_ratings = split.filter(is_test).withColumn(
        "grid_index", explode(sequence(lit(1), lit(len(grid))))
    )
    errors = (
        predict_by_model(
            test_ratings.select("grid_index", "uid", "mid", "score"),
            models,
            "grid_index",
        )
        .groupBy("grid_index")
        .agg(count("prediction").alias("n_scored"), rmse().alias("rmse"))
    )
    grid_points = [
        {
            "grid_index": index,
            "model_rank": settings.rank,
            "reg_param": settings.reg_param,
        }
        for index, settings in enumerate(grid, 1)
    ]
    split_sizes = split.agg(
        count_if(~is_test).alias("n_train"), count_if(is_test).alias("n_test")
    )
    results = (
        split_sizes.select(explode_records(grid_points), "*")
        .join(errors, "grid_index", "left")
        .fillna({"n_scored": 0})
    )
    return flag_best(results, col("rmse"))


def explode_records(records: Sequence[Mapping]) -> Column:
    """Return a generator expression that repeats each row once per record, with the record's values as columns."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def flag_best(results: DataFrame, loss: Column) -> DataFrame:
    """Add ``is_best``, marking the grid point with the lowest ``loss``. Nulls rank last; ties go to the earliest."""
    best_index = F.min(struct(loss.isNull(), loss, "grid_index"))["grid_index"].alias(
        "best"
    )
    grid_points = results.agg(
        collect_list(struct("*")).alias("points"), best_index
    ).select(inline("points"), "best")
    return grid_points.withColumn("is_best", col("grid_index") == col("best")).drop(
        "best"
    )


def select_best_params(results: DataFrame) -> DataFrame:
    """Return the best row of a tuning result."""
    return results.filter("is_best").drop("is_best")


def cross_validate_als(
    ratings: DataFrame, settings: AlsSettings = AlsSettings(rank=50), folds: int = 5
) -> DataFrame:
    """Add a ``fold`` and an out-of-fold ``prediction`` to each rating with a finite score.

    All ratings for the same user and movie share a fold, so duplicates cannot leak into the training set.
    """
    with_folds = ratings.filter(has_finite_score()).withColumn(
        "fold", bucket(folds, "uid", "mid", seed=settings.seed) + 1
    )
    fold_ids = range(1, folds + 1)
    models = train_lazily(
        with_folds,
        [replace(settings, seed=settings.seed + fold) for fold in fold_ids],
        fold_ids,
    )
    return predict_by_model(with_folds, models, "fold")


def evaluate_rmse(
    model: FactorModel, ratings: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the model's RMSE on each named source, along with a baseline of movie averages from ``ratings``."""
    totals = materialize(compute_movie_totals(ratings))
    global_mean = totals.agg(*merge_total_aggs()).select(mean_score()).first()[0]
    averages = compute_average_scores(totals).select("mid", "avg_score")
    baseline = when(
        col("prediction").isNotNull(), coalesce("avg_score", lit(global_mean))
    )

    def evaluate_source(name: str, df: DataFrame) -> DataFrame:
        predictions = model.predict(
            select_rating_triples(df), keep_unknown=True, movie_facts=averages
        )
        return predictions.agg(
            lit(name).alias("source"),
            count("prediction").alias("n_scored"),
            count_if(col("prediction").isNull()).alias("n_dropped"),
            rmse().alias("rmse"),
            rmse(baseline).alias("baseline_rmse"),
        )

    return reduce(
        DataFrame.union, [evaluate_source(name, df) for name, df in sources.items()]
    )


def compare_models(
    current: FactorModel, candidate: FactorModel, events: DataFrame
) -> DataFrame:
    """Compare RMSE on the events that both models cover. ``candidate`` is promoted only if strictly better."""
    predictions = materialize(
        current.predict(select_rating_triples(events), keep_unknown=True, name="saved")
    )
    predictions = candidate.predict(predictions, keep_unknown=True, name="fresh")
    is_comparable = col("saved").isNotNull() & col("fresh").isNotNull()
    errors = {name: rmse(when(is_comparable, col(name))) for name in ("saved", "fresh")}
    is_promoted = coalesce(errors["fresh"] < errors["saved"], lit(False))
    model_metrics = [
        struct(
            lit(name).alias("model_name"),
            count(name).alias("n_covered"),
            count_if(is_comparable).alias("n_compared"),
            error.alias("rmse"),
            (is_promoted == (name == "fresh")).alias("in_service"),
        )
        for name, error in errors.items()
    ]
    return predictions.agg(array(*model_metrics).alias("verdicts")).select(
        inline("verdicts")
    )


def evaluate_ranking(
    model: FactorModel, ratings: DataFrame, events: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for the model and for a popularity baseline.

    A movie is relevant to a user who had not rated it and then liked it in ``events``.
    """
    liked = lookup(
        get_rated_pairs(events.filter(is_like())),
        model.users.select("uid"),
        "uid",
        "left_semi",
    )
    liked = materialize(liked)
    seen = materialize(
        get_rated_pairs(
            lookup(ratings, liked.select("uid").distinct(), "uid", "left_semi")
        )
    )
    relevant = materialize(liked.join(seen, ["uid", "mid"], "left_anti"))
    eval_users = materialize(
        relevant.groupBy("uid").agg(count("*").alias("n_relevant"))
    )
    recs_by_method = {
        "model": user_recs(
            FactorModel(model.users.join(eval_users, "uid", "left_semi"), model.movies),
            k,
            seen,
        ),
        "popular": top_k_unseen(
            eval_users, chart(rating_counts(ratings), "n_ratings"), seen, k
        ),
    }
    n_users = eval_users.count()
    ideal_positions = sequence(lit(1), least("n_relevant", lit(k)))
    ideal_dcg = aggregate(
        ideal_positions, lit(0.0), lambda acc, pos: acc + 1 / log2(pos + 1)
    )
    hit_weights = {
        "precision": lit(1 / k),
        "recall": 1 / col("n_relevant"),
        "ndcg": 1 / log2(col("pos") + 1) / ideal_dcg,
    }
    metric_aggs = [
        try_divide(coalesce(F.sum(weight), lit(0.0)), lit(n_users)).alias(
            f"{name}_at_{k}"
        )
        for name, weight in hit_weights.items()
    ]

    def evaluate_method(method: str, recs: DataFrame) -> DataFrame:
        hits = (
            recs.select("uid", "pos", "mid")
            .join(relevant, ["uid", "mid"])
            .join(eval_users, "uid")
        )
        return hits.agg(
            lit(method).alias("method"),
            lit(n_users).cast("long").alias("n_users"),
            *metric_aggs,
        )

    return reduce(
        DataFrame.union,
        [evaluate_method(method, recs) for method, recs in recs_by_method.items()],
    )


def hit_rate_by_position(recs: DataFrame, events: DataFrame) -> DataFrame:
    """Compute how often the recommended movie was later rated and liked, per list position."""
    outcomes = events.groupBy("uid", "mid").agg(
        (count_if(is_like()) > 0).alias("liked")
    )
    return (
        recs.join(outcomes, ["uid", "mid"], "left")
        .groupBy("pos")
        .agg(
            count("*").alias("n_lists"),
            count("liked").alias("n_rated"),
            count_if("liked").alias("n_liked"),
        )
        .withColumn("hit_rate", col("n_liked") / col("n_lists"))
    )


def recommendation_exposure(
    model: FactorModel, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each movie's recommendation count, mean list position and rating count."""
    all_movies = movies.select("mid", lit(True).alias("listed")).union(
        model.movies.select("mid", lit(False))
    )
    exposure = (
        user_recs(model)
        .groupBy("mid")
        .agg(count("*").alias("n_lists"), avg("pos").alias("mean_pos"))
    )
    return (
        all_movies.groupBy("mid")
        .agg(F.max("listed").alias("listed"))
        .join(exposure, "mid", "left")
        .join(rating_counts(ratings), "mid", "left")
        .fillna(0, ["n_lists", "n_ratings"])
    )
