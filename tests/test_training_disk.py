"""Training disk usage tests: only a subset of one step's vectors is kept on disk at a time."""

from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelspark.config import AlsSettings
from reelspark.operators import als, evaluation
from reelspark.plans import models as jobs
from reelspark.tables import MOVIE_FACTORS, RATINGS, USER_FACTORS
from tests.comparing import collect_sorted_rows
from tests.datasets import create_df


def create_sparse_ratings(spark, n_users):
    rng = np.random.default_rng(5)
    pairs = [
        (uid, int(mid))
        for uid in range(n_users)
        for mid in rng.choice(n_users, 4, replace=False)
    ]
    return create_df(
        spark, RATINGS, [(uid, mid, float(rng.integers(1, 6)), 0) for uid, mid in pairs]
    )


@pytest.mark.parametrize("train", [als.train_als, als.train_implicit])
def test_scratch_table_count_does_not_grow_with_iterations(spark, train):
    ratings = create_sparse_ratings(spark, 10)
    leftover_counts = []
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "reelspark"
    for iterations in (1, 2):
        initial_dirs = set(shared_dir.glob("*"))
        assert (
            len(
                train(
                    ratings, AlsSettings(rank=2, iterations=iterations)
                ).users.collect()
            )
            == 10
        )
        leftover_counts.append(len(set(shared_dir.glob("*")) - initial_dirs))
    assert leftover_counts[0] == leftover_counts[1] > 0


def find_vector_table_dirs(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir")) / "reelspark"
    files = [
        next(step_dir.glob("*.parquet"), None) for step_dir in shared_dir.glob("step-*")
    ]
    return {
        file.parent
        for file in files
        if file and "features" in pq.read_schema(file).names
    }


def test_tuning_keeps_one_model_on_disk_at_a_time(spark, monkeypatch):
    initial_dirs = find_vector_table_dirs(spark)
    model_dirs = []
    original_predict = als.FactorModel.predict

    def spy_predict(model, *args, **kwargs):
        model_dirs.append(find_vector_table_dirs(spark) - initial_dirs)
        return original_predict(model, *args, **kwargs)

    monkeypatch.setattr(als.FactorModel, "predict", spy_predict)
    results = evaluation.tune_als(
        create_sparse_ratings(spark, 20), [AlsSettings(2, 1), AlsSettings(2, 2)]
    )
    assert (
        model_dirs[0]
        and model_dirs[1]
        and not model_dirs[0] & model_dirs[1]
        and not find_vector_table_dirs(spark) - initial_dirs
    )
    assert results.filter("rmse > 0").count() == 2


def test_promoted_model_is_persisted_only_in_store(spark, store):
    ratings = store.replace(RATINGS, create_sparse_ratings(spark, 10))
    for table in (USER_FACTORS, MOVIE_FACTORS):
        store.replace(table, create_df(spark, table, [(i, [0.0]) for i in range(10)]))
    initial_dirs = find_vector_table_dirs(spark)
    promotion_report = jobs.retrain_and_promote(
        store, ratings, AlsSettings(rank=2, iterations=1)
    )
    assert not find_vector_table_dirs(spark) - initial_dirs
    assert (
        promotion_report.filter("in_service").first().model_name == "fresh"
        and als.infer_rank(store.read(USER_FACTORS)) == 2
    )


def test_warm_start_keeps_only_latest_factors(spark):
    initial_factors = create_df(
        spark, MOVIE_FACTORS, [(mid, [1.0, mid / 10]) for mid in range(10)]
    )
    initial_dirs = find_vector_table_dirs(spark)
    steps = als.continue_training(create_sparse_ratings(spark, 10), initial_factors)
    counts_per_step = [
        (step.model.users.count(), len(find_vector_table_dirs(spark) - initial_dirs))
        for step in islice(steps, 2)
    ]
    steps.close()
    assert counts_per_step == [(10, 2), (10, 2)]
