"""Tests that models and indexes give the same results after a save/load round trip. All text is synthetic."""

import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from reelspark.llm.forest import Forest
from reelspark.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from reelspark.llm.nearest import KdIndex, build_index, search
from tests.comparing import collect_sorted_rows
from tests.datasets import create_df
from tests.llm import corpus


def test_loaded_language_model_gives_same_predictions(spark, tmp_path):
    rng = random.Random(1)
    path = str(tmp_path / "model")
    rows = [
        (doc_id, corpus.generate_text(rng, 30, lang), lang, "web")
        for doc_id, lang in enumerate([*corpus.SYLLABLES] * 10)
    ]
    docs = create_df(spark, corpus.DOCUMENT_SCHEMA, rows)
    model = train_language_model(docs)
    model.save(spark, path)
    loaded = LanguageModel.load(spark, path)
    assert (loaded.languages, loaded.min_score) == (("aa", "bb", "cc"), model.min_score)
    assert corpus.collect_sorted_by_id(
        identify_languages(docs, loaded)
    ) == corpus.collect_sorted_by_id(identify_languages(docs, model))


@pytest.mark.parametrize(
    "model",
    [LanguageModel((), None, 0.0), Forest(("if({features}[0] <= 0.5D, 0D, 1D)", "1D"))],
)
def test_small_models_round_trip_and_are_not_overwritten(spark, tmp_path, model):
    path = str(tmp_path / "model")
    model.save(spark, path)
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, path)
    assert type(model).load(spark, path) == model


def test_loaded_index_returns_exact_top_k(spark, tmp_path):
    points = np.random.default_rng(2).integers(-99, 99, (400, 3))
    path = str(tmp_path / "index")
    vectors = create_df(
        spark,
        "vec_id BIGINT, embedding ARRAY<BIGINT>",
        list(enumerate(points.tolist())),
    )
    build_index(vectors).save(path)
    index = KdIndex.load(spark, path)
    scores = points @ points[7]
    expected = [
        (7, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(np.argsort(-scores, kind="stable")[:9], 1)
    ]
    assert (
        index.element == "long"
        and collect_sorted_rows(search(index, vectors.filter("vec_id = 7"), 9))
        == expected
    )


def test_loads_empty_index(spark, tmp_path):
    build_index(create_df(spark, "vec_id BIGINT, embedding ARRAY<FLOAT>", [])).save(
        str(tmp_path / "index")
    )
    index = KdIndex.load(spark, str(tmp_path / "index"))
    assert (index.n_shards, index.dimensions, index.element) == (1, 1, "double")
