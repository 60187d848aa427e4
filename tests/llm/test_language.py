"""Tests for language identification on held-out documents. The languages are synthetic."""

import random

import numpy as np
import pytest

from reelspark.llm import language, queries
from reelspark.llm.language import LanguageSettings
from tests.datasets import create_df
from tests.llm import corpus

SMALL_SETTINGS = LanguageSettings(max_passages=900, n_buckets=1 << 14)


@pytest.fixture(scope="module")
def labelled(spark):
    """Create an imbalanced training set with one dominant language and one heavily duplicated document."""
    rng = random.Random(1)
    languages = ["aa"] * 200 + ["bb"] * 30 + ["cc"] * 30
    rows = [
        (doc_id, corpus.generate_text(rng, 80, lang), lang, None)
        for doc_id, lang in enumerate(languages)
    ]
    invalid_rows = [
        (None, None, "dd", None),
        (900, "12 34", "dd", None),
        (901, "unlabelled", None, None),
    ]
    return create_df(
        spark, corpus.DOCUMENT_SCHEMA, rows + rows[:1] * 100 + invalid_rows
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.train_language_model(labelled, SMALL_SETTINGS)


def test_identifies_held_out_sample_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    result_df = queries.document_languages(spark, sample_dir)
    predictions = result_df.join(labels_df, "doc_id").toPandas()
    held_out = predictions[
        predictions.held_out & (predictions.lang_pred != language.UNDETERMINED)
    ]
    is_correct = held_out.lang_pred == held_out.lang
    assert (
        result_df.columns[:4] == ["doc_id", "held_out", "lang_pred", "score"]
        and len(predictions) == labels_df.count()
    )
    assert (
        0.28 < predictions.held_out.mean() < 0.38
        and predictions.score.between(0, 1).all()
    )
    assert (
        is_correct.mean() > 0.98
        and abs(held_out.score.mean() - is_correct.mean()) < 0.02
    )
    assert held_out.rejected.mean() < 0.02
    corpus.assert_no_shuffle(result_df)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(2)
    docs_df = corpus.documents(
        spark, [corpus.generate_text(rng, 30) for _ in range(30)]
    )
    relabelled_df = docs_df.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'hidden', lang) AS lang"
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.document_languages(spark, str(tmp_path)).collect()
    assert {(row.held_out, row.lang_pred) for row in actual} == {
        (False, "aa"),
        (True, "aa"),
    }


def test_unknown_scripts_are_rejected_and_short_texts_score_lower(spark, model):
    rng = random.Random(3)
    docs_df = corpus.documents(
        spark, [corpus.generate_text(rng, 60, "bb"), "zw", "これは 日本語 の 文章 です"]
    )
    long_doc, short_doc, unknown_script_doc = corpus.collect_sorted_by_id(
        language.identify_languages(docs_df, model)
    )
    assert (
        (long_doc.lang_pred, short_doc.lang_pred) == ("bb", "bb")
        and long_doc.score > short_doc.score
        and not long_doc.rejected
    )
    assert (
        unknown_script_doc.rejected and unknown_script_doc.lang_pred in model.languages
    )


def test_prediction_uses_full_text_of_long_document(spark, model):
    rng = random.Random(4)
    text = f"{corpus.generate_text(rng, 50_000, 'aa')} {corpus.generate_text(rng, 250_000, 'cc')}"
    assert (
        language.identify_languages(corpus.documents(spark, [text]), model)
        .first()
        .lang_pred
        == "cc"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 = €15 🎬"),
        (3, "KALO MINU"),
        (3, "KALO MINU"),
        (None, "einung"),
    ]
    docs_df = corpus.with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING", rows), "score", "rejected"
    )
    actual = corpus.collect_sorted_by_id(language.identify_languages(docs_df, model))
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "bb",
    ] and actual[3] == actual[4]
    assert [(row.score, row.rejected) for row in actual[:3]] == [(0.0, True)] * 3
    corpus.assert_conflicting_columns_preserved(actual)
    assert (
        corpus.collect_sorted_by_id(language.drop_rejected(docs_df, model))
        == corpus.collect_sorted_by_id(docs_df)[3:]
    )
    assert language.identify_languages(docs_df.limit(0), model).collect() == []
    assert (
        language.identify_languages(corpus.create_invalid_utf8_document(spark), model)
        .first()
        .lang_pred
        in model.languages
    )


def test_training_ignores_partitioning_and_invalid_rows(labelled, model):
    retrained = language.train_language_model(
        corpus.with_conflicting_columns(labelled, "draw").repartition(5), SMALL_SETTINGS
    )
    assert (
        retrained.languages == model.languages == ("aa", "bb", "cc")
        and retrained.min_score == model.min_score
    )
    np.testing.assert_array_equal(
        retrained.classifier.embeddings, model.classifier.embeddings
    )


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    docs_df = corpus.documents(spark, ["kalo", "42", None])
    actual = corpus.collect_sorted_by_id(
        language.identify_languages(
            docs_df, language.train_language_model(docs_df.limit(0))
        )
    )
    assert [(row.lang_pred, row.rejected) for row in actual] == [
        ("und", False),
        ("und", True),
        ("und", True),
    ]


def test_ties_are_broken_by_language_order(spark):
    rows = [(1, "einung", "bb", None), (2, "kalo", "aa", None)]
    tiny_model = language.train_language_model(
        create_df(spark, corpus.DOCUMENT_SCHEMA, rows)
    )
    prediction = language.identify_languages(
        corpus.documents(spark, ["語"]), tiny_model
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("aa", 0.5)
