"""Tests for the corpus pipeline: per stage on edge cases, and end to end on injected bad documents. All text is synthetic."""

import json
import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.datasets import create_df
from tests.llm import corpus

STAGES = dict(corpus_pipeline.STAGES)
LEAKED_TEXT = corpus.generate_text(random.Random(0), 14)
N_CLEAN_DOCS = 90


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Write clean 100-word documents from three sources, followed by documents the pipeline must drop."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("planted")
    languages = [rng.choice(list(corpus.SYLLABLES)) for _ in range(N_CLEAN_DOCS)]
    rows = [
        (corpus.generate_text(rng, 100, lang), lang, ["a", "b", None][i % 3])
        for i, lang in enumerate(languages)
    ]
    rows += [
        (None, "aa", "a"),
        ("404 - 500", "aa", "b"),
        ("これは 日本語 の 文章 です", None, None),
    ]
    rows += [rows[2], (corpus.replace_random_words(rng, rows[5][0], 1), *rows[5][1:])]
    rows += [(f"{corpus.generate_text(rng, 50)} {LEAKED_TEXT.upper()}.", "aa", None)]
    docs_df = create_df(
        spark,
        corpus.DOCUMENT_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_df(spark, "item_id BIGINT, text STRING", [(1, LEAKED_TEXT)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_drops_bad_documents_then_mixes_and_shards(
    spark, planted_dir, tmp_path
):
    corpus_pipeline.main([planted_dir, str(tmp_path / "shards")])
    result_df = spark.read.parquet(str(tmp_path / "shards"))
    rows = result_df.collect()
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "slot",
        "shard",
        "part",
    ]
    assert {row.doc_id for row in rows if row.source != "a"} == {
        doc_id for doc_id in range(N_CLEAN_DOCS) if doc_id % 3
    }
    assert Counter(row.source for row in rows) == {"a": 15, "b": 30, None: 45}
    assert (
        len({(row.shard, row.slot) for row in rows}) == len(rows)
        and max(row.doc_id for row in rows) < N_CLEAN_DOCS
    )


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, planted_dir, small_dir, tmp_path, monkeypatch
):
    def fail_stage(*args):
        raise OSError("stopped")

    work_dir = tmp_path / "work"
    shards_dir = str(tmp_path / "shards")
    argv = [planted_dir, shards_dir, "--work-dir", str(work_dir)]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("decontamination", STAGES["decontamination"]), ("sharding", fail_stage)],
    )
    with pytest.raises(OSError, match="stopped"):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("decontamination", fail_stage), ("sharding", STAGES["sharding"])],
    )
    corpus_pipeline.main(argv)
    assert sorted(
        row.doc_id for row in spark.read.parquet(shards_dir).collect()
    ) == list(range(N_CLEAN_DOCS + 5))
    assert (
        json.loads((work_dir / "sharding.json").read_text())["n_documents"]
        == N_CLEAN_DOCS + 5
    )
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run_resumably(spark, small_dir, str(work_dir))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [2, 3, 3, 4, None]),
        ("near_dedup", [0, 1, 2, 3, 4, None]),
        ("decontamination", [0, 1, 2, 3, 3, None]),
        ("mixing", [2, 3, 3, 4, None, None, None]),
        ("sharding", [0, 1, 2, 3, 3, 4, None]),
    ],
)
def test_stage_handles_edge_case_rows(spark, planted_dir, name, kept):
    rng = random.Random(2)
    rows = [
        (0, None, "aa", "a"),
        (1, "", "aa", "a"),
        (2, corpus.generate_text(rng, 100_000), "aa", "a"),
    ]
    rows += [(3, corpus.generate_text(rng, 900), "aa", "a")] * 2 + [
        (4, f"{LEAKED_TEXT} {corpus.generate_text(rng, 900)}", "aa", "a")
    ]
    rows += [(None, corpus.generate_text(rng, 100), None, None)]
    docs_df = corpus.with_conflicting_columns(
        create_df(spark, corpus.DOCUMENT_SCHEMA, rows), "score", "n_hit", "taken"
    )
    result_df = STAGES[name](spark, docs_df, planted_dir)
    actual = corpus.collect_sorted_by_id(result_df)
    assert [row.doc_id for row in actual] == kept and {
        row[:4] for row in actual
    } <= set(rows)
    assert result_df.columns == docs_df.columns + ["shard", "slot"] * (
        name == "sharding"
    )
    corpus.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, planted_dir, name):
    assert STAGES[name](spark, corpus.documents(spark, []), planted_dir).collect() == []
