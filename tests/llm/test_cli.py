"""End-to-end tests for the corpus CLI with Parquet input and output. All text and credentials are synthetic."""

import os
import random
from itertools import count

import pytest
from pyspark.sql.functions import lit

from reelspark.llm import cli, queries
from reelspark.llm.secret_scan import MASK
from tests.datasets import create_df
from tests.llm import corpus


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: str(tmp_path / str(next(counter)))


@pytest.fixture
def saved(new_path):
    def write_parquet(df):
        df.write.parquet(path := new_path())
        return path

    return write_parquet


@pytest.fixture
def run(spark, new_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command, input_path, *options):
        cli.main([command, input_path, output_path := new_path(), *options])
        return output_path

    return run_command


def test_commands_chain_from_raw_documents_to_shards(spark, saved, run):
    first_text, second_text, leaked_text = (
        corpus.generate_text(random.Random(seed), 30) for seed in range(3)
    )
    notice = "Released under the MIT License"
    docs_path = saved(
        corpus.documents(
            spark,
            [f"{first_text}\n{notice}"] * 2 + [f"{second_text}\n{notice}", leaked_text],
        )
    )
    benchmark_path = saved(
        create_df(
            spark,
            "item_id INT, question STRING, answer STRING",
            [(1, "why", leaked_text)],
        )
    )
    docs_path = run("dedup-lines", run("dedup-documents", docs_path))
    docs_path = run(
        "decontaminate",
        docs_path,
        "--benchmark",
        benchmark_path,
        "--columns",
        "question",
        "answer",
    )
    docs_path = run(
        "count-tokens",
        docs_path,
        "--tokenizer",
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE),
    )
    weights_path = saved(
        create_df(spark, "source STRING, weight DOUBLE", [("web", 1.0)])
    )
    docs_path = run(
        "mix",
        run("licenses", docs_path),
        "--weights",
        weights_path,
        "--budget-share",
        "2",
    )
    rows = corpus.collect_sorted_by_id(
        spark.read.parquet(run("shard", docs_path, "--shards", "3"))
    )
    assert [(row.text, len(row.licenses)) for row in rows] == [
        (f"{first_text}\n{notice}", 1)
    ] * 2 + [(second_text, 0)] * 2
    assert all(row.n_tokens >= 30 and row.shard in range(3) for row in rows)


def test_identifies_languages_with_saved_model(spark, saved, run):
    rng = random.Random(1)
    rows = [
        (doc_id, corpus.generate_text(rng, 60, lang), lang, "web")
        for doc_id, lang in enumerate(["aa", "cc"] * 10)
    ]
    docs_path = saved(create_df(spark, corpus.DOCUMENT_SCHEMA, rows))
    actual = corpus.collect_sorted_by_id(
        spark.read.parquet(
            run("languages", docs_path, "--model", run("train-languages", docs_path))
        )
    )
    assert [row.lang_pred for row in actual] == ["aa", "cc"] * 10


def test_mask_secrets_leaves_no_secret_in_any_column(spark, saved, run):
    docs_path = saved(corpus.documents(spark, ["key=m4deUpV4lue"]))
    labelled_path = saved(
        spark.read.parquet(run("secret-candidates", docs_path)).withColumn(
            "is_secret", lit(True)
        )
    )
    row = spark.read.parquet(
        run(
            "mask-secrets",
            docs_path,
            "--model",
            run("train-secret-filter", labelled_path),
        )
    ).first()
    assert row.text == f"key={MASK}" and "m4deUpV4lue" not in str(row)


def test_searches_saved_index(spark, saved, run):
    schema = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    index_path = run(
        "index",
        saved(create_df(spark, schema, [(i, [float(i), 0.0]) for i in range(9)])),
    )
    output_path = run(
        "search",
        saved(create_df(spark, schema, [(0, [3.2, 0.0])])),
        "--index",
        index_path,
        "-k2",
        "--metric=euclidean",
    )
    assert sorted(
        spark.read.parquet(output_path).select("rank", "vec_id").collect()
    ) == [(1, 3), (2, 4)]


def test_does_not_overwrite_existing_output(spark, saved, run):
    docs_path = saved(corpus.documents(spark, ["kept"]))
    with pytest.raises(SystemExit):
        cli.main(["licenses", docs_path, docs_path])
    assert spark.read.parquet(docs_path).first().text == "kept"
