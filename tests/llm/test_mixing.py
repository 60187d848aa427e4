"""Tests for source mixing, with iterative reference implementations of block and target allocation."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from reelspark.llm import mixing, queries
from reelspark.llm.columns import word_count
from reelspark.llm.mixing import MixSettings, mix_sources
from tests.comparing import collect_sorted_rows
from tests.datasets import NAN, create_df
from tests.llm import corpus

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def reference_capped_allocation(sizes, weights, max_epochs=3):
    capped = {}
    while True:
        remaining, uncapped_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[s] for s in sizes.keys() - capped
        )
        shares = {
            source: remaining * weights[source] / uncapped_weight
            for source in sizes.keys() - capped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in shares
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def reference_shard_allocation(targets, n_blocks, n_shards):
    block_counts, assignments = [0] * len(targets), []
    for _ in range(n_blocks):
        next_source = max(
            range(len(targets)),
            key=lambda i: (Fraction(targets[i], 2 * block_counts[i] + 1), -i),
        )
        block_counts[next_source] += 1
        assignments.append(next_source)
    shard_blocks = [
        assignments[n_blocks * shard // n_shards : n_blocks * (shard + 1) // n_shards]
        for shard in range(n_shards)
    ]
    return sorted(
        (source, shard, n)
        for shard, blocks in enumerate(shard_blocks)
        for source, n in Counter(blocks).items()
    )


@pytest.fixture(scope="module")
def sized(spark):
    """Skewed documents with token counts: one source has most rows, and one is too small for its weight."""
    rng = random.Random(1)
    sources = ["hot"] * 400 + ["mid"] * 80 + [None] * 60 + ["tiny"] * 3
    rows = [
        (doc_id, source, rng.choice([0, 1, 20, 70, 300]))
        for doc_id, source in enumerate(sources)
    ]
    return create_df(spark, "doc_id BIGINT, source STRING, n BIGINT", rows)


def run_mix_sources(docs, seed=1):
    weights = create_df(
        docs.sparkSession,
        WEIGHTS_SCHEMA,
        [("hot", 1.0), ("mid", 1.0), (None, 0.5), ("tiny", 3.0)],
    )
    return mix_sources(
        docs,
        weights,
        col("n"),
        MixSettings(n_shards=4, block_tokens=32, min_blocks=1, seed=seed),
    )


@pytest.fixture(scope="module")
def mixture(sized):
    return run_mix_sources(sized)


def test_sources_are_within_one_block_of_target_and_upsampled_evenly(mixture):
    docs = mixture.documents().toPandas().fillna({"source": "none"})
    by_source = docs.groupby("source")
    expected = reference_capped_allocation(
        by_source.n.sum().to_dict(), {"hot": 1, "mid": 1, "none": 0.5, "tiny": 3}
    )
    assert (
        by_source.target.max().to_dict() == pytest.approx(expected)
        and expected["tiny"] == 3 * by_source.n.sum()["tiny"]
    )
    assert by_source.taken.sum().to_dict() == pytest.approx(
        expected, abs=mixture.block_tokens
    )
    assert (docs.taken <= 3 * docs.n).all() and (
        docs.source_size == by_source.n.transform("sum")
    ).all()
    epochs = (docs.taken / docs.n).groupby(docs.source)
    assert (epochs.max() - epochs.min() <= 1).all()


def test_spans_fill_shard_quotas_and_sum_to_sampled_tokens(mixture):
    spans = mixture.spans().toPandas().fillna({"source": "none"})
    quotas = (
        mixture.quotas.where("n_blocks > 0")
        .toPandas()
        .fillna({"source": "none"})
        .set_index(["source", "shard"])
    )
    assert (
        spans.groupby(["source", "shard"]).block.nunique().to_dict()
        == quotas.n_blocks.to_dict()
    )
    assert set(
        spans[spans.source != "tiny"].groupby(["source", "block"]).n_tokens.sum()
    ) == {mixture.block_tokens}
    assert (spans.first_token >= 0).all() and (
        spans.first_token + spans.n_tokens <= spans.n
    ).all()
    sampled_tokens = dict(
        mixture.documents().where("taken > 0").select("doc_id", "taken").collect()
    )
    assert spans.groupby("doc_id").n_tokens.sum().to_dict() == sampled_tokens


def test_whole_documents_match_planned_copy_counts(mixture):
    copies = dict(
        mixture.documents().where("copies > 0").select("doc_id", "copies").collect()
    )
    assert (
        Counter(row.doc_id for row in mixture.whole_documents().collect()) == copies
        and max(copies.values()) == 3
    )


def test_output_depends_on_seed_but_not_partitioning(sized, mixture, spark_settings):
    baseline = collect_sorted_rows(mixture.documents())
    spark_settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        collect_sorted_rows(run_mix_sources(sized.repartition(7)).documents())
        == baseline
        != collect_sorted_rows(run_mix_sources(sized, seed=2).documents())
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = create_df(
        spark,
        "source STRING",
        [(name,) for name in (None, "a", "B", "\U0001f3ac", "～", "a", "")],
    )
    expected = {"": 1, "B": 2, "a": 3, "～": 1, "\U0001f3ac": 2, None: 3}
    assert dict(mixing.assign_cyclic_weights(docs, (1, 2, 3)).collect()) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None, "a"),
        (1, "", "a"),
        (2, "w " * 500_000, "a"),
        *[(3, "x y", None)] * 2,
    ]
    rows += [(4, "no weight", "b"), (5, "bad weight", "c"), (None, "no id", None)]
    docs = corpus.with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING, source STRING", rows), "taken"
    )
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 0.5), ("a", 0.5), (None, 1.0), ("c", NAN), ("c", None), ("absent", 9.0)],
    )
    mixed = mix_sources(docs, weights, word_count("text"), MixSettings(block_tokens=1))
    actual = corpus.collect_sorted_by_id(mixed.documents())
    assert [row.taken for row in actual] == [0, 0, 500_010 - 18, 6, 6, 0, 0, 6]
    corpus.assert_conflicting_columns_preserved(actual)
    assert mixed.whole_documents().columns == docs.columns


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_yields_no_tokens(spark, texts):
    docs = corpus.documents(spark, texts)
    mixed = mix_sources(
        docs, mixing.assign_cyclic_weights(docs, [1]), word_count("text")
    )
    assert collect_sorted_rows(mixed.documents().select("target", "taken")) == [
        (0.0, 0)
    ] * len(texts)
    assert mixed.spans().collect() == []


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    actual = result.toPandas()
    docs = queries.read_table(spark, sample_dir, "documents").toPandas()
    sizes = docs.set_index("doc_id").text.map(corpus.words_of).map(len)
    assert actual.set_index("doc_id")["size"].to_dict() == sizes.to_dict()
    by_source = actual.groupby("source")
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(set(docs.source)))}
    expected = reference_capped_allocation(by_source["size"].sum().to_dict(), weights)
    assert by_source.target.max().to_dict() == pytest.approx(expected)
    assert by_source.taken.sum().to_dict() == pytest.approx(expected, rel=0.002)
    corpus.assert_no_python_udfs(result)
