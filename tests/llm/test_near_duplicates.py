"""Tests for near-duplicate detection and its graph operations, checked against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelspark.llm import linking, near_duplicates, queries, queries_sql
from reelspark.llm.kernels.minhash import JaccardMatcher, compute_sketches
from reelspark.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.datasets import create_df
from tests.llm import corpus


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 10)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1_500)


def get_shingles(text, width):
    words = corpus.words_of(corpus.ascii_lowercase(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)}
        if words
        else set()
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_near_duplicates(texts, width=5):
    shingle_sets = [get_shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2)
        if x and 5 * len(x & y) >= 4 * len(x | y)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def test_signature_agreement_estimates_jaccard_similarity():
    rng = random.Random(1)
    original = corpus.generate_text(rng, 3_000)
    texts = [original, corpus.replace_random_words(rng, original, 70)]
    signatures = (
        compute_sketches(pa.array(texts), 5, 2_000, 16, 1, False)
        .field("signature")
        .to_pylist()
    )
    left, right = (np.frombuffer(signature, np.uint16) for signature in signatures)
    x, y = (get_shingles(text, 5) for text in texts)
    assert (left == right).mean() == pytest.approx(len(x & y) / len(x | y), abs=0.03)


def test_hamming_join_finds_all_pairs_within_radius_in_worst_case(spark):
    settings = MinHashSettings()
    rng = np.random.default_rng(2)
    rows = []
    # This ordering spreads mismatches evenly across chunks, which is the worst case for the index.
    positions = np.arange(settings.n_symbols).reshape(settings.n_chunks, -1)
    for pair in range(60):
        original = rng.integers(0, 2**16, settings.n_symbols, np.uint16)
        mutated = original.copy()
        order = rng.permuted(rng.permutation(positions), axis=1).T.ravel()
        mutated[order[: settings.radius + pair % 2]] ^= 1
        rows += [(2 * pair, original.tobytes()), (2 * pair + 1, mutated.tobytes())]
    clusters = near_duplicates.cluster_signatures(
        create_df(spark, "node BIGINT, signature BINARY", rows), settings
    )
    assert collect_sorted_rows(clusters) == [
        (node, node // 2 * 2) for node in range(120) if node % 4 < 2
    ]


def get_candidate_pairs(texts):
    """Return the pairs that would reach exact Jaccard verification if all signatures were within the radius."""
    sketches = pa.Table.from_struct_array(
        compute_sketches(pa.array(texts), 5, 120, 16, 1, True)
    )
    matcher = JaccardMatcher(sketches, 16, 120, Fraction(4, 5))
    n = len(texts)
    return {
        (i, j)
        for i in range(n)
        for j in matcher.shortlist(i, np.arange(i + 1, n)).tolist()
    }


@pytest.mark.parametrize("n_words", [9, 120, 1_000, 20_000])
def test_candidate_pruning_has_no_false_negatives(n_words):
    rng = random.Random(n_words)
    original = corpus.generate_text(rng, n_words)
    texts = [
        corpus.replace_random_words(rng, original, rng.randint(0, n_words // 40))
        for _ in range(12)
    ]
    texts += [original, " ".join(original.split()[: 4 + -(-4 * (n_words - 4) // 5)])]
    shingle_sets = [get_shingles(text, 5) for text in texts]
    similar_pairs = {
        (i, j)
        for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    }
    assert (12, 13) in similar_pairs and similar_pairs <= get_candidate_pairs(texts)


def test_pages_sharing_a_template_are_pruned_before_verification():
    rng = random.Random(5)
    template = corpus.generate_text(rng, 400)
    assert (
        get_candidate_pairs(
            [f"{template} {corpus.generate_text(rng, 85)}" for _ in range(200)]
        )
        == set()
    )


def test_threshold_is_inclusive_and_normalisation_is_ascii_only(spark):
    texts = [
        "a b c d e",
        "a b c d",
        "A\tB\vC\fD\r\nE",
        "p q r s",
        "p q r",
        "é",
        "É",
        "x\xa0y",
        "x y",
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(
            corpus.documents(spark, texts), MinHashSettings(shingle_words=1)
        )
    )
    assert actual == brute_force_near_duplicates(texts, 1) and [
        row[2] for row in actual
    ] == [0, 0, 0, 3, 4, 5, 6, 7, 8]


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    prefix = corpus.generate_text(rng, 50_000)
    suffixes = [corpus.generate_text(rng, 50_000) for _ in range(2)]
    long_texts = [
        f"{prefix} {suffixes[0]}",
        f"{prefix} {suffixes[1]}",
        f"{prefix} and {suffixes[0]}",
    ]
    rows = [
        *enumerate([None, None, "", " ", *long_texts, "so short", "So  short"]),
        *[(9, "twice")] * 2,
    ]
    rows += [(None, "so short")] * 2
    docs = corpus.with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING", rows)
    )
    groups = corpus.collect_sorted_by_id(find_near_duplicate_groups(docs))
    assert [row.component_id for row in groups] == [
        0,
        1,
        2,
        3,
        4,
        5,
        4,
        7,
        7,
        9,
        9,
        None,
        None,
    ]
    assert [row.n_shingles for row in groups[:4] + groups[7:]] == [0] * 4 + [1] * 6
    deduplicated = corpus.collect_sorted_by_id(drop_near_duplicates(docs))
    assert [row.doc_id for row in deduplicated] == [0, 1, 2, 3, 4, 5, 7, 9, None, None]
    corpus.assert_conflicting_columns_preserved(deduplicated)


def test_handles_empty_input_and_invalid_utf8(spark):
    assert drop_near_duplicates(corpus.documents(spark, [])).collect() == []
    assert collect_sorted_rows(
        find_near_duplicate_groups(corpus.create_invalid_utf8_document(spark))
    ) == [(0, 1, 0, True)]


def test_rejects_settings_with_high_miss_probability():
    assert MinHashSettings().miss_probability < 1e-6
    with pytest.raises(ValueError, match="shorter chunks"):
        MinHashSettings(similarity=0.5)


def test_connected_components_when_edges_exceed_single_task_limit(spark, monkeypatch):
    monkeypatch.setattr(linking, "TASK_LINKS", 150)
    edges = (
        [(n, n + 1) for n in range(-100, 200)]
        + [(500, n) for n in range(501, 600)]
        + [(700, 2**63 - 1)]
    )
    components = linking.connected_components(
        create_df(spark, "low BIGINT, high BIGINT", edges + edges[:9])
    )
    assert collect_sorted_rows(components) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.near_duplicate_documents(spark, sample_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_DOCUMENTS, sample_dir)
