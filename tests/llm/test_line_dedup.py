"""Tests for line deduplication against a brute-force reference that compares each line with all earlier lines."""

import random
from fractions import Fraction

import pytest

from reelspark.llm import line_dedup, queries
from reelspark.llm.line_dedup import drop_repeated_lines
from tests.datasets import create_df
from tests.llm import corpus


def brute_force_line_dedup(texts, similarity="0.8"):
    """Return the deduplicated text and removed line numbers for each document, using Jaccard similarity."""
    (numerator, denominator), seen, results = (
        Fraction(similarity).as_integer_ratio(),
        set(),
        [],
    )
    for text in texts:
        lines, removed = text.split("\n"), []
        for line_number, line in enumerate(lines):
            if words := frozenset(corpus.words_of(line.lower())):
                if any(
                    len(words & other) * (numerator + denominator)
                    >= (len(words) + len(other)) * numerator
                    for other in seen
                ):
                    removed.append(line_number)
                seen.add(words)
        results.append(
            (
                "\n".join(
                    line
                    for line_number, line in enumerate(lines)
                    if line_number not in removed
                ),
                removed,
            )
        )
    return results


def collect_dedup_results(df):
    return [(row.text, row.removed_lines) for row in corpus.collect_sorted_by_id(df)]


def test_matches_brute_force_for_long_lines_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CROWD_SIZE", 4)
    rng, lines = random.Random(2), []
    for n_words in (9, 20, 45, 100, 400):
        variants = [[f"w{rng.randrange(3_000)}" for _ in range(n_words)]]
        for _ in range(70):
            base_words = rng.choice(variants)
            added_words = [
                f"w{rng.randrange(3_000)}" for _ in range(rng.randint(0, n_words // 4))
            ]
            variants.append(
                rng.sample(
                    base_words, max(len(base_words) - rng.randint(0, n_words // 4), 1)
                )
                + added_words
            )
        lines += map(" ".join, variants)
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)]
    assert collect_dedup_results(
        drop_repeated_lines(corpus.documents(spark, texts))
    ) == brute_force_line_dedup(texts)


def test_removed_lines_still_match_later_lines_and_threshold_is_inclusive(spark):
    texts = ["a b c d\nA b\tc d e\r", "f e d c b a\n\nx y z\nx y z w"]
    result_df = drop_repeated_lines(corpus.documents(spark, texts))
    assert collect_dedup_results(result_df) == [
        ("a b c d", [1]),
        ("\nx y z\nx y z w", [0]),
    ]
    corpus.assert_no_python_udfs(result_df)


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"w{n}" for n in range(20_000))
    many_lines = "\n".join(f"line {n % 5_000}" for n in range(10_000))
    rows = [
        *enumerate([None, "", " \n\n ", long_line, f"{long_line} more", many_lines])
    ]
    rows += [(6, "twice\ntwice"), (6, "twice\ntwice"), (None, "twice\nlast")]
    docs_df = corpus.with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING", rows), "n_lines"
    )
    actual = corpus.collect_sorted_by_id(drop_repeated_lines(docs_df))
    first_half = many_lines[: len(many_lines) // 2]
    assert [row.text for row in actual] == [
        None,
        "",
        " \n\n ",
        long_line,
        "",
        first_half,
        "twice",
        "twice",
        "last",
    ]
    assert [row.n_lines for row in actual] == [0, 1, 3, 1, 1, 10_000, 2, 2, 2]
    corpus.assert_conflicting_columns_preserved(actual)


def test_handles_empty_input_and_invalid_utf8(spark):
    assert drop_repeated_lines(corpus.documents(spark, [])).collect() == []
    assert (
        drop_repeated_lines(corpus.create_invalid_utf8_document(spark))
        .first()
        .removed_lines
        == []
    )


def test_query_matches_brute_force_on_small_sample(spark, small_dir):
    texts = [
        doc.text
        for doc in corpus.collect_sorted_by_id(
            queries.read_table(spark, small_dir, "documents")
        )
    ]
    expected = brute_force_line_dedup(texts)
    assert (
        collect_dedup_results(queries.texts_without_repeated_lines(spark, small_dir))
        == expected
    )
    assert any(removed for _, removed in expected)
