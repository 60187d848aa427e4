"""Tests for benchmark overlap detection against a brute-force reference. The benchmark items are synthetic."""

import random
import re

import pytest

from reelspark.llm import queries, queries_sql
from reelspark.llm.decontamination import (
    MAX_AUTOMATON_BYTES,
    extract_benchmark_windows,
    drop_contaminated,
    mark_overlap,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.datasets import create_df
from tests.llm import corpus

ITEM_SCHEMA = "item_id BIGINT, text STRING"
QUESTION = "Which river flows through the old town of Zell and then turns north?"


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lowercase(text))


def brute_force_overlap(text, items, window_size):
    words = plain_words(text)
    matched_positions = set()
    matched_items = set()
    for item_id, item_words in enumerate(map(plain_words, items)):
        for window in (
            item_words[i : i + window_size]
            for i in range(max(len(item_words) - window_size, 0) + 1)
            if item_words
        ):
            for start in (
                i for i in range(len(words)) if words[i : i + len(window)] == window
            ):
                matched_positions |= set(range(start, start + len(window)))
                matched_items.add(str(item_id))
    return len(words), len(matched_positions), sorted(matched_items)


@pytest.mark.parametrize("automaton_bytes", [MAX_AUTOMATON_BYTES, 200])
def test_overlap_matches_brute_force(spark, automaton_bytes):
    rng = random.Random(1)

    def make_text(n_words):
        return "".join(
            rng.choice(["a", "A", "ab", "é", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [make_text(rng.choice([0, 3, 4, 9])) for _ in range(14)]
    texts = [make_text(n) for n in range(80)]
    windows = extract_benchmark_windows(
        create_df(spark, ITEM_SCHEMA, list(enumerate(items))), window=4
    )
    actual = corpus.collect_sorted_by_id(
        mark_overlap(
            corpus.documents(spark, texts), windows, automaton_bytes=automaton_bytes
        )
    )
    assert [(row.n_words, row.n_hit, row["items"]) for row in actual] == [
        brute_force_overlap(t, items, 4) for t in texts
    ]
    for row in actual:
        for span in row.spans:
            matched_words = plain_words(row.text)[span.first_word :][: span.n_words]
            assert plain_words(row.text[span.start : span.end]) == matched_words


def test_question_and_answer_spans_use_original_offsets(spark):
    benchmark_df = create_df(
        spark,
        "item_id STRING, question STRING, answer STRING",
        [("q1", QUESTION, "The blue Mosel.")],
    )
    reformatted_question = QUESTION.upper().replace(" ", " -\n ")[:-1]
    text = f"日本 🎬 {reformatted_question}? It is, they say: the  BLUE mosel! Not the blue Moselle."
    windows = extract_benchmark_windows(benchmark_df, texts=("question", "answer"))
    row = mark_overlap(corpus.documents(spark, [text]), windows).first()
    assert [text[span.start : span.end] for span in row.spans] == [
        reformatted_question,
        "the  BLUE mosel",
    ]
    assert (row.n_hit, row["items"]) == (16, ["q1"])


def test_handles_edge_case_rows(spark):
    items = [
        (10, QUESTION),
        (10, QUESTION),
        (9, QUESTION),
        (None, "nameless item"),
        (3, None),
        (4, "?!"),
    ]
    nine_words = " ".join(QUESTION.split()[:9])
    filler = corpus.generate_text(random.Random(2), 300_000)
    rows = [
        *enumerate([None, "", nine_words, f"{filler} {QUESTION}"]),
        *[(4, QUESTION)] * 2,
        (None, "Nameless item"),
    ]
    docs_df = corpus.with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING", rows), "n_hit", "items"
    )
    windows = extract_benchmark_windows(
        corpus.with_conflicting_columns(
            create_df(spark, ITEM_SCHEMA, items), "item", "window"
        )
    )
    actual = corpus.collect_sorted_by_id(mark_overlap(docs_df, windows))
    assert [(row.n_hit, row["items"]) for row in actual] == [(0, [])] * 3 + [
        (13, ["10", "9"])
    ] * 3 + [(2, [])]
    corpus.assert_conflicting_columns_preserved(actual)
    assert (
        corpus.collect_sorted_by_id(drop_contaminated(docs_df, windows))
        == corpus.collect_sorted_by_id(docs_df)[:3]
    )
    assert mark_overlap(docs_df.limit(0), windows).collect() == []
    assert (
        mark_overlap(corpus.create_invalid_utf8_document(spark), windows)
        .first()
        .n_words
        == 3
    )


def test_empty_benchmark_has_no_overlap(spark):
    result_df = mark_overlap(
        corpus.documents(spark, [QUESTION]),
        extract_benchmark_windows(create_df(spark, ITEM_SCHEMA, [])),
    )
    assert collect_sorted_rows(result_df.select("n_words", "n_hit")) == [(13, 0)]


def test_query_matches_reference_sql_without_shuffle(spark, sample_dir):
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_OVERLAP, sample_dir)
    assert not result_df.filter("contaminated").isEmpty()
    corpus.assert_no_shuffle(result_df)
