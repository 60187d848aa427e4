"""Tests for token counting, checked against the ``tokenizers`` library."""

import json
import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelspark.llm import queries
from reelspark.llm.kernels import byte_pairs
from reelspark.llm.token_counts import count_tokens
from tests.datasets import create_df
from tests.llm import corpus

# Special token variants, contractions, unusual whitespace, and characters changed by normalisation.
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'s",
    "'LL",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
]
EDGE_CASE_FRAGMENTS += [
    " ",
    "́",
    "e",
    "İ",
    "Σ",
    "ǅ",
    "ﬁ",
    "12",
    "\x00",
    "🎬",
    "the",
    "aaaa",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
).map("".join)


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both_counters(name):
    return byte_pairs.TokenCounter(
        Path(get_tokenizer_path(name)).read_text("utf-8")
    ), Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_counts(texts, name=queries.TOKENIZER_FILE):
    return [
        len(both_counters(name)[1].encode(text or "", add_special_tokens=False))
        for text in texts
    ]


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert (
        byte_pairs.count_merges(
            list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}
        )
        == 1
    )
    assert byte_pairs.count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert byte_pairs.count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
@settings(deadline=None, database=None, max_examples=300)
def test_counts_match_reference_tokenizer_for_arbitrary_text(name, texts):
    (counts,) = both_counters(name)[0].counts([pa.array(texts)])
    assert counts.to_pylist() == reference_token_counts(texts, name)


def test_count_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(byte_pairs, "MEMO_ENTRIES", 3)
    count_cache = byte_pairs.CountCache(len)
    assert [count_cache["x" * n] for n in range(100)] == list(range(100)) and len(
        count_cache
    ) <= 3


def test_handles_edge_case_rows(spark):
    long_texts = [corpus.generate_text(random.Random(1), 100_000, "bb"), "ab" * 100_000]
    rows = [
        *enumerate([None, "", " \n", *long_texts]),
        (5, "twice"),
        (5, "twice"),
        (None, "no id"),
    ]
    docs = corpus.with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING", rows), "n_tokens"
    )
    actual = corpus.collect_sorted_by_id(count_tokens(docs, get_tokenizer_path()))
    assert [row.n_tokens for row in actual] == reference_token_counts(
        text for _, text in rows
    )
    corpus.assert_conflicting_columns_preserved(actual)
    assert count_tokens(docs.limit(0), get_tokenizer_path()).collect() == []
    invalid_utf8_count = (
        count_tokens(corpus.create_invalid_utf8_document(spark), get_tokenizer_path())
        .first()
        .n_tokens
    )
    assert [invalid_utf8_count] == reference_token_counts(["one �� three"])


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(get_tokenizer_path()).read_text("utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        count_tokens(corpus.documents(spark, []), str(tmp_path / "dropout.json"))


def test_query_matches_reference_tokenizer_without_shuffle(spark, sample_dir):
    docs = corpus.collect_sorted_by_id(
        queries.read_table(spark, sample_dir, "documents")
    )
    counts = reference_token_counts(doc.text for doc in docs)
    result = queries.token_counts(spark, sample_dir)
    expected = [
        (doc.doc_id, len(doc.text.encode()), n, n > 2_048)
        for doc, n in zip(docs, counts)
    ]
    assert corpus.collect_sorted_by_id(result) == expected
    corpus.assert_no_shuffle(result)
