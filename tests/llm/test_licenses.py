"""Tests for license scanning against injected notices and a reference alignment. The edited notices are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelspark.llm import queries
from reelspark.llm.kernels import alignment, winnowing
from reelspark.llm.kernels.winnowing import Template, TemplateIndex
from reelspark.llm.license_templates import BSD_CLAUSES, MIT_TEXT, TEMPLATES
from reelspark.llm.licenses import scan_licenses
from tests.datasets import create_df
from tests.llm import corpus

TEMPLATE_INDEX = TemplateIndex(TEMPLATES, min_coverage=0.6, min_shared=0.1, band=16)
MIT_NOTICE = "Released under the MIT License"
TOKEN_ID_LISTS = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def reference_alignment_score(template, text, min_diagonal, max_diagonal):
    """Compute the Smith-Waterman local alignment score cell by cell, leaving cells outside the band at zero."""
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        if min_diagonal <= j - i <= max_diagonal:
            substitution_score = (
                alignment.MATCH_SCORE
                if template[i] == text[j]
                else -alignment.MISMATCH_PENALTY
            )
            gap_score = max(scores[i, j + 1], scores[i + 1, j]) - alignment.GAP_PENALTY
            scores[i + 1, j + 1] = max(scores[i, j] + substitution_score, gap_score, 0)
    return scores.max()


@given(TOKEN_ID_LISTS, TOKEN_ID_LISTS, st.integers(-14, 14), st.integers(0, 28))
@settings(deadline=None, database=None, max_examples=400)
def test_banded_alignment_matches_reference_score(
    template, text, min_diagonal, band_width
):
    actual = alignment.align(
        np.array(template), np.array(text), min_diagonal, min_diagonal + band_width
    )
    assert actual.score == reference_alignment_score(
        template, text, min_diagonal, min_diagonal + band_width
    )
    assert [template[i] for i in actual.in_template] == [
        text[j] for j in actual.in_text
    ]
    assert actual.in_text == sorted(
        set(actual.in_text)
    ) and actual.in_template == sorted(set(actual.in_template))


@given(
    st.binary(
        min_size=winnowing.GUARANTEE_THRESHOLD_BYTES,
        max_size=winnowing.GUARANTEE_THRESHOLD_BYTES,
    ),
    st.binary(),
    st.binary(),
)
@settings(deadline=None, database=None)
def test_overlap_at_guarantee_threshold_yields_shared_fingerprint(
    shared, prefix, suffix
):
    left, right = (
        winnowing.winnow(np.frombuffer(text, np.uint8))[0]
        for text in (prefix + shared, shared + suffix)
    )
    assert set(left.tolist()) & set(right.tolist())


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_each_template_matches_only_its_own_license(template):
    rng = random.Random(1)
    (match,) = TEMPLATE_INDEX.matches(
        f"{corpus.generate_text(rng, 40)}\n{template.text}\n{corpus.generate_text(rng, 40)}"
    )
    assert (match["license"], match["coverage"]) == (template.license, 1.0)


def test_coverage_counts_unedited_words():
    words = MIT_TEXT.split()
    (full_match,) = TEMPLATE_INDEX.matches(MIT_TEXT)
    edited_words = [
        *words[:20],
        "kindly",
        "and",
        "gladly",
        *words[20:70],
        *words[75:100],
        "ZEBRA",
        *words[101:],
    ]
    (match,) = TEMPLATE_INDEX.matches(" ".join(edited_words))
    assert match["n_matched"] == full_match["n_matched"] - 6
    assert match["coverage"] == match["n_matched"] / full_match["n_matched"]


def test_spans_use_original_offsets():
    comment_block = "\r\n".join(
        f" * {line.upper()}" for line in BSD_CLAUSES.strip().splitlines()
    )
    text = f"日本語 🎬 /*\n{comment_block}\n */ “{MIT_NOTICE}”"
    bsd_match, mit_match = TEMPLATE_INDEX.matches(text)
    assert (
        bsd_match["license"] == "BSD-2-Clause"
        and text[bsd_match["start"] : bsd_match["end"]] == comment_block[3:-1]
    )
    assert (
        mit_match["license"] == "MIT"
        and text[mit_match["start"] : mit_match["end"]] == MIT_NOTICE
    )


def test_license_like_prose_and_short_excerpts_do_not_match():
    assert (
        TEMPLATE_INDEX.matches(
            "He was released under the terms of his bail, with a license. All rights were lost."
        )
        == []
    )
    assert TEMPLATE_INDEX.matches(" ".join(MIT_TEXT.split()[:40])) == []


def test_references_to_other_licenses_do_not_match():
    license_names = "the GNU Lesser General Public License, Version 2.1, the GNU Affero General Public License, Version 3"
    assert (
        TEMPLATE_INDEX.matches(
            f"Secondary License means either {license_names}, or any later versions of those licenses."
        )
        == []
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: GPL-2.0-only\nimport os", "GPL-2.0"),
        ("/* SPDX-License-Identifier: LGPL-2.1-or-later */", "LGPL-2.1"),
        ("<!-- SPDX-License-Identifier: CC-BY-NC-SA-4.0 -->", "CC-BY-NC-SA-4.0"),
        (
            "   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007",
            "LGPL-3.0",
        ),
        ("   GNU LIBRARY GENERAL PUBLIC LICENSE\n   Version 2, June 1991", "LGPL-2.0"),
    ],
)
def test_detects_spdx_tags_and_license_titles(text, expected):
    assert [match["license"] for match in TEMPLATE_INDEX.matches(text)] == [expected]


def test_handles_edge_case_rows(spark):
    filler = corpus.generate_text(random.Random(2), 200_000)
    texts = [None, "", " \n", f"{MIT_NOTICE}. " * 3, f"{filler} {MIT_NOTICE}"]
    rows = [*enumerate(texts), (5, MIT_NOTICE), (5, MIT_NOTICE), (None, MIT_NOTICE)]
    docs_df = corpus.with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING", rows), "licenses"
    )
    actual = corpus.collect_sorted_by_id(scan_licenses(docs_df))
    start_offsets = [[match.start for match in row.licenses] for row in actual]
    assert start_offsets == [[], [], [], [0, 32, 64], [len(filler) + 1], [0], [0], [0]]
    corpus.assert_conflicting_columns_preserved(actual)
    assert scan_licenses(docs_df.limit(0)).collect() == []
    assert (
        scan_licenses(corpus.create_invalid_utf8_document(spark)).first().licenses == []
    )


def test_ties_are_broken_by_template_order(spark):
    duplicate_templates = [
        Template("First", MIT_NOTICE),
        Template("Second", MIT_NOTICE),
    ]
    assert scan_licenses(
        corpus.documents(spark, [MIT_NOTICE]), duplicate_templates
    ).select("licenses.license").first()[0] == ["First"]


@pytest.mark.parametrize(
    "templates",
    [[], [Template("Short", "MIT")], [Template("Other", MIT_NOTICE, "Apache")]],
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        scan_licenses(corpus.documents(spark, []), templates)


def test_query_detects_sample_notices_without_shuffle(spark, sample_dir):
    result_df = queries.license_matches(spark, sample_dir)
    texts_by_id = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = result_df.collect()
    expected_ids = {
        doc_id
        for doc_id, text in texts_by_id.items()
        if "license" in text.lower() or "rights reserved" in text.lower()
    }
    assert {row.doc_id for row in rows if row.license} == expected_ids != set()
    assert {row.doc_id for row in rows} == texts_by_id.keys()
    corpus.assert_no_shuffle(result_df)
