"""Tests that real-time scoring neither copies very long similarity lists nor shuffles them all at once."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from reelspark.config import ScoringSettings
from reelspark.operators import joins, realtime
from reelspark.tables import MOVIE_NEIGHBOURS
from tests.comparing import collect_sorted_rows
from tests.datasets import create_df
from tests.test_lists_in_place import SIMILARITY_ENTRIES, USER_SCHEMA

SIMILARITY_LISTS = [(mid, SIMILARITY_ENTRIES[mid % 3 :]) for mid in range(60)] + [
    (60, []),
    (61, None),
]
USER_ROWS = [
    (7, [(1, 5.0), (8, 2.0), (299, 1.0)], 3, [1, 8, 299]),
    (8, [(0, 4.0), (0, 1.0)], 3, list(range(45))),
    (9, [(6, 3.5)], 6, [6]),
    (10, [(6, 3.5)], 61, [6]),
    (11, [(6, 3.5)], 999, [6]),
]


def test_batch_fetches_only_the_list_prefix_its_users_need(spark, monkeypatch):
    monkeypatch.setattr(realtime, "MANY_ENTRIES", 5)
    neighbours = create_df(spark, MOVIE_NEIGHBOURS, SIMILARITY_LISTS)
    users = create_df(spark, USER_SCHEMA, USER_ROWS)
    stream_index = realtime.NeighbourIndex.of(neighbours, for_stream=True)
    full_index = realtime.NeighbourIndex.of(neighbours)
    fetched = stream_index.join(
        users.filter("uid < 10"), "trigger_mid", size("seen") + 20
    )
    assert collect_sorted_rows(fetched.select("uid", size("sim_mids"))) == [
        (7, 65),
        (8, 65),
        (9, 21),
    ]
    for settings in (ScoringSettings(), ScoringSettings(seen="only")):
        actual, expected = (
            collect_sorted_rows(realtime.select_user_candidates(users, index, settings))
            for index in (stream_index, full_index)
        )
        assert actual == expected != []


@pytest.mark.parametrize(
    ("lists", "small_bytes"),
    [
        (SIMILARITY_LISTS, joins.SMALL_BYTES),
        (SIMILARITY_LISTS + SIMILARITY_LISTS[:5], 0),
    ],
)
def test_large_high_similarity_lists_are_read_in_place_and_match_copied_index(
    spark, store, monkeypatch, lists, small_bytes
):
    monkeypatch.setattr(realtime, "MANY_ENTRIES", 5)
    monkeypatch.setattr(realtime, "WAVE_ENTRIES", 6_000)
    monkeypatch.setattr(joins, "SMALL_BYTES", small_bytes)
    stored = store.replace(
        MOVIE_NEIGHBOURS, create_df(spark, MOVIE_NEIGHBOURS, lists).repartition(5)
    )
    stream_index = realtime.NeighbourIndex.of(stored, for_stream=True, lasting=True)
    copied_index = realtime.NeighbourIndex.of(stored)
    assert set(stream_index.strong.inputFiles()) == set(stored.inputFiles())
    counts = [part.count() for part in stream_index.strong_parts]
    assert len(counts) == 3 and min(counts) > 0 and sum(counts) == len(lists)
    for stat_name in ("longest", "n_lists", "n_strong", "n_entries", "longest_strong"):
        assert getattr(stream_index, stat_name) == getattr(copied_index, stat_name)
    users = create_df(spark, USER_SCHEMA, USER_ROWS)
    rounded_score = F.round("score", 9)
    actual, expected = (
        realtime.score_users(users, index).withColumn("score", rounded_score)
        for index in (stream_index, copied_index)
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected) != []
