"""Tests that the real-time job reads long similarity lists directly from the stored table."""

import pytest
from reelspark.operators import realtime
from reelspark.tables import MOVIE_NEIGHBOURS, RATINGS
from tests.comparing import collect_sorted_rows
from tests.datasets import create_df

SIMILARITY_ENTRIES = [(mid, 0.95 - mid // 2 / 500) for mid in range(300)]
USER_SCHEMA = "uid BIGINT, history ARRAY<STRUCT<mid: BIGINT, score: DOUBLE>>, trigger_mid BIGINT, seen ARRAY<BIGINT>"


@pytest.mark.parametrize(
    ("entries", "in_place"),
    [
        (SIMILARITY_ENTRIES, True),
        (
            [SIMILARITY_ENTRIES[1], SIMILARITY_ENTRIES[0], *SIMILARITY_ENTRIES[2:]],
            False,
        ),
        (SIMILARITY_ENTRIES[:9], False),
    ],
)
def test_only_long_sorted_lists_are_read_in_place_and_scores_match_copied_index(
    spark, store, entries, in_place
):
    stored = store.replace(
        MOVIE_NEIGHBOURS,
        create_df(spark, MOVIE_NEIGHBOURS, [(mid, entries) for mid in range(4)]),
    )
    index = realtime.NeighbourIndex.of(stored, lasting=True)
    copied_index = realtime.NeighbourIndex.of(stored)
    assert (set(index.lists.inputFiles()) == set(stored.inputFiles())) == in_place
    assert (
        "sims" not in spark.read.parquet(*index.strong.inputFiles()).columns
    ) == in_place
    assert collect_sorted_rows(index.lists) == collect_sorted_rows(copied_index.lists)
    users = create_df(
        spark, USER_SCHEMA, [(7, [(1, 5.0), (8, 2.0), (299, 1.0)], 1, [1, 8, 299])]
    )
    assert (
        collect_sorted_rows(realtime.score_users(users, index))
        == collect_sorted_rows(realtime.score_users(users, copied_index))
        != []
    )
