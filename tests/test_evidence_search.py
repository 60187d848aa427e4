"""Tests that the history lookup strategy depends on how many of a candidate's neighbours qualify as evidence."""

import pytest

from reelspark.operators import realtime
from reelspark.tables import MOVIE_NEIGHBOURS
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.datasets import create_df


@pytest.mark.parametrize(("n_strong", "bisected"), [(300, False), (3_000, True)])
def test_uses_binary_search_only_with_many_high_similarity_neighbours(
    spark, n_strong, bisected
):
    neighbour_lists = [
        (-1, [(mid, 0.9 if mid < n_strong else 0.65) for mid in range(4_000)])
    ]
    index = realtime.NeighbourIndex.of(
        create_df(spark, MOVIE_NEIGHBOURS, neighbour_lists)
    )
    history = [(0, 4.0), (n_strong, 5.0), (n_strong - 1, 2.0)]
    triggers = create_df(
        spark,
        "uid BIGINT, history ARRAY<STRUCT<mid: BIGINT, score: DOUBLE>>",
        [(7, history)],
    )
    evidence = realtime.collect_evidence(
        create_df(spark, "uid BIGINT, mid BIGINT", [(7, -1)]), triggers, index
    )
    assert ("lambdafunction" in get_physical_plan(evidence)) == bisected
    assert collect_sorted_rows(
        evidence.select("history_pos", "rated_mid", "weighted")
    ) == [(1, 0, 3.6), (3, n_strong - 1, 1.8)]
