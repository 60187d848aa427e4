"""Tests that a typical user's candidates are selected without shuffling individual neighbour rows."""

import random

import pytest

from reelspark.config import ScoringSettings
from reelspark.operators import histories, realtime
from reelspark.tables import MOVIE_NEIGHBOURS, RATINGS
from tests.datasets import create_df


@pytest.mark.parametrize(
    ("keys", "seen"),
    [
        (["event_id"], "exclude"),
        (["event_id"], "only"),
        (["event_id", "uid"], "exclude"),
    ],
)
def test_in_row_candidate_selection_matches_join_path(spark, monkeypatch, keys, seen):
    rng = random.Random(4)
    joined_uids = []
    original_flag_seen = realtime.flag_seen
    similarities = [[0.7, 0.8, 0.9], [0.7, 0.8, None], [0.7, 0.8, float("nan")]]
    neighbour_lists = [
        (
            mid,
            [
                (rng.randrange(12), rng.choice(similarities[mid % 3]))
                for _ in range(mid)
            ],
        )
        for mid in range(10)
    ]
    index = realtime.NeighbourIndex.of(
        create_df(spark, MOVIE_NEIGHBOURS, neighbour_lists)
    )
    uids = [0] * 40 + [*range(1, 9), None] * 8
    rows = [
        (uid, rng.randrange(12), rng.choice([2.0, 4.0]), rng.randrange(5))
        for uid in uids
    ]
    ratings = create_df(spark, RATINGS, rows)
    events = create_df(spark, RATINGS, [*rows, rows[50], (99, 9, 4.0, 0)]).withColumn(
        "moment", histories.moment()
    )
    triggers = events.selectExpr(
        "hash(moment) AS event_id", "uid", "mid AS trigger_mid", "moment"
    )
    triggers = triggers if len(keys) == 2 else triggers.drop("moment")

    def flag_seen_spy(neighbours, *args):
        joined_uids.append({row.uid for row in neighbours.collect()})
        return original_flag_seen(neighbours, *args)

    def collect_candidates():
        result = realtime.candidates(
            triggers,
            index,
            ratings,
            ScoringSettings(candidate_limit=3, seen=seen),
            keys,
        )
        return sorted(
            map(repr, result.select(*keys, "candidate_pos", "mid", "sim").collect())
        )

    monkeypatch.setattr(realtime, "flag_seen", flag_seen_spy)
    monkeypatch.setattr(realtime, "GATHERED_RATINGS", 20)
    in_row_candidates = collect_candidates()
    monkeypatch.setattr(realtime, "CARRIED_LIST", 0)
    assert in_row_candidates == collect_candidates() != []
    assert joined_uids == [{0, None}, {*uids, 99}]
