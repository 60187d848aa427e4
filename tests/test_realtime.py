"""Tests for real-time scoring against a hand-computed example, and for its backtests."""

import pandas as pd
import pytest

from reelspark.config import ScoringSettings
from reelspark.functions.lists import binary_search
from reelspark.operators import backtests, histories, realtime
from reelspark.plans import models
from reelspark.sources.datasets import (
    read_dataset_table,
    read_dataset_tables,
    working_store,
)
from reelspark.tables import (
    MOVIE_FACTORS,
    MOVIE_NEIGHBOURS,
    RATING_EVENTS,
    RATINGS,
    USER_FACTORS,
)
from tests.comparing import collect_sorted_rows
from tests.datasets import EXAMPLE_SIMILARITY_LISTS, EXAMPLE_RATINGS, create_df


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        # Movie 10 scores (4.5 + 3.2 + 2.25) / 3 + log10(2), movie 11 (2.4 + 0.9) / 2 - log10(2). Movie 12's similarity is only 0.7.
        (ScoringSettings(), [(1, 10, 2, 1, 3.617697), (2, 11, 0, 2, 1.34897)]),
        (ScoringSettings(seen="only"), [(1, 2, 1, 0, 4.75)]),
        (ScoringSettings(candidate_limit=2), [(1, 10, 2, 1, 3.617697)]),
        (
            ScoringSettings(history_length=1, min_sim=0.69),
            [(1, 10, 1, 0, 4.5), (2, 12, 1, 0, 3.5)],
        ),
    ],
)
def test_scores_match_hand_computed_values(spark, settings, expected):
    recs = realtime.build_current_recs(
        create_df(spark, RATINGS, EXAMPLE_RATINGS),
        create_df(spark, MOVIE_NEIGHBOURS, EXAMPLE_SIMILARITY_LISTS),
        settings,
    )
    assert (
        collect_sorted_rows(recs.select("pos", "mid", "n_pos", "n_neg", "score"))
        == expected
    )


@pytest.mark.parametrize(
    "values", [{"history_length": 0}, {"candidate_limit": -1}, {"seen": "both"}]
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        ScoringSettings(**values)


def test_binary_search_matches_linear_search(spark):
    cases = [
        (list(range(0, 2 * length, 2)), target)
        for length in range(10)
        for target in range(-1, 20)
    ]
    df = create_df(spark, "evens ARRAY<BIGINT>, wanted BIGINT", cases)
    for evens, target, actual in df.select(
        "*", binary_search("evens", df.wanted, 9)
    ).collect():
        assert actual == (evens.index(target) if target in evens else None)


def test_recent_ratings_round_trip_through_cache_format(spark, awkward_dir):
    recent = histories.recent_ratings(read_dataset_table(spark, awkward_dir, RATINGS))
    assert collect_sorted_rows(
        histories.from_cache_lists(histories.to_cache_lists(recent))
    ) == collect_sorted_rows(recent.drop("ts"))
    cached = histories.to_cache_lists(
        histories.recent_ratings(create_df(spark, RATINGS, EXAMPLE_RATINGS), 2)
    )
    assert collect_sorted_rows(cached) == [("uid:7", ["1:5.0", "2:4.0"])]


def test_grid_search_matches_separate_replay_per_setting(spark, awkward_dir):
    tables = read_dataset_tables(
        spark, awkward_dir, RATING_EVENTS, RATINGS, MOVIE_NEIGHBOURS
    )
    grid = [ScoringSettings(3, 20, 0.6), ScoringSettings(20, 4, 0.8)]
    results = backtests.tune_scoring(*tables, grid).toPandas().sort_values("grid_index")
    events = pd.read_parquet(f"{awkward_dir}/rating_events.parquet")
    likes = events[(events.score > 3) & (events.score < float("inf"))][
        ["uid", "mid", "ts"]
    ]
    for settings, result in zip(grid, results.itertuples()):
        recs = realtime.event_recs(*tables, settings).where("pos <= 10").toPandas()
        outcomes = recs.merge(events[["event_id", "ts"]]).merge(
            likes, on=["uid", "mid"], suffixes=("", "_liked")
        )
        first_hits = (
            outcomes[outcomes.ts_liked > outcomes.ts].groupby("event_id").pos.min()
        )
        assert result.n_hits == len(first_hits) > 0
        assert result.mrr == pytest.approx((1 / first_hits).sum() / result.n_events)
    assert list(results.is_best) == list(results.mrr == results.mrr.max())


def test_learned_ranker_beats_fixed_formula_on_held_out_users(spark, sample_dir):
    store = working_store(
        spark, sample_dir, RATINGS, MOVIE_NEIGHBOURS, USER_FACTORS, MOVIE_FACTORS
    )
    ranked = models.train_candidate_ranker(
        store, read_dataset_table(spark, sample_dir, RATING_EVENTS)
    ).toPandas()
    mrr_by_method = dict(
        store.read(models.RANKER_QUALITY).select("method", "mrr").collect()
    )
    assert mrr_by_method["learned"] > mrr_by_method["fixed"]
    assert (
        ranked.groupby("uid").held_out.nunique().max() == 1
        and ranked.chance.between(0, 1).all()
    )
    assert not ranked.duplicated(["event_id", "pos"]).any()
    assert backtests.Ranker(
        **store.note(models.RANKER_METADATA_KEY)
    ).weights.keys() == set(backtests.RANKER_FEATURES)
