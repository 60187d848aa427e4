"""User summary tests: ratings are shuffled once, and candidates are selected from the per-user summary."""

import random

import pytest

from reelspark.config import ScoringSettings
from reelspark.functions.scores import has_finite_score
from reelspark.operators import histories, joins, realtime
from reelspark.tables import MOVIE_NEIGHBOURS, RATINGS
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.datasets import EXAMPLE_SIMILARITY_LISTS, EXAMPLE_RATINGS, create_df

VALID_SIMILARITY_LIST = (1, [(4, 0.7), (2, 0.9), (3, 0.7), (5, 0.65), (6, 0.61)])


@pytest.mark.parametrize("shard_rows", [40, 1_000])
def test_summaries_are_correct_across_arrow_batches_and_salted_shards(
    spark, spark_settings, monkeypatch, shard_rows
):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(joins, "SALTED_ROWS", shard_rows)
    rng = random.Random(5)
    user_ids = [0] * 300 + [*range(1, 9), 2**62 + 1, None] * 9 + [99]
    movie_ids = [*range(25), 2**62 + 1, None]
    scores = [2.0, 3.0, 4.0, None, float("nan")]
    rows = [
        (uid, rng.choice(movie_ids), rng.choice(scores), rng.choice([1, 2, None]))
        for uid in user_ids
    ]
    ratings = create_df(spark, RATINGS, rows)
    summaries = histories.summarize_histories(ratings, 3)
    valid_ratings = ratings.filter(has_finite_score()).dropna(subset="uid")
    recent = summaries.selectExpr("uid", "posexplode(recent)").selectExpr(
        "uid", "pos + 1", "col.*"
    )
    assert collect_sorted_rows(recent) == collect_sorted_rows(
        histories.recent_ratings(valid_ratings, 3).select(
            "uid", "pos", "ts", "mid", "score"
        )
    )
    assert collect_sorted_rows(
        summaries.selectExpr("uid", "explode(seen)")
    ) == collect_sorted_rows(histories.get_rated_pairs(valid_ratings))


def test_current_recs_plan_has_no_per_neighbour_join_or_ranking(spark):
    recs = realtime.build_current_recs(
        create_df(spark, RATINGS, EXAMPLE_RATINGS),
        create_df(spark, MOVIE_NEIGHBOURS, EXAMPLE_SIMILARITY_LISTS),
    )
    assert "candidate_pos" not in get_physical_plan(
        recs
    ) and "_rated" not in get_physical_plan(recs)


@pytest.mark.parametrize(
    ("lists", "seen"),
    [
        ([VALID_SIMILARITY_LIST, (2, []), (3, None)], "exclude"),
        ([VALID_SIMILARITY_LIST, (2, []), (3, None)], "only"),
        ([VALID_SIMILARITY_LIST, VALID_SIMILARITY_LIST], "exclude"),
        ([(1, [(3, 0.9), (3, 0.8), (4, 0.7)])], "exclude"),
        ([(1, [(None, 0.9), (3, 0.8), (4, 0.7)])], "exclude"),
        ([(1, [(6, None), (3, 0.8), (4, 0.7)])], "exclude"),
        ([(1, [(6, float("nan")), (3, 0.8), (4, 0.7)])], "exclude"),
    ],
)
def test_summary_based_candidates_match_join_based_candidates(spark, lists, seen):
    index = realtime.NeighbourIndex.of(create_df(spark, MOVIE_NEIGHBOURS, lists))
    settings = ScoringSettings(candidate_limit=2, seen=seen)
    rows = [
        (7, 1, [1]),
        (8, 1, [5, 2, 2, None, 6]),
        (9, 2, [2]),
        (10, 3, [3]),
        (11, 99, [2]),
    ]
    summaries = create_df(
        spark, "uid BIGINT, trigger_mid BIGINT, seen ARRAY<BIGINT>", rows
    )
    expected = realtime.candidates(
        summaries.drop("seen"),
        index,
        summaries.selectExpr("uid", "explode(seen) AS mid"),
        settings,
    )
    assert (
        collect_sorted_rows(realtime.select_user_candidates(summaries, index, settings))
        == collect_sorted_rows(expected.select("uid", "mid"))
        != []
    )
    assert index.holds_sets == (len(lists) == 3)
