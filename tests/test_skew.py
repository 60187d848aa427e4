"""Data skew tests: results stay exact for hot keys, and query plans distribute the work across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lag,
    reverse,
    row_number,
    spark_partition_id,
)

from reelspark.config import ScoringSettings
from reelspark.operators import cooccurrence, ordered, realtime
from reelspark.operators.joins import lookup, build_key_filter
from reelspark.queries import get_named_queries, similarity_sql
from reelspark.sources.datasets import read_dataset_table
from reelspark.tables import MOVIE_NEIGHBOURS, RATINGS
from tests.comparing import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.datasets import create_df, write_dataset


@pytest.mark.parametrize("slice_rows", [3, 25])
def test_sliced_running_aggregates_match_window_functions(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(ordered, "SLICE_ROWS", slice_rows)
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, 0, 1, 1, rng.randrange(9)]), i, rng.randrange(99))
        for i in range(120)
    ]
    df = create_df(spark, "key INT, at INT, value INT", rows)
    window = Window.partitionBy("key").orderBy(desc("at"))
    expected = df.select(
        "*",
        row_number().over(window),
        F.sum("value").over(window),
        F.max("value").over(window),
        lag("value").over(window),
        reverse(collect_list("value").over(window.rowsBetween(-6, 0))),
    )
    result = ordered.with_running_aggregates(
        df,
        ["key"],
        [desc("at")],
        place=ordered.running_row_number(),
        total=ordered.running_sum("value"),
        top=ordered.running_max("value"),
        before=ordered.running_lag("value"),
        trail=ordered.running_last_n(col("value"), 7),
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)


def test_identical_rows_are_distributed_across_partitions(
    spark, monkeypatch, spark_settings
):
    monkeypatch.setattr(ordered, "SLICE_ROWS", 100)
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates_df = spark.range(0, 1_600, 1, 16).selectExpr(
        "id div 9999 AS key", "id div 9999 AS at"
    )
    numbered_df = ordered.with_running_aggregates(
        duplicates_df, ["key"], ["at"], place=ordered.running_row_number()
    )
    row_numbers, partition_ids = zip(
        *numbered_df.select("place", spark_partition_id()).collect()
    )
    assert sorted(row_numbers) == list(range(1, 1_601)) and len(set(partition_ids)) > 3


def test_lookup_between_aggregations_uses_skew_join(spark, spark_settings):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "try_cast(if(id % 5 > 0, 1, id) AS INT) AS key", "id"
    )
    counts = skewed_df.groupBy("key").count()
    result = (
        lookup(skewed_df, counts, "key").groupBy("key").agg(F.sum("id"), F.max("count"))
    )
    assert len(result.collect()) == 12_001
    assert "skew=true" in get_physical_plan(result)


def test_small_key_set_is_pushed_down_as_in_filter(spark, small_dir):
    ratings = read_dataset_table(spark, small_dir, RATINGS)
    key_filter = build_key_filter(
        create_df(spark, "uid BIGINT", [(1,), (1,), (-(2**63),)]), "uid"
    )
    assert "PushedFilters: [In(uid" in get_physical_plan(key_filter(ratings))
    assert key_filter(ratings).count() == ratings.filter("uid = 1").count()
    assert build_key_filter(ratings.limit(0), "uid")(ratings).count() == 0


def test_large_key_set_uses_range_pushdown_and_broadcast_join(
    spark, small_dir, spark_settings
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ratings = read_dataset_table(spark, small_dir, RATINGS)
    expected = ratings.filter("ts % 3 = 0")
    result = build_key_filter(expected, "ts")(ratings)
    assert result.count() == expected.count() > 1_000
    assert "BroadcastHashJoin" in get_physical_plan(
        result
    ) and "PushedFilters: [Or(" in get_physical_plan(result)


def test_heavy_users_are_counted_exactly_without_pair_expansion(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    paired_uids = []
    original_member_pairs = cooccurrence._member_pairs
    likes = [
        (uid, mid, 5.0, 0)
        for uid in range(220)
        for mid in rng.sample(range(200), 130 if uid < 20 else 4)
    ]
    data_dir = write_dataset(tmp_path, {RATINGS: likes})

    def spy_member_pairs(df, sizes, key):
        paired_uids.extend(row.uid for row in df.collect())
        return original_member_pairs(df, sizes, key)

    monkeypatch.setattr(cooccurrence, "_member_pairs", spy_member_pairs)
    result = cooccurrence.co_liked_movies(read_dataset_table(spark, data_dir, RATINGS))
    assert_matches_sql(result, similarity_sql.CO_LIKED_MOVIES, data_dir)
    assert set(paired_uids) == set(range(20, 220))


@pytest.mark.parametrize(
    ("seen", "expected"), [("exclude", [1, 3]), ("only", [2, 9_000])]
)
def test_long_neighbour_list_is_pruned_for_typical_user(
    spark, monkeypatch, seen, expected
):
    neighbour_counts = []
    original_flag_seen = realtime.flag_seen

    def spy_flag_seen(neighbours, *args, **kwargs):
        neighbour_counts.append(neighbours.count())
        return original_flag_seen(neighbours, *args, **kwargs)

    monkeypatch.setattr(realtime, "flag_seen", spy_flag_seen)
    neighbour_lists = create_df(
        spark,
        MOVIE_NEIGHBOURS,
        [(0, [(mid, 1 - mid / 10**5) for mid in range(1, 10_000)])],
    )
    triggers = create_df(spark, "uid BIGINT, trigger_mid BIGINT", [(7, 0)])
    ratings = create_df(
        spark, RATINGS, [(7, 2, 4.0, 0), (7, 9_000, 4.0, 0), (7, 20_000, 4.0, 0)]
    )
    settings = ScoringSettings(candidate_limit=2, seen=seen)
    candidates = realtime.candidates(
        triggers, realtime.NeighbourIndex.of(neighbour_lists), ratings, settings
    )
    assert (
        sorted(row.mid for row in candidates.collect()) == expected
        and neighbour_counts[0] <= 5
    )


@pytest.mark.parametrize(
    "name", ["genre_top_movies", "top_movie_tags", "top_candidates", "co_liked_movies"]
)
def test_top_k_limit_is_applied_before_shuffle(spark, small_dir, name):
    plan = get_physical_plan(get_named_queries()[name](spark, small_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_rating_counts_prunes_scan_to_one_column(spark, small_dir):
    assert "ReadSchema: struct<mid:bigint>" in get_physical_plan(
        get_named_queries()["rating_counts"](spark, small_dir)
    )
