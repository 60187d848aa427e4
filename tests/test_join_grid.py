"""Tests that a grid join of narrow rows with two wide tables takes one shuffle stage and matches plain joins."""

import pytest

from reelspark.operators import als, joins
from tests.comparing import get_plan_nodes, collect_sorted_rows


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    monkeypatch.setattr(joins, "TILE_BYTES", 300)
    monkeypatch.setattr(joins, "SALTED_ROWS", 500)


def create_factor_model(spark, mid_weight):
    users = spark.range(20).selectExpr(
        "id AS uid", f"array(float(id), float({mid_weight})) AS features"
    )
    return als.FactorModel(
        users,
        spark.range(15).selectExpr(
            "id AS mid", "array(float(1), float(id)) AS features"
        ),
    )


def create_skewed_pairs(spark):
    return spark.range(3_000).selectExpr(
        "id", "int(if(id % 2 = 0, 1, id % 23)) AS uid", "nullif(id % 17, 16) AS mid"
    )


@pytest.mark.parametrize("keep_unknown", [False, True])
def test_predict_does_not_shuffle_ratings_with_vectors_attached(
    spark, small_tiles, keep_unknown
):
    pairs = create_skewed_pairs(spark)
    predictions = create_factor_model(spark, 100).predict(pairs, keep_unknown)
    nodes = [node.split()[0] for node in get_plan_nodes(predictions)]
    assert nodes.count("Exchange") == 3 and "ShuffledHashJoin" in nodes
    expected = pairs.selectExpr(
        "*", "double(if(uid < 20 AND mid < 15, uid + 100 * mid, NULL))"
    )
    assert collect_sorted_rows(predictions) == collect_sorted_rows(
        expected if keep_unknown else expected.dropna()
    )


def test_small_input_does_not_replicate_large_tables(spark):
    table = joins.WideTable(spark.range(1), ["id"], 10**7, 2 * 10**9)
    assert joins.JoinGrid.if_cheaper(1_000, table, table) is None
