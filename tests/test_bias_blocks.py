"""Tests that bias fitting does not reshuffle the block-partitioned ratings."""

from reelspark.operators import biases
from reelspark.tables import RATINGS
from tests.comparing import get_plan_nodes, collect_sorted_rows
from tests.datasets import create_df


def test_iteration_does_not_shuffle_ratings_or_users(spark, monkeypatch):
    rows = [
        (uid, uid * step % 4, float(uid * step % 5), 0)
        for uid in range(30)
        for step in (1, 3)
    ]
    ratings = create_df(spark, RATINGS, rows)
    plans = []
    original_materialize = biases.materialize_measured
    single_block_result = collect_sorted_rows(biases.fit_rating_biases(ratings))

    def materialize_spy(df, **metrics):
        if "curvature" in metrics:
            plans.append(get_plan_nodes(df))
        return original_materialize(df, **metrics)

    monkeypatch.setattr(biases, "materialize_measured", materialize_spy)
    monkeypatch.setattr(biases, "MIN_BLOCK_PAIRS", 10)
    assert (
        collect_sorted_rows(biases.fit_rating_biases(ratings)) == single_block_result
        and plans
    )
    for nodes in plans:
        assert sum("InMemoryTableScan" in node for node in nodes) == 2
        assert not any(node.startswith("Exchange") and "uid" in node for node in nodes)
        assert (
            sum(node.startswith("Exchange") and "_tile" in node for node in nodes) == 1
        )
