"""Tests for running predictions with multiple models sequentially."""

from pyspark.sql.functions import expr

from reelspark.operators import evaluation
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.test_join_grid import create_factor_model, create_skewed_pairs


def test_factors_of_multiple_models_are_not_shuffled_together(spark):
    pairs = create_skewed_pairs(spark).withColumn("fold", expr("nullif(id % 4, 0)"))
    predictions = evaluation.predict_by_model(
        pairs,
        [create_factor_model(spark, 100), create_factor_model(spark, 200)],
        "fold",
    )
    assert "features" not in get_physical_plan(predictions)
    expected = pairs.selectExpr(
        "*",
        "double(if(uid < 20 AND mid < 15 AND fold < 3, uid + 100 * fold * mid, NULL))",
    )
    assert collect_sorted_rows(predictions) == collect_sorted_rows(expected)
