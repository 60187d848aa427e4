"""Tests that rating history is shuffled per trigger rather than per candidate."""

from reelspark.operators import joins
from reelspark.queries import realtime, realtime_sql
from tests.comparing import assert_matches_sql, get_physical_plan


def test_evidence_grid_join_matches_reference_sql(spark, small_dir, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    monkeypatch.setattr(joins, "TILE_BYTES", 4_000)
    recommendations = realtime.event_recs(spark, small_dir)
    assert "ShuffledHashJoin [_tile" in get_physical_plan(recommendations)
    assert_matches_sql(recommendations, realtime_sql.EVENT_RECS, small_dir)
