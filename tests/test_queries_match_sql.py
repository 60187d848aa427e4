"""Tests that queries with a reference SQL statement return the same rows as that statement in DuckDB."""

import importlib

import pytest

from reelspark.queries import get_named_queries
from tests.comparing import assert_matches_sql

QUERIES = get_named_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
# The main jobs, plus the queries that take a different code path when there are no hot keys.
SAMPLE_DATA_QUERIES = [
    "load_and_enrich",
    "rating_statistics",
    "movie_recs",
    "stream_recs",
    "event_recs",
    "event_feed_health",
    "predict_ratings",
    "co_liked_movies",
    "tag_similar_movies",
]


@pytest.mark.parametrize("name", SAMPLE_DATA_QUERIES)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), SQL_STATEMENTS[name], sample_dir
    )
