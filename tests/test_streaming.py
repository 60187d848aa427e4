"""Tests for streaming restarts, retries and late events. All messages, including malformed ones, are synthetic."""

from datetime import datetime, timedelta, timezone
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from reelspark.config import AlsSettings
from reelspark.functions.scores import has_finite_score
from reelspark.operators.histories import newest_first_order
from reelspark.operators.neighbours import nest_edges
from reelspark.operators.ranking import top_k, explode_recs
from reelspark.operators.realtime import event_recs
from reelspark.operators.tiles import compute_cosine_pairs
from reelspark.queries import streams, streams_sql
from reelspark.sources.datasets import read_dataset_tables
from reelspark.sources.store import Store
from reelspark.streaming import documents, sessions
from reelspark.streaming.sources import (
    FileSource,
    Replay,
    KafkaSource,
    parse_kafka_records,
)
from reelspark.tables import (
    MOVIE_FACTORS,
    MOVIE_NEIGHBOURS,
    MOVIES,
    RATING_EVENTS,
    RATING_MESSAGES,
    RATINGS,
    RECENT_LISTS,
    STREAM_RECS,
    TAGGINGS,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.datasets import (
    EXAMPLE_SIMILARITY_LISTS,
    EXAMPLE_RATINGS,
    create_df,
    write_rows,
)

START_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)


class StreamInputDir:
    """Input directory of a streaming file source that tests write files to."""

    def __init__(self, spark, folder, table=RATING_MESSAGES):
        folder.mkdir()
        self.stream = FileSource(str(folder), table).read(spark)
        self._folder = folder
        self._table = table
        self._ids = count()

    def drop(self, rows):
        staging_path = self._folder / "_arriving"
        write_rows(staging_path, self._table, rows)
        staging_path.rename(self._folder / f"{next(self._ids)}.parquet")

    def send(self, *payloads):
        self.drop(
            [
                (offset, None, payload, START_TIME + timedelta(seconds=offset))
                for payload, offset in zip(payloads, self._ids)
            ]
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox")


@pytest.fixture
def stocked(spark, store):
    """Return a store seeded with similarity lists and user 7's ratings of movies 2 to 4."""
    with store.transaction() as transaction:
        rows_by_table = {
            RATINGS: EXAMPLE_RATINGS[1:],
            MOVIE_NEIGHBOURS: EXAMPLE_SIMILARITY_LISTS,
        }
        transaction.replace_all(
            {
                table: create_df(spark, table, rows)
                for table, rows in rows_by_table.items()
            }
        )
    return store


def read_recommendations(store, table=STREAM_RECS):
    return collect_sorted_rows(
        explode_recs(store.read(table).select("uid", "recs"), keep_empty=True)
    )


def test_model_swap_preserves_rating_histories(spark, small_dir):
    result = streams.stream_model_swap(spark, small_dir)
    events, ratings, old_lists, vectors = read_dataset_tables(
        spark, small_dir, RATING_EVENTS, RATINGS, MOVIE_NEIGHBOURS, MOVIE_FACTORS
    )
    triggers = top_k(
        events.filter(has_finite_score()), ["uid"], newest_first_order(), 1
    ).select("event_id")
    for revision, neighbour_lists in (
        (1, old_lists),
        (2, nest_edges(compute_cosine_pairs(vectors))),
    ):
        actual = result.filter(f"lists_revision = {revision}").drop("lists_revision")
        expected = (
            event_recs(events, ratings, neighbour_lists)
            .join(triggers, "event_id")
            .join(actual, "uid", "left_semi")
        )
        assert (
            collect_sorted_rows(actual.filter("pos > 0"))
            == collect_sorted_rows(expected.select(actual.columns))
            != []
        )


def test_end_to_end_recs_match_sql_over_stored_tables(
    spark, small_dir, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path / "store"))
    monkeypatch.setattr(streams, "working_store", lambda spark, data_dir: store)
    monkeypatch.setattr(
        streams,
        "run_all",
        partial(streams.run_all, ranks=[4], base=AlsSettings(iterations=1)),
    )
    result = streams.files_to_stream_recs(spark, small_dir)
    for table in (RATINGS, MOVIE_NEIGHBOURS):
        store.read(table).write.parquet(str(tmp_path / f"{table.name}.parquet"))
    (tmp_path / "rating_messages.parquet").symlink_to(
        f"{small_dir}/rating_messages.parquet"
    )
    assert not result.filter("pos > 0").isEmpty()
    assert_matches_sql(result, streams_sql.STREAM_RECS, str(tmp_path))


def test_late_event_merges_two_sessions(spark, store, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "inbox", RATINGS)

    def sessionize_batch(*events):
        input_dir.drop(list(events))
        sessions.keep_sessions(
            input_dir.stream, store, interval=None
        ).awaitTermination()
        return collect_sorted_rows(
            store.read(sessions.SESSIONS).select(
                "first_ts", "last_ts", "n_ratings", "n_movies"
            )
        )

    initial_sessions = sessionize_batch(
        (1, 5, 4.0, 0), (1, 5, 2.0, 3_600), (1, 6, None, 5_401)
    )
    assert initial_sessions == [
        (0, 0, 1, 1),
        (3_600, 3_600, 1, 1),
        (5_401, 5_401, 1, 1),
    ]
    assert sessionize_batch((1, 6, 3.0, 1_800)) == [
        (0, 3_600, 3, 2),
        (5_401, 5_401, 1, 1),
    ]


def inject_commit_failures(monkeypatch):
    """Make a query's second micro-batch fail once before its commit and once after, restarting the query each time."""
    original_apply_once = Store.apply_once
    failure_points = ["before", "after"]

    def failing_apply_once(store, writer, batch_id, write):
        failure_point = (
            failure_points.pop(0) if batch_id == 1 and failure_points else None
        )

        def failing_write(transaction):
            write(transaction)
            assert failure_point != "before", "simulated crash"

        original_apply_once(store, writer, batch_id, failing_write)
        assert failure_point != "after", "simulated crash"

    def replay_with_restarts(job, replay, store):
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                replay.play(job(replay.stream, store, interval=0))
        replay.play(job(replay.stream, store, interval=0))

    monkeypatch.setattr(Store, "apply_once", failing_apply_once)
    monkeypatch.setattr(streams, "_play", replay_with_restarts)


@pytest.fixture
def two_unordered_batches(monkeypatch):
    monkeypatch.setattr(
        streams,
        "_replay_of",
        lambda log: Replay.of_log(log, arrival=log.columns[0], batches=2),
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_rating_events",
        "stream_rating_files",
        "stream_ratings_to_store",
        "stream_recent_ratings",
        "stream_recs",
        "stream_recs_from_cache",
        "stream_search_documents",
        "stream_movie_statistics",
        "stream_trending_movies",
        "stream_genre_top_movies",
        "stream_rating_sessions",
        "stream_model_error",
    ],
)
def test_output_is_exactly_once_with_crashes_before_and_after_commit(
    spark, awkward_dir, two_unordered_batches, monkeypatch, name
):
    inject_commit_failures(monkeypatch)
    assert_matches_sql(
        getattr(streams, name)(spark, awkward_dir),
        getattr(streams_sql, name.upper()),
        awkward_dir,
    )


@pytest.mark.parametrize(
    "query", [streams.stream_heavy_hitters, streams.stream_factor_updates]
)
def test_estimates_after_crash_recovery_match_uninterrupted_run(
    spark, awkward_dir, two_unordered_batches, monkeypatch, query
):
    baseline_rows = collect_sorted_rows(query(spark, awkward_dir))
    inject_commit_failures(monkeypatch)
    # Compare with a tolerance: vectors are single precision, and their sums depend on row order.
    expected = [(*row[:-1], pytest.approx(row[-1], abs=1e-6)) for row in baseline_rows]
    assert collect_sorted_rows(query(spark, awkward_dir)) == expected != []


@pytest.mark.parametrize(
    "values",
    [("broker", "t"), ("a:9092,b", "t"), ("a:9092", "two words"), ("a:9092", "")],
)
def test_kafka_source_rejects_missing_port_or_invalid_topic(values):
    with pytest.raises(ValueError):
        KafkaSource(*values)


def test_kafka_records_are_parsed_into_messages_with_unique_ids(spark):
    assert KafkaSource("a:9092, b:9092", "scores").source_options() == {
        "kafka.bootstrap.servers": "a:9092, b:9092",
        "subscribe": "scores",
        "startingOffsets": "latest",
    }
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    messages = parse_kafka_records(
        create_df(
            spark,
            schema,
            [(None, b"1|2|3|4", 0, 5, START_TIME), (b"k", None, 1, 5, START_TIME)],
        )
    )
    assert messages.dtypes == create_df(spark, RATING_MESSAGES, []).dtypes
    assert collect_sorted_rows(messages.drop("arrived_at")) == [
        (5, None, "1|2|3|4"),
        (2**48 + 5, "k", None),
    ]
