"""Tests for the state of the store's tables and files after erasing dormant users. All users are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from reelspark import cli
from reelspark.plans import erasure
from reelspark.plans.erasure import ERASURE_TABLES, MOVIE_COUNTS, MOVIE_TAGS
from reelspark.tables import RATINGS, RECENT_LISTS, TAGGINGS, USER_FACTORS, Table
from tests.comparing import collect_sorted_rows
from tests.datasets import create_df

CUTOFF_TIMESTAMP = 100
RATER = 1
TAGGER = 2
LIVE = 3
DORMANT = 4
ONLY_CACHED = 5
NON_MATCHING_KEYS = ["uid:04", "uid:+4", "uid: 4", "uid:", "session:4"]
TABLE_ROWS = {
    RATINGS: [
        (RATER, 7, None, CUTOFF_TIMESTAMP),
        (TAGGER, 7, 2.0, 1),
        (LIVE, 7, 3.0, 1),
        *[(DORMANT, 8, 4.0, CUTOFF_TIMESTAMP - 1)] * 2,
    ],
    TAGGINGS: [
        (TAGGER, 7, None, CUTOFF_TIMESTAMP),
        (RATER, 7, "slow", 1),
        (DORMANT, 7, "slow", 1),
        (DORMANT, 7, "private", 1),
    ],
    USER_FACTORS: [(LIVE, [1.0]), (DORMANT, [2.0])],
    RECENT_LISTS: [
        (key, ["7:4.0"])
        for key in (
            f"uid:{RATER}",
            f"uid:{DORMANT}",
            f"uid:{ONLY_CACHED}",
            *NON_MATCHING_KEYS,
        )
    ],
}


@pytest.fixture
def filled(spark, store):
    erasure.replace_user_tables(
        store,
        {table: create_df(spark, table, rows) for table, rows in TABLE_ROWS.items()},
    )
    return store


@pytest.fixture
def events(spark):
    return create_df(spark, RATINGS, [(LIVE, 9, None, 0)])


def read_column_from_all_files(store, column):
    """Return the distinct values of a column across all Parquet files in the store, including unpublished ones."""
    arrow_tables = map(
        pq.read_table, Path(urlparse(store.root).path).rglob("*.parquet")
    )
    return {
        value
        for table in arrow_tables
        if column in table.column_names
        for value in table[column].to_pylist()
    }


def list_table_folders(store):
    return [folder for table in ERASURE_TABLES for folder in store.folders(table)]


def test_erasure_purges_rows_from_all_files_and_is_idempotent(filled, events):
    assert erasure.erase_dormant_users(filled, events, CUTOFF_TIMESTAMP) == []
    assert read_column_from_all_files(filled, "uid") == {RATER, TAGGER, LIVE}
    assert read_column_from_all_files(filled, "cache_key") == {
        f"uid:{RATER}",
        *NON_MATCHING_KEYS,
    }
    assert read_column_from_all_files(filled, "tag") == {
        "slow",
        None,
    } and read_column_from_all_files(filled, "mid") == {7}
    assert collect_sorted_rows(filled.read(MOVIE_COUNTS)) == [(7, 3)]
    folders = list_table_folders(filled)
    assert erasure.erase_dormant_users(filled, events, CUTOFF_TIMESTAMP) == []
    assert list_table_folders(filled) == folders and filled.revision(MOVIE_TAGS) == 2


def test_failed_erasure_leaves_tables_unchanged_and_retry_succeeds(
    filled, events, monkeypatch
):
    def raise_disk_full(ratings):
        raise OSError("disk full")

    folders = list_table_folders(filled)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(erasure.statistics, "rating_counts", raise_disk_full)
        erasure.erase_dormant_users(filled, events, CUTOFF_TIMESTAMP)
    assert list_table_folders(filled) == folders and filled.read(
        RATINGS
    ).count() == len(TABLE_ROWS[RATINGS])
    assert erasure.erase_dormant_users(filled, events, CUTOFF_TIMESTAMP) == []
    assert DORMANT not in read_column_from_all_files(filled, "uid")


def test_folder_referenced_by_another_table_is_retained_and_reported(filled, events):
    pinned = Table("pinned_ratings", RATINGS.schema)
    folders = filled.folders(RATINGS)
    with filled.transaction() as transaction:
        transaction.pin(pinned, RATINGS)
    assert erasure.erase_dormant_users(filled, events, CUTOFF_TIMESTAMP) == folders
    assert filled.read(pinned).count() == len(TABLE_ROWS[RATINGS])


def test_cli_lists_folders_from_previous_runs_without_deleting_them(
    filled, events, tmp_path, capsys
):
    folders = list_table_folders(filled)
    path = str(tmp_path / "events")
    events.write.parquet(path)
    assert (
        cli.main(
            [
                "erase",
                "--store",
                filled.root,
                "--events",
                path,
                "--active-since",
                str(CUTOFF_TIMESTAMP),
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.split() == folders
    assert {row.uid for row in filled.read(RATINGS).collect()} == {RATER, TAGGER, LIVE}
    assert DORMANT in read_column_from_all_files(filled, "uid")
