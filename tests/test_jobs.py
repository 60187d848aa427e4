"""Tests for the tables that batch jobs write to the store, including rejected, repeated and resumed runs.

All input lines, including the malformed ones, are synthetic.
"""

import json

import numpy as np
import pytest

from reelspark import cli, tables
from reelspark.plans import updates
from reelspark.sources.datasets import read_dataset_table, working_store
from reelspark.tables import (
    MOVIE_FACTORS,
    MOVIE_NEIGHBOURS,
    MOVIES,
    QUARANTINE,
    RATINGS,
    SEARCH_DOCUMENTS,
    TAGGINGS,
)
from tests.comparing import collect_sorted_rows
from tests.datasets import NEW_YEAR_TIMESTAMP, create_df


@pytest.fixture
def files(tmp_path):
    """Write valid input CSVs for six movies, most of them rated by each of five users, and return the paths."""
    contents = {
        "movies": [
            f"{mid}^Film {mid}^^^^^English^Drama|War^A. Roe^" for mid in range(6)
        ],
        "ratings": [
            f"{uid},{mid},{3 + (uid + mid) % 3},{mid}"
            for uid in range(5)
            for mid in range(6)
            if uid != mid
        ],
        "tags": ["1,2,slow,5", "2,2,Dark,6", "3,2,slow,7", "1,99,lost,8"],
    }
    for name, lines in contents.items():
        (tmp_path / f"{name}.csv").write_text("\r\n".join(lines))
    return {name: str(tmp_path / f"{name}.csv") for name in contents}


def run(store, *args, **paths):
    return cli.main(
        [
            *args,
            "--store",
            store.root,
            *(f"--{name}={path}" for name, path in paths.items()),
        ]
    )


def test_valid_load_replaces_all_tables_and_copies(store, files):
    assert run(store, "load", "--strict", "--format=orc", **files) == 0
    row_counts = {table.name: store.read(table).count() for table in store.tables()}
    assert row_counts == {
        "movies": 6,
        "ratings": 25,
        "ratings_by_mid": 25,
        "taggings": 4,
        "taggings_by_mid": 4,
        "search_documents": 6,
    }
    documents = store.read(SEARCH_DOCUMENTS).filter("mid IN (1, 2)")
    assert collect_sorted_rows(documents.select("mid", "tags")) == [
        (1, None),
        (2, "Dark|slow"),
    ]


def test_strict_load_fails_on_malformed_line_and_preserves_existing_tables(
    spark, store, files, capsys
):
    store.replace(RATINGS, create_df(spark, RATINGS, [(1, 2, 3.0, 4)]))
    with open(files["tags"], "a") as tags_file:
        tags_file.write("\n1,2,slow, dull,5")
    assert run(store, "load", "--strict", **files) == 1
    assert "1 of 5 tag_lines" in capsys.readouterr().err
    assert collect_sorted_rows(store.read(RATINGS)) == [
        (1, 2, 3.0, 4)
    ] and not store.has(MOVIES)
    assert collect_sorted_rows(store.read(QUARANTINE)) == [
        ("tag_lines", "tags.csv", "1,2,slow, dull,5", "ts", 1)
    ]


def test_only_changed_documents_are_exported(spark, awkward_dir):
    store = working_store(spark, awkward_dir, MOVIES, TAGGINGS)
    changes = updates.refresh_search_documents(
        store, read_dataset_table(spark, awkward_dir, tables.TAG_LINES)
    )
    exported = store.read(updates.CHANGED_DOCUMENTS).select("mid", "tags")
    assert (
        collect_sorted_rows(exported)
        == collect_sorted_rows(changes.select("mid", "new_tags"))
        != []
    )


def test_tag_batches_are_merged_incrementally(spark, store):
    store.replace(MOVIES, create_df(spark, MOVIES, [(2, *"abcdefghi")]))
    store.create(TAGGINGS)
    for lines in (["1,2,slow,5"], ["1,2,slow,5", "1,2,dark,6"], ["3,2,warm,7"]):
        updates.refresh_search_documents(
            store, create_df(spark, tables.TAG_LINES, [("a", line) for line in lines])
        )
    assert collect_sorted_rows(
        store.read(updates.CHANGED_DOCUMENTS).select("title", "tags")
    ) == [("a", "dark|slow|warm")]
    assert store.read(TAGGINGS).count() == 3


def test_current_ratings_reflect_reloads_and_appends_but_ignore_compaction(
    spark, store
):
    def upsert_rating(line):
        changes = updates.merge_rating_delivery(
            store, create_df(spark, tables.RATING_LINES, [("a", line)])
        )
        return collect_sorted_rows(changes.select("outcome")), collect_sorted_rows(
            store.read(updates.CURRENT_RATINGS)
        )

    store.replace(RATINGS, create_df(spark, RATINGS, [(1, 1, 4.0, 10)]))
    assert upsert_rating("2,2,3.0,20") == (
        [("inserted",)],
        [(1, 1, 4.0, 10), (2, 2, 3.0, 20)],
    )
    store.append(RATINGS, create_df(spark, RATINGS, [(1, 1, 2.0, 30)]))
    store.compact(RATINGS)
    assert upsert_rating("1,1,5.0,25") == ([], [(1, 1, 2.0, 30), (2, 2, 3.0, 20)])
    store.replace(RATINGS, create_df(spark, RATINGS, [(9, 9, 5.0, 99)]))
    assert upsert_rating("9,9,1.0,5") == ([], [(9, 9, 5.0, 99)])


@pytest.mark.parametrize(
    ("merge", "lines", "merged"),
    [
        (updates.merge_movie_delivery, tables.MOVIE_LINES, MOVIES),
        (updates.merge_rating_delivery, tables.RATING_LINES, updates.CURRENT_RATINGS),
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, merge, lines, merged):
    store = working_store(spark, awkward_dir, MOVIES, RATINGS)
    batch_df = read_dataset_table(spark, awkward_dir, lines)
    assert not merge(store, batch_df).isEmpty()
    first_run_rows = collect_sorted_rows(store.read(merged))
    assert (
        merge(store, batch_df).isEmpty()
        and collect_sorted_rows(store.read(merged)) == first_run_rows
    )
    assert not store.read(QUARANTINE).isEmpty()


def test_extend_movie_neighbours_is_idempotent(spark, awkward_dir):
    store = working_store(spark, awkward_dir, MOVIE_NEIGHBOURS, MOVIE_FACTORS)
    changed_mids = updates.extend_movie_neighbours(store).select("mid")
    first_run_rows = collect_sorted_rows(store.read(MOVIE_NEIGHBOURS))
    for _, recs in (
        store.read(MOVIE_NEIGHBOURS).join(changed_mids, "mid", "left_semi").collect()
    ):
        assert recs == sorted(
            recs, key=lambda entry: (-round(entry.score, 9), entry.mid)
        )
    assert (
        updates.extend_movie_neighbours(store).isEmpty()
        and collect_sorted_rows(store.read(MOVIE_NEIGHBOURS)) == first_run_rows
    )


def test_tables_round_trip_through_connectors_and_support_sql_queries(
    spark, store, tmp_path
):
    store.replace(
        RATINGS, create_df(spark, RATINGS, [(1, 5, 4.0, NEW_YEAR_TIMESTAMP - 1)])
    )
    connector_args = ["--connector=json", f"--option=path={tmp_path / 'out'}"]
    assert run(store, "export", "ratings", *connector_args) == 0
    store.replace(RATINGS, create_df(spark, RATINGS, []))
    assert run(store, "import", "ratings", *connector_args) == 0
    assert (
        run(
            store,
            "sql",
            "SELECT mid, year_month(ts) AS month FROM ratings",
            output=tmp_path / "answer",
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (5, 202412)
    ]


def test_job_reports_missing_input_table(store, capsys):
    assert run(store, "statistics") == 1
    assert "has no table ratings" in capsys.readouterr().err
