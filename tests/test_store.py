"""Tests for the table store, the shared workspace and the connectors."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from reelspark import workspace
from reelspark.sources import store as store_module
from reelspark.sources.store import MissingTableError, Store
from reelspark.tables import MOVIE_NEIGHBOURS, RATINGS, Table
from tests.comparing import collect_sorted_rows
from tests.datasets import INF, create_df

LOG_TABLE = Table("log", "id BIGINT, text STRING")
KEYED_TABLE = Table("keyed", LOG_TABLE.schema, key=("id",))


def local(uri):
    return Path(urlparse(uri).path)


@pytest.mark.parametrize("file_format", store_module.FORMATS)
def test_round_trip_preserves_rows(spark, tmp_path, file_format):
    rows_by_table = {
        LOG_TABLE: [(None, ""), (1, None), (2**63 - 1, ' "日"\n\\')],
        RATINGS: [(1, 2, None, 0), (1, 2, 0.1, -1), (1, 2, INF, 3)],
        MOVIE_NEIGHBOURS: [(1, []), (2, [(1, 0.7)])],
    }
    with Store(spark, str(tmp_path), file_format).transaction() as transaction:
        transaction.replace_all(
            {
                table: create_df(spark, table, rows)
                for table, rows in rows_by_table.items()
            }
        )
    reopened = Store(spark, str(tmp_path))
    assert {
        table: collect_sorted_rows(reopened.read(table)) for table in reopened.tables()
    } == rows_by_table


def test_missing_table_raises_and_created_table_is_empty(store):
    with pytest.raises(MissingTableError, match="log"):
        store.read(LOG_TABLE)
    store.create(LOG_TABLE)
    assert store.read(LOG_TABLE).count() == 0 and store.read(LOG_TABLE).columns == [
        "id",
        "text",
    ]


def test_interrupted_transaction_is_not_committed(spark, store):
    store.replace(LOG_TABLE, create_df(spark, LOG_TABLE, [(1, "old")]))
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        transaction.replace(LOG_TABLE, create_df(spark, LOG_TABLE, [(1, "new")]))
        transaction.note("done", True)
        assert collect_sorted_rows(store.read(LOG_TABLE)) == [(1, "old")]
        raise KeyboardInterrupt
    assert collect_sorted_rows(store.read(LOG_TABLE)) == [(1, "old")]
    assert store.note("done") is None and len(store.unused_folders(LOG_TABLE)) == 1


def test_reader_keeps_snapshot_after_table_is_replaced(spark, store):
    store.replace(LOG_TABLE, create_df(spark, LOG_TABLE, [(1, "old")]))
    snapshot_df = store.read(LOG_TABLE)
    store.replace(LOG_TABLE, snapshot_df.withColumn("text", lit("new")))
    assert collect_sorted_rows(snapshot_df) == [(1, "old")] and collect_sorted_rows(
        store.read(LOG_TABLE)
    ) == [(1, "new")]


def test_concurrent_writes_to_different_tables_both_commit(spark, store):
    with store.transaction() as transaction:
        transaction.append(LOG_TABLE, create_df(spark, LOG_TABLE, [(1, "slow")]))
        Store(spark, store.root).upsert(
            KEYED_TABLE, create_df(spark, KEYED_TABLE, [(2, "quick")])
        )
    assert [
        collect_sorted_rows(df) for df in store.read_together(LOG_TABLE, KEYED_TABLE)
    ] == [[(1, "slow")], [(2, "quick")]]


def test_upsert_replaces_all_rows_per_key_and_compaction_preserves_result(spark, store):
    store.replace(
        KEYED_TABLE,
        create_df(
            spark, KEYED_TABLE, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]
        ),
    )
    store.upsert(
        KEYED_TABLE, create_df(spark, KEYED_TABLE, [(1, "f"), (2, "g"), (None, "h")])
    )
    store.upsert(
        KEYED_TABLE, create_df(spark, KEYED_TABLE, [(2, "i"), (2, "j"), (4, "k")])
    )
    expected = [(None, "h"), (1, "f"), (2, "i"), (2, "j"), (3, "d"), (4, "k")]
    assert collect_sorted_rows(store.read(KEYED_TABLE)) == expected
    store.compact(KEYED_TABLE)
    assert (
        collect_sorted_rows(spark.read.parquet(*store.folders(KEYED_TABLE))) == expected
    )
    assert store.revision(KEYED_TABLE) == 3


def test_consolidation_limits_directory_count(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    store.replace(
        KEYED_TABLE, create_df(spark, KEYED_TABLE, [(0, "base"), (9, "base")])
    )
    for i in range(5):
        store.upsert(KEYED_TABLE, create_df(spark, KEYED_TABLE, [(i % 3, str(i))]))
        store.consolidate(KEYED_TABLE)
    assert len(store.folders(KEYED_TABLE)) == 3
    assert collect_sorted_rows(store.read(KEYED_TABLE)) == [
        (0, "3"),
        (1, "4"),
        (2, "2"),
        (9, "base"),
    ]


def test_apply_once_skips_duplicate_and_stale_batches(spark, store):
    for batch_id in (0, 0, 1, 0):
        df = create_df(spark, LOG_TABLE, [(batch_id, "")])
        store.apply_once(
            "writer",
            batch_id,
            lambda transaction, df=df: transaction.append(LOG_TABLE, df),
        )
    assert collect_sorted_rows(store.read(LOG_TABLE)) == [(0, ""), (1, "")]


def test_latest_commit_is_found_with_few_existence_checks(spark, store, monkeypatch):
    for batch_id in range(45):
        store.apply_once("writer", batch_id, lambda transaction: None)
    reopened = Store(spark, store.root)
    checked_paths = []
    monkeypatch.setattr(
        reopened.files,
        "exists",
        lambda path: checked_paths.append(path) or store.files.exists(path),
    )
    assert reopened.last_batch("writer") == 44 and len(checked_paths) <= 12


def test_pinned_snapshot_retains_rows_and_data_files(spark, store):
    store.replace(LOG_TABLE, create_df(spark, LOG_TABLE, [(1, "old")]))
    with store.transaction() as transaction:
        transaction.pin(pinned := Table("pinned", LOG_TABLE.schema), LOG_TABLE)
    store.replace(LOG_TABLE, create_df(spark, LOG_TABLE, [(1, "new")]))
    assert (
        collect_sorted_rows(store.read(pinned)) == [(1, "old")]
        and store.unused_folders(LOG_TABLE) == []
    )


def test_clustered_table_is_sorted_and_splits_hot_key_across_files(
    spark, store, spark_settings
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    uid = when(col("id") % 2 == 0, 500).otherwise(col("id") % 1000).alias("uid")
    store.replace(
        RATINGS,
        spark.range(0, 20_000, 1, 16).select(
            uid, *[lit(1).alias(c) for c in ("mid", "score", "ts")]
        ),
    )
    uids_per_file = [
        pq.read_table(path)["uid"].to_pylist()
        for path in sorted(local(store.folders(RATINGS)[0]).glob("*.parquet"))
    ]
    all_uids = [uid for uids in uids_per_file for uid in uids]
    assert all_uids == sorted(all_uids) and len(all_uids) == 20_000
    assert (
        sum(500 in uids for uids in uids_per_file) >= 3
        and sum(7 in uids for uids in uids_per_file) == 1
    )


def test_scratch_scope_deletes_only_data_materialized_inside_it(spark):
    outer_df = workspace.materialize(spark.range(2))
    with workspace.scratch_scope(spark):
        (inner_df,) = workspace.run_concurrently(
            spark, [lambda: workspace.materialize(outer_df)]
        )
        scratch_file = local(inner_df.inputFiles()[0])
        assert scratch_file.is_relative_to(local(workspace.get_shared_dir(spark)))
    assert not scratch_file.exists() and outer_df.count() == 2


def test_cluster_requires_checkpoint_dir():
    def make_mock_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        workspace.get_shared_dir(
            make_mock_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_mock_session({}))
