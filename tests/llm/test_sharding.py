"""Tests for sharding: the reference jump consistent hash, minimal movement on resharding, and a write/read round trip."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from reelspark.llm import queries, sharding
from reelspark.llm.kernels.jump_hash import LCG_MULTIPLIER, jump_hash
from tests.comparing import collect_sorted_rows
from tests.datasets import create_df
from tests.llm import corpus

KEYS = np.random.default_rng(1).integers(-(2**63), 2**63, 40_000)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * LCG_MULTIPLIER + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [1, 2, 40, 2**31 - 1])
def test_vectorised_jump_hash_matches_scalar_reference(n_shards):
    keys = np.concatenate([[0, -1, 2**63 - 1, -(2**63)], KEYS[:300]])
    assert jump_hash(keys, n_shards).tolist() == [
        reference_jump_hash(key, n_shards) for key in keys.tolist()
    ]


@pytest.mark.parametrize("grown", [41, 50])
def test_shards_are_balanced_and_resharding_moves_minimal_keys(grown):
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, grown)
    assert np.abs(np.bincount(before) - 1_000).max() < 130
    assert (after[before != after] >= 40).all()
    assert (before != after).mean() == pytest.approx((grown - 40) / grown, rel=0.1)


def test_shard_manifest_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    manifest = corpus.collect_sorted_by_id(queries.shard_manifest(spark, sample_dir))
    encoded = [
        (doc.doc_id, doc.text.encode()) for doc in corpus.collect_sorted_by_id(docs)
    ]
    assert [row[:4] for row in manifest] == [
        (doc_id, len(text) + 16, zlib.crc32(text), "key") for doc_id, text in encoded
    ]
    assert {row.shard for row in manifest} == set(range(40))
    assert_contiguous_slots(manifest)
    moved = [
        (row.doc_id, row.shard, row.grown_shard)
        for row in manifest
        if row.shard != row.grown_shard
    ]
    assert {target for _, _, target in moved} == {40}
    assert (
        collect_sorted_rows(
            sharding.find_shard_moves(docs, 40, 41).select(
                "doc_id", "shard", "new_shard"
            )
        )
        == moved
    )


def test_shard_depends_only_on_key_and_slot_is_independent_of_partitioning(
    spark, spark_settings
):
    df = spark.range(500).toDF("doc_id")
    assigned = collect_sorted_rows(sharding.assign_shards(df, 7))
    spark_settings({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted_rows(sharding.assign_shards(df.repartition(5), 7)) == assigned
    int_key_df = sharding.assign_shards(
        df.selectExpr("int(doc_id) AS doc_id").where("doc_id < 50"), 7
    )
    assert collect_sorted_rows(int_key_df.drop("slot")) == [
        row[:2] for row in assigned[:50]
    ]


def test_hot_key_slot_numbering_is_spread_across_tasks(spark, spark_settings):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(4_000).withColumn("doc_id", lit(1))
    actual = (
        sharding.assign_shards(df, 5, tie_break=col("id"))
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert (
        sorted(actual.slot) == list(range(4_000))
        and actual.task.value_counts().max() < 1_500
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "x" * 3_000_000),
        *[(3, "twice")] * 2,
        *[(None, "no id")] * 2,
    ]
    docs = corpus.with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING", rows), "SHARD", "slot"
    )
    actual = corpus.collect_sorted_by_id(sharding.assign_shards(docs, 3))
    assert [row[:2] for row in actual] == rows
    assert actual[3].shard == actual[4].shard and actual[5].shard == actual[6].shard
    assert_contiguous_slots(actual)
    corpus.assert_conflicting_columns_preserved(actual)
    assert sharding.assign_shards(docs.limit(0), 3).collect() == []
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, 0)


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    assigned = sharding.assign_shards(
        corpus.documents(spark, [str(n) for n in range(90)]), 2
    )
    sharding.write_shards(assigned, str(tmp_path / "shards"), rows_per_file=20)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned.columns)
    ) == collect_sorted_rows(assigned)
    second_part = spark.read.parquet(str(tmp_path / "shards" / "shard=1" / "part=1"))
    assert (
        [row.slot for row in second_part.collect()]
        == list(range(20, 20 + second_part.count()))
        != []
    )
