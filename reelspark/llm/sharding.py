"""Sharding by jump consistent hashing.

A row's shard depends only on its key and the number of shards, so no hash ring or lookup table is needed.
Growing from n to m shards moves a fraction (m - n) / m of the rows, all of them into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit, struct, xxhash64

from reelspark.config import SEED
from reelspark.llm.columns import unpack_struct, with_struct_fields
from reelspark.llm.kernels.jump_hash import jump_hash
from reelspark.llm.offsets import with_offsets


def shard_for_key(key_col: str, n_shards: int) -> Column:
    """Return the zero-based shard for ``key_col``. Keys are hashed as strings, so type widening moves no rows."""
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"n_shards must be a positive 32-bit integer, not {n_shards}")

    @arrow_udf("int")
    def jump_hash_udf(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(np.asarray(keys), n_shards))

    return jump_hash_udf(xxhash64(col(key_col).cast("string")))


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_col: str = "doc_id",
    tie_break: Column | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position within its shard in seeded random order.

    Rows with the same key, including null, share a shard and get distinct slots. ``tie_break`` determines
    their order and spreads them across tasks; rows that also tie on it get adjacent slots. Other columns
    of any type are passed through, but existing ``shard`` and ``slot`` columns are overwritten. Empty
    input produces an empty result.
    """
    keyed = df.select(
        struct("*").alias("row"),
        col(key_col).alias("key"),
        (lit(0) if tie_break is None else tie_break).alias("tie_break"),
        shard_for_key(key_col, n_shards).alias("shard"),
    )
    assigned = with_offsets(keyed, "shard", lit(1), ["key", "tie_break"], seed)
    return unpack_struct(assigned, "row", shard=col("shard"), slot=col("offset"))


def find_shard_moves(
    df: DataFrame, n_shards: int, new_n_shards: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding to ``new_n_shards``, with their ``shard`` and ``new_shard``."""
    shard_pair = struct(
        shard_for_key(key_col, n_shards).alias("shard"),
        shard_for_key(key_col, new_n_shards).alias("new_shard"),
    )
    return with_struct_fields(df, shard_pair).filter(col("shard") != col("new_shard"))


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned as ``shard=S/part=P`` and sorted by slot.

    Each part is written by its own task, so shard size is not limited. An existing ``part`` column is overwritten.
    """
    parts = assigned.withColumn("part", floor(col("slot") / rows_per_file)).repartition(
        "shard", "part"
    )
    parts.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
