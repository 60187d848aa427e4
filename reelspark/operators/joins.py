"""Skew-resistant joins for tables with hot keys."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from reelspark.functions.draws import bucket
from reelspark.workspace import materialize_measured

# Maximum row count at which a narrow table gets a broadcast hint.
BROADCAST_ROWS = 500_000
# Maximum number of literal keys, and of key ranges, in a pushdown filter.
PUSHDOWN_KEYS = 1_000
PUSHDOWN_RANGES = 32
# Rows of one key per task in a salted join.
SALTED_ROWS = 65_536
# Tables up to this size use a plain join, which Spark will broadcast automatically.
SMALL_BYTES = 1 << 20
# Per-tile limits for a join grid: bytes of a table held in memory, and rows sorted.
TILE_BYTES = 128 << 20
TILE_ROWS = 6_000_000


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``table`` with few rows per key.

    Spark broadcasts ``table`` if it is small enough. Otherwise adaptive query execution (AQE) splits a
    skewed partition of ``rows`` into many tasks, but only if no other operator reuses the join's two
    shuffles. Null-safe equality ensures this: it hashes differently from a plain key, so no aggregation or
    window before or after the join can share its partitioning and pin the hot key to one task.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_{key}_match" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is at most ``BROADCAST_ROWS``; otherwise let the join shuffle."""
    return broadcast(narrow_df) if row_count <= BROADCAST_ROWS else narrow_df


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have too many rows for one task, with the shard count each needs."""

    keys: Sequence[str]
    shards: DataFrame
    n_keys: int
    n_shards: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], rows_per_shard: int) -> "HotKeys":
        """Find the keys with more than ``rows_per_shard`` rows, in one pass over the key columns."""
        shards = rows.groupBy(*keys).agg(
            ceil(F.count("*") / rows_per_shard).cast("int").alias("n_shards")
        )
        shards, stats = materialize_measured(
            shards.filter("n_shards > 1"), keys=F.count("*"), shards=F.sum("n_shards")
        )
        return cls(
            keys,
            broadcast_if_small(shards, stats["keys"]),
            stats["keys"],
            stats["shards"] or 0,
        )

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``n_shards`` to any table with these key columns; it is 1 for keys that are not hot."""
        if not self.n_keys:
            return rows.withColumn("n_shards", lit(1))
        return lookup(rows, self.shards, self.keys, "left").fillna({"n_shards": 1})


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a :func:`lookup` that salts hot keys, at the cost of an extra pass to count ``rows``.

    AQE detects skew from partition size in bytes, so it reacts too late when narrow rows are
    followed by expensive work.
    """
    hot = HotKeys.of(rows, keys, SALTED_ROWS)
    if not hot.n_keys:
        return lookup(rows, table, keys, how)
    salted = hot.mark(rows).withColumn(
        "_salt", bucket(col("n_shards"), spark_partition_id(), *rows.columns)
    )
    replicated = hot.mark(table).withColumn(
        "_salt", explode(sequence(lit(0), col("n_shards") - 1))
    )
    return lookup(
        salted.drop("n_shards"), replicated.drop("n_shards"), [*keys, "_salt"], how
    ).drop("_salt")


def partition_by_tile(rows: DataFrame, tile_id: Column, n_tiles: int) -> DataFrame:
    """Add ``tile_id``, which must be below ``n_tiles``, as ``_tile`` and repartition to one partition per tile."""
    return rows.withColumn("_tile", tile_id).repartitionById(n_tiles, "_tile")


def copartitioned_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    join_hint: str = "shuffle_hash",
) -> DataFrame:
    """Run a :func:`lookup` on two tables co-partitioned by :func:`partition_by_tile`, without reshuffling either."""
    key_aliases = {key: f"_{key}_match" for key in ("_tile", *keys)}
    same_tile = col("_tile") == col(key_aliases["_tile"])
    same_keys = [col(key).eqNullSafe(col(key_aliases[key])) for key in keys]
    # Sorting is only fast if the leading key has high cardinality, and the tile is constant within a partition.
    condition = (
        [*same_keys, same_tile] if join_hint == "merge" else [same_tile, *same_keys]
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases).hint(join_hint), condition, how
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class WideTable:
    """A lookup table of vectors or arrays with integer ``keys``, and its approximate size."""

    rows: DataFrame
    keys: Sequence[str]
    n_rows: int
    n_bytes: int

    def block(self, n_blocks: int) -> Column:
        """Return a row's block id, in this or any other table with the same key columns."""
        return bucket(n_blocks, *[col(key).cast("long") for key in self.keys])


@dataclass(frozen=True)
class JoinGrid:
    """Joins narrow rows to two wide tables that have different join keys.

    With two plain joins, every row would carry its match from ``first`` through the second shuffle. Here each
    row is shuffled once, to the tile that holds both its block of ``first`` and its block of ``second``.
    """

    first: WideTable
    second: WideTable
    n_first: int
    n_second: int

    @classmethod
    def if_cheaper(
        cls, n_rows: int, first: WideTable, second: WideTable
    ) -> "JoinGrid | None":
        """Return a grid for ``n_rows`` rows if replicating the blocks shuffles less than plain joins, else None."""
        cores = first.rows.sparkSession.sparkContext.defaultParallelism
        n_second = max(math.ceil(second.n_bytes / TILE_BYTES), 1)
        n_first = math.ceil(
            max(math.ceil(n_rows / TILE_ROWS / cores), 1) * cores / n_second
        )
        replicated_bytes = first.n_bytes * (n_second - 1) + second.n_bytes * (
            n_first - 1
        )
        plain_join_bytes = n_rows * first.n_bytes / max(first.n_rows, 1)
        return (
            cls(first, second, n_first, n_second)
            if replicated_bytes < plain_join_bytes
            else None
        )

    def lookup(
        self, rows: DataFrame, how: str = "inner", hot: HotKeys | None = None
    ) -> DataFrame:
        """Join ``rows`` to both tables, salting the first table's ``hot`` keys across its blocks."""
        first = self.first
        second = self.second
        n_first = self.n_first
        n_second = self.n_second
        n_tiles = n_first * n_second
        n_shards = least("n_shards", lit(n_first))

        def with_shard_counts(table: DataFrame) -> DataFrame:
            return hot.mark(table) if hot else table.withColumn("n_shards", lit(1))

        def tile_id(shard: Column, column_block: Column) -> Column:
            return (first.block(n_first) + shard) % n_first * n_second + column_block

        def explode_range(count: int | Column) -> Column:
            return explode(sequence(lit(0), lit(count) - 1))

        tiled_rows = partition_by_tile(
            with_shard_counts(rows),
            tile_id(bucket(n_shards, *rows.columns), second.block(n_second)),
            n_tiles,
        )
        tiled_first = (
            with_shard_counts(first.rows)
            .withColumn("_shard", explode_range(n_shards))
            .withColumn("_column", explode_range(n_second))
        )
        tiled_first = partition_by_tile(
            tiled_first, tile_id(col("_shard"), col("_column")), n_tiles
        ).drop("n_shards", "_shard", "_column")
        tiled_second = second.rows.withColumn("_row", explode_range(n_first))
        tiled_second = partition_by_tile(
            tiled_second, col("_row") * n_second + second.block(n_second), n_tiles
        ).drop("_row")
        joined = copartitioned_lookup(
            tiled_rows.drop("n_shards"), tiled_first, first.keys, how, "merge"
        )
        return copartitioned_lookup(joined, tiled_second, second.keys, how).drop(
            "_tile"
        )


def build_key_filter(rows: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters any table to the ``key`` values present in ``rows``.

    With up to ``BROADCAST_ROWS`` values, the table is not shuffled. If they are integers, range predicates
    covering them are also pushed down to the scan, which enables data skipping on a table clustered by that key.
    """
    keys = rows.select(key).distinct()
    key_values = keys.limit(BROADCAST_ROWS + 1).toArrow()[key].to_pylist()
    keys = broadcast_if_small(keys, len(key_values))
    if len(key_values) > BROADCAST_ROWS or not all(
        isinstance(value, int) for value in key_values
    ):
        return lambda table: lookup(table, keys, key, "left_semi")
    if not key_values:
        return lambda table: table.filter("false")
    range_predicate = " OR ".join(
        f"{key} >= {low} AND {key} <= {high}"
        for low, high in _compute_covering_ranges(sorted(key_values))
    )
    if len(key_values) > PUSHDOWN_KEYS:
        return lambda table: lookup(
            table.filter(range_predicate), keys, key, "left_semi"
        )
    return lambda table: table.filter(
        f"{key} IN ({', '.join(map(str, key_values))})"
    ).filter(range_predicate)


def _compute_covering_ranges(sorted_values: list[int]) -> list[tuple[int, int]]:
    """Return at most ``PUSHDOWN_RANGES`` ranges that cover all the values, splitting at the widest gaps."""
    split_indices = nlargest(
        PUSHDOWN_RANGES - 1,
        range(1, len(sorted_values)),
        key=lambda i: sorted_values[i] - sorted_values[i - 1],
    )
    return [
        (sorted_values[start], sorted_values[stop - 1])
        for start, stop in pairwise([0, *sorted(split_indices), len(sorted_values)])
    ]
