"""Exact all-pairs vector search without materializing the cross join.

Both sides are hash-partitioned into blocks of bounded size. Each task multiplies a pair of blocks (a
*tile*) and emits only the matching pairs. Nothing is broadcast, and shuffle size grows with the
number of tiles rather than the number of pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from reelspark.config import NEIGHBOUR_MIN_SIM
from reelspark.functions.draws import bucket
from reelspark.functions.kernels import search
from reelspark.functions.lists import sort_array_by
from reelspark.functions.scores import fast_round
from reelspark.operators.ranking import top_k
from reelspark.tables import RECS_COLUMN
from reelspark.workspace import materialize_measured

# Above this many tiles, each task processes several tiles sequentially.
MAX_TASKS = 50_000
# A vector is shuffled once per block of the other side, so blocks are as large as task memory allows.
# Limits for top-k dot product search: values per block and excluded pairs per tile.
MAX_PRODUCT_VALUES = 1 << 25
MAX_EXCLUDED_PAIRS = 1 << 22
# Blocks for similarity lists use double precision and need headroom in case every pair passes the threshold.
MAX_LIST_VALUES = 6_000_000
# Target number of list entries per batch, and approximate sample size used to estimate the batch count.
WAVE_ENTRIES = 1 << 27
VECTOR_SAMPLE_SIZE = 2_048
PAIR_SCHEMA = "mid BIGINT, sim_mid BIGINT, sim DOUBLE"

Kernel = Callable[[pa.Table], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class TileSize:
    """Block size limits, in vectors. Blocks shrink, down to ``smallest``, until every core has a tile."""

    rows: int = 8_192
    columns: int = 32_768
    smallest: int = 512

    @classmethod
    def holding(cls, max_values: int, vectors: DataFrame) -> "TileSize":
        """Size blocks to hold up to ``max_values`` values, given the dimension of ``vectors``."""
        first_row = vectors.select(greatest(F.size("features"), lit(1))).first()
        max_vectors = max(max_values // (first_row[0] if first_row else 1), 1)
        return cls(max_vectors, max_vectors)


@dataclass(frozen=True)
class Grid:
    """A grid with one tile for each combination of row block and column block."""

    n_rows: int
    n_columns: int

    @classmethod
    def covering(cls, left: DataFrame, right: DataFrame, size: TileSize) -> "Grid":
        """Build a grid of ``left`` (rows) by ``right`` (columns), with as few column blocks as ``size`` allows."""
        n_cores = left.sparkSession.sparkContext.defaultParallelism
        n_vectors = left.count()
        n_columns = _choose_block_count(
            n_vectors if right is left else right.count(),
            size.columns,
            size.smallest,
            1,
        )
        return cls(
            _choose_block_count(
                n_vectors, size.rows, size.smallest, math.ceil(n_cores / n_columns)
            ),
            n_columns,
        )

    @classmethod
    def leanest(
        cls, left: DataFrame, right: DataFrame, size: TileSize, min_tiles: int
    ) -> "Grid":
        """Like :meth:`covering`, but split the larger side to use all cores and reach ``min_tiles``."""
        n_cores = left.sparkSession.sparkContext.defaultParallelism
        row_side = (left.count(), size.rows)
        column_side = (right.count(), size.columns)
        smaller, larger = (
            (row_side, column_side)
            if row_side[0] < column_side[0]
            else (column_side, row_side)
        )
        n_smaller_blocks = _choose_block_count(*smaller, size.smallest, 1)
        n_tiles = max(math.ceil(min_tiles / n_cores), 1) * n_cores
        n_larger_blocks = _choose_block_count(
            *larger, size.smallest, math.ceil(n_tiles / n_smaller_blocks)
        )
        return (
            cls(n_smaller_blocks, n_larger_blocks)
            if smaller is row_side
            else cls(n_larger_blocks, n_smaller_blocks)
        )

    def place(
        self, left: DataFrame, left_id: str, right: DataFrame, right_id: str
    ) -> DataFrame:
        """Replicate each vector to every tile that uses its block."""
        row_input = to_kernel_input(
            left,
            "row",
            left_id,
            _block_id(self.n_rows, left_id),
            explode_block_ids(self.n_columns),
        )
        column_input = to_kernel_input(
            right,
            "column",
            right_id,
            explode_block_ids(self.n_rows),
            _block_id(self.n_columns, right_id),
        )
        return row_input.union(column_input)

    def apply(
        self, tiled: DataFrame, kernel: Kernel, schema: str, in_batches: bool = False
    ) -> DataFrame:
        """Run ``kernel`` on each tile, passed as one Arrow table or, if ``in_batches``, as record batches."""
        tile_id = col("row_block").cast("long") * self.n_columns + col("column_block")
        return _apply_kernel_per_tile(
            tiled, tile_id, self.n_rows * self.n_columns, kernel, schema, in_batches
        )

    def best(
        self, tiled: DataFrame, k: int, above: float = 0.0, rounding: bool = False
    ) -> DataFrame:
        """Return the top ``k`` column vectors per row vector ``id``, with ``pos``, id (``other``) and ``score``."""
        kernel = partial(search.best_products, k=k, above=above, rounding=rounding)
        tile_top_k = self.apply(
            tiled,
            kernel,
            "id BIGINT, pos INT, other BIGINT, score DOUBLE",
            in_batches=True,
        )
        score = fast_round("score") if rounding else col("score")
        return (
            tile_top_k
            if self.n_columns == 1
            else top_k(tile_top_k, ["id"], [score.desc(), "other"], k)
        )


def top_k_dot_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_cols: tuple[str, str] = ("uid", "mid"),
    exclude: DataFrame | None = None,
    above: float = 0.0,
    rounding: bool = False,
    size: TileSize | None = None,
) -> DataFrame:
    """Return the top ``k`` ``candidates`` by dot product per query vector, keeping scores greater than ``above``.

    ``id_cols`` names the query and candidate id columns; the result has the query id, ``pos``, the candidate
    id and ``score``. The distinct pairs in ``exclude`` are removed before the limit is applied. Scores are
    compared exactly or, with ``rounding``, to nine decimal places. Ties are broken by ascending id.
    """
    (query_id, candidate_id), min_tiles = id_cols, 1
    if exclude is not None:
        exclude, metrics = materialize_measured(
            exclude.select(*id_cols).dropna(), n_pairs=count("*")
        )
        min_tiles = math.ceil(metrics["n_pairs"] / MAX_EXCLUDED_PAIRS)
    grid = Grid.leanest(
        queries,
        candidates,
        size or TileSize.holding(MAX_PRODUCT_VALUES, candidates),
        min_tiles,
    )
    tiled = grid.place(queries, query_id, candidates, candidate_id)
    if exclude is not None:
        # Use empty arrays because Spark takes quadratic time to serialize consecutive null arrays to Python.
        excluded_pairs = exclude.withColumn("features", array())
        row_block = _block_id(grid.n_rows, query_id)
        column_block = _block_id(grid.n_columns, candidate_id)
        tiled = tiled.union(
            to_kernel_input(
                excluded_pairs,
                "skip",
                query_id,
                row_block,
                column_block,
                other=col(candidate_id),
            )
        )
    return grid.best(tiled, k, above, rounding).toDF(
        query_id, "pos", candidate_id, "score"
    )


def compute_cosine_lists(
    vectors: DataFrame,
    min_sim: float = NEIGHBOUR_MIN_SIM,
    rounding: bool = False,
    size: TileSize | None = None,
    queries: DataFrame | None = None,
) -> DataFrame:
    """For each movie in ``queries`` (default: ``vectors``), collect all others above ``min_sim`` into ``recs``.

    Most pairs may pass the threshold, so tiles emit sorted partial lists rather than pairs. Lists are sorted by
    descending cosine similarity rounded to nine decimal places; with ``rounding``, the score is also rounded.
    """
    queries = vectors if queries is None else queries
    grid = Grid.covering(
        queries, vectors, size or TileSize.holding(MAX_LIST_VALUES, vectors)
    )
    kernel = partial(search.close_lists, min_sim=min_sim, rounding=rounding)
    partial_lists = grid.apply(
        grid.place(queries, "mid", vectors, "mid"), kernel, f"mid BIGINT, {RECS_COLUMN}"
    )
    if grid.n_columns == 1:
        return partial_lists
    merged_recs = sort_array_by(
        flatten(collect_list("recs")), lambda rec: -fast_round(rec.score)
    )
    return partial_lists.groupBy("mid").agg(merged_recs.alias("recs"))


def iter_cosine_list_batches(
    vectors: DataFrame, min_sim: float = NEIGHBOUR_MIN_SIM, rounding: bool = False
) -> Iterator[DataFrame]:
    """Yield the result of :func:`compute_cosine_lists` in batches of complete lists, to be written sequentially.

    Merging a list that spans several tiles requires a shuffle. Batching keeps only part of that shuffle on
    disk at a time. The number of batches is estimated from a sample and does not affect the results.
    """

    def hash_bucket(n_buckets: int) -> Column:
        # Use a different seed from block assignment so that each bucket still spreads across all blocks.
        return bucket(n_buckets, col("mid").cast("long"), seed=1)

    size = TileSize.holding(MAX_LIST_VALUES, vectors)
    n_vectors = vectors.count()
    n_batches = 1
    if n_vectors > size.columns:
        sample_step = math.ceil(n_vectors / VECTOR_SAMPLE_SIZE)
        n_entries = (
            compute_cosine_pairs(
                vectors.filter(hash_bucket(sample_step) == 0), min_sim
            ).count()
            * sample_step**2
        )
        n_batches = max(
            min(math.ceil(n_entries / WAVE_ENTRIES), n_vectors // size.smallest), 1
        )
    for batch_id in range(n_batches):
        queries = (
            vectors.filter(hash_bucket(n_batches) == batch_id)
            if n_batches > 1
            else None
        )
        yield compute_cosine_lists(vectors, min_sim, rounding, size, queries)


def compute_cosine_pairs(
    vectors: DataFrame, min_sim: float = NEIGHBOUR_MIN_SIM, size: TileSize = TileSize()
) -> DataFrame:
    """Return ``mid``, ``sim_mid`` and ``sim`` for all pairs of different movies with cosine above ``min_sim``.

    Only the upper triangle of the tile grid is computed; each pair is returned in both directions.
    """
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = _choose_block_count(
        vectors.count(), size.rows, size.smallest, math.isqrt(2 * n_cores)
    )
    own_block = col("own_block")
    other_block = col("other_block")
    replicated = vectors.select(
        "*",
        bucket(n_blocks, "mid").alias("own_block"),
        explode_block_ids(n_blocks).alias("other_block"),
    )
    role = (
        when(own_block < other_block, "row")
        .when(own_block > other_block, "column")
        .otherwise("both")
    )
    tiled = to_kernel_input(
        replicated,
        role,
        "mid",
        least(own_block, other_block),
        greatest(own_block, other_block),
    )
    tile_id = expr("bigint(column_block) * (column_block + 1) div 2 + row_block")
    kernel = partial(search.close_pairs, min_sim=min_sim)
    return symmetrize_pairs(
        _apply_kernel_per_tile(
            tiled, tile_id, n_blocks * (n_blocks + 1) // 2, kernel, PAIR_SCHEMA
        )
    )


def cosine_similarity_join(
    left: DataFrame,
    right: DataFrame,
    min_sim: float = NEIGHBOUR_MIN_SIM,
    size: TileSize = TileSize(),
) -> DataFrame:
    """Join ``left`` (``mid``) to ``right`` (``sim_mid``) on cosine ``sim`` above ``min_sim``, excluding self-pairs."""
    grid = Grid.covering(left, right, size)
    return grid.apply(
        grid.place(left, "mid", right, "mid"),
        partial(search.close_pairs, min_sim=min_sim),
        PAIR_SCHEMA,
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row twice: unchanged, and with ``mid`` and ``sim_mid`` swapped."""
    other_cols = [name for name in pairs.columns if name not in ("mid", "sim_mid")]
    swapped = struct(col("sim_mid").alias("mid"), col("mid").alias("sim_mid"))
    return pairs.select(inline(array(struct("mid", "sim_mid"), swapped)), *other_cols)


def explode_block_ids(n_blocks: int | Column) -> Column:
    """Explode block ids 0 to ``n_blocks - 1``, replicating a row once per block of the other side."""
    return explode(sequence(lit(0), lit(n_blocks) - 1))


def to_kernel_input(
    vectors: DataFrame,
    role: str | Column,
    id_col: str,
    row_block: Column,
    column_block: Column,
    other: Column | None = None,
) -> DataFrame:
    """Project ``vectors`` to the kernel input schema, with tile coordinates and an optional ``other`` integer."""
    return vectors.select(
        row_block.alias("row_block"),
        column_block.alias("column_block"),
        lit(role).alias("role"),
        col(id_col).cast("long").alias("id"),
        lit(other).cast("long").alias("other"),
        "features",
    )


def _apply_kernel_per_tile(
    tiled: DataFrame,
    tile_id: Column,
    n_tiles: int,
    kernel: Kernel,
    schema: str,
    in_batches: bool = False,
) -> DataFrame:
    """Run ``kernel`` on tiles partitioned round-robin. They are small in bytes, so Spark must not coalesce them."""

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(batches if in_batches else pa.Table.from_batches(batches))

    n_tasks = min(n_tiles, MAX_TASKS)
    partitioned = tiled.withColumn(
        "task", (tile_id % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    return partitioned.groupBy("task", "row_block", "column_block").applyInArrow(
        run_kernel, schema
    )


def _block_id(n_blocks: int, id_col: str) -> Column:
    return bucket(n_blocks, col(id_col).cast("long"))


def _choose_block_count(
    n_vectors: int, max_size: int, min_size: int, multiple_of: int
) -> int:
    """Return a block count that keeps blocks within ``max_size``, rounded up to ``multiple_of`` if data allows."""
    min_blocks = math.ceil(n_vectors / max_size)
    return max(
        min(math.ceil(min_blocks / multiple_of) * multiple_of, n_vectors // min_size),
        min_blocks,
        1,
    )
