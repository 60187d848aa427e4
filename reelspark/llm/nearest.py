"""Exact top-k vector search with one KD-tree per shard.

Vectors are partitioned into shards of bounded size, and each shard's tree is built once and stored as a table.
Each query first searches its home shard. The k-th result from that shard is then used as the initial
pruning bound for all other shards. Queries are processed in blocks of bounded size.

Bounding-box pruning works well when the vectors have low intrinsic dimensionality. Otherwise the search
scans most leaves, but the results are still exact.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from reelspark.functions.draws import bucket
from reelspark.functions.kernels.arrays import TopKRanking, to_matrix
from reelspark.llm.kernels.kd_tree import KdTree, build_tree, worst_score
from reelspark.operators.ranking import top_k
from reelspark.workspace import PARQUET_OPTIONS, materialize, materialize_measured

# Maximum number of vector components per shard and per query block.
SHARD_CELLS = 1 << 22
QUERY_BLOCK_CELLS = 1 << 20
# Minimum vectors per shard when splitting the data further to give every core a shard.
MIN_SHARD_ROWS = 128
# Maximum number of search tasks. Above this, each task processes several (shard, block) pairs sequentially.
MAX_TASKS = 100_000


@dataclass(frozen=True)
class KdIndex:
    """Sharded KD-tree index holding the nodes of every tree. ``element`` is ``long`` or ``double``."""

    nodes: DataFrame
    n_shards: int
    dimensions: int
    element: str

    def save(self, path: str) -> None:
        """Write the index to a new directory so later searches can reuse it."""
        self.nodes.write.options(**PARQUET_OPTIONS).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KdIndex":
        """Load an index written to ``path`` by :meth:`save`."""
        nodes = spark.read.parquet(path)
        n_shards, dimensions = (
            nodes.where("node = 0").agg(F.max("shard") + 1, F.max(size("low"))).first()
        )
        return cls(
            nodes,
            n_shards or 1,
            dimensions or 1,
            nodes.schema["low"].dataType.elementType.typeName(),
        )


def all_finite(vector_col: str) -> Column:
    """Return true if every vector component is finite, and false or null otherwise."""
    return forall(
        vector_col, lambda component: F.abs(component.cast("double")) < math.inf
    )


def build_index(
    vectors: DataFrame, vec_id: str = "vec_id", vector_col: str = "embedding"
) -> KdIndex:
    """Index every row that has an id and a vector whose components are all finite and not null.

    Integer vectors are scored exactly as long as scores fit in 64 bits; other vectors use double precision.
    Shorter vectors are zero-padded to the maximum length. Duplicate rows are all indexed, and other
    columns are ignored.
    """
    element_type = "long" if _is_integral(vectors, vector_col) else "double"
    # The serial number spreads even duplicate rows evenly; materializing it keeps it stable across task retries.
    numbered = _select_valid_vectors(
        vectors, vec_id, vector_col, element_type
    ).withColumn("serial", monotonically_increasing_id())
    rows, stats = materialize_measured(
        numbered, n=F.count("*"), dimensions=F.max(size("vector"))
    )
    dimensions = stats["dimensions"] or 1
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(stats["n"] * dimensions / SHARD_CELLS),
        min(cores, stats["n"] // MIN_SHARD_ROWS),
        1,
    )

    def build_shard_tree(key: tuple, shard: pa.Table) -> pa.Table:
        # This leaf size balances the cost of selecting leaves against the cost of scanning them.
        leaf_size = 2 * math.isqrt(len(shard))
        nodes = build_tree(
            np.asarray(shard["id"]), to_matrix(shard["vector"], None), leaf_size
        )
        return nodes.append_column("shard", pa.repeat(key[0], len(nodes)))

    array_type = f"array<{element_type}>"
    schema = f"node int, low {array_type}, high {array_type}, lowest_id long, ids array<long>, points {array_type}, shard int"
    sharded = rows.select(
        "id",
        _resize_vector(dimensions, element_type),
        bucket(n_shards, "serial").alias("shard"),
    )
    nodes = (
        sharded.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard_tree, schema)
    )
    return KdIndex(materialize(nodes), n_shards, dimensions, element_type)


def search(
    index: KdIndex,
    queries: DataFrame,
    k: int,
    metric: Literal["inner_product", "euclidean"] = "inner_product",
    skip_own_id: bool = False,
    query_id: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the inner product (descending) or the squared distance (ascending), with ties broken by
    lowest id. ``skip_own_id`` excludes rows with the same id as the query. Queries are filtered as in
    :func:`build_index`, padded or truncated to the index dimensions, and deduplicated. Different vectors
    with the same id are ranked separately. The result is empty if there are no queries or indexed rows.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            f"k must be positive and the metric inner_product or euclidean, not {k} and {metric!r}"
        )
    if index.element == "long" and not _is_integral(queries, vector_col):
        raise ValueError("an index of integer vectors takes integer queries")
    valid_queries = _select_valid_vectors(
        queries, query_id, vector_col, index.element
    ).select("id", _resize_vector(index.dimensions, index.element))
    valid_queries = valid_queries.distinct().withColumn(
        "serial", monotonically_increasing_id()
    )
    valid_queries, stats = materialize_measured(
        valid_queries.withColumn("home", bucket(index.n_shards, "serial")),
        n=F.count("*"),
    )
    n_blocks = max(math.ceil(stats["n"] * index.dimensions / QUERY_BLOCK_CELLS), 1)
    searcher = _ShardSearcher(index, k, metric == "euclidean", skip_own_id)

    def select_top_hits(hits: DataFrame) -> DataFrame:
        return top_k(hits, ["serial"], [desc("score"), "vec_id"], k, "rank")

    unbounded = lit(None).cast(f"struct<score: {index.element}, vec_id: long>")
    home_queries = valid_queries.withColumns({"shard": col("home"), "kth": unbounded})
    hits = searcher.hits(home_queries, math.ceil(n_blocks / index.n_shards))
    if index.n_shards > 1:
        hits = materialize(hits)
        kth_hits = (
            select_top_hits(hits)
            .where(col("rank") == k)
            .select("serial", struct("score", "vec_id").alias("kth"))
        )
        shard_queries = valid_queries.join(kth_hits, "serial", "left").withColumn(
            "shard", _explode_range(index.n_shards)
        )
        hits = hits.unionByName(
            searcher.hits(shard_queries.where(col("shard") != col("home")), n_blocks)
        )
    score = F.abs("score") if metric == "euclidean" else col("score")
    return select_top_hits(hits).select(
        "query_id", "rank", "vec_id", score.alias("score")
    )


@dataclass(frozen=True)
class _ShardSearcher:
    index: KdIndex
    k: int
    euclidean: bool
    skip_own_id: bool

    def hits(self, shard_queries: DataFrame, n_blocks: int) -> DataFrame:
        """Search each query's ``shard`` for rows ranked above its ``kth`` bound, using ``n_blocks`` tasks per shard."""
        k = self.k
        euclidean = self.euclidean
        skip_own_id = self.skip_own_id
        score_type = pa.int64() if self.index.element == "long" else pa.float64()
        schema = pa.schema(
            {
                "serial": pa.int64(),
                "query_id": pa.int64(),
                "score": score_type,
                "vec_id": pa.int64(),
            }
        )

        def search_tile(nodes: pa.Table, block: pa.Table) -> pa.Table:
            if not len(nodes) or not len(block):
                return schema.empty_table()
            query_vectors = to_matrix(block["vector"], None)
            query_ids = np.asarray(block["id"])
            kth = block["kth"].flatten()
            # Initialize the ranking with copies of the k-th result as placeholders for the home shard's hits.
            bounds = [
                np.asarray(field.fill_null(default))
                for field, default in zip(kth, (worst_score(query_vectors.dtype), 0))
            ]
            results = TopKRanking(
                *[field[:, None].repeat(k, axis=1) for field in bounds]
            )
            KdTree(nodes, euclidean).improve(
                results, query_vectors, query_ids if skip_own_id else None
            )
            is_new = (results.scores != bounds[0][:, None]) | (
                results.ids != bounds[1][:, None]
            )
            row_indices = is_new.nonzero()[0]
            hits = [
                np.asarray(block["serial"])[row_indices],
                query_ids[row_indices],
                results.scores[is_new],
                results.ids[is_new],
            ]
            return pa.table(hits, schema=schema)

        def group_by_tile(rows: DataFrame) -> GroupedData:
            tiled = rows.withColumn("tile", col("shard") * n_blocks + col("block"))
            return tiled.repartitionById(
                min(self.index.n_shards * n_blocks, MAX_TASKS), "tile"
            ).groupBy("tile")

        trees = self.index.nodes.withColumn("block", _explode_range(n_blocks))
        blocks = shard_queries.withColumn("block", bucket(n_blocks, "serial", seed=1))
        return (
            group_by_tile(trees)
            .cogroup(group_by_tile(blocks))
            .applyInArrow(search_tile, from_arrow_schema(schema))
        )


def _is_integral(rows: DataFrame, vector_col: str) -> bool:
    return isinstance(
        rows.select(vector_col).schema[0].dataType.elementType, IntegralType
    )


def _select_valid_vectors(
    rows: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    typed = rows.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    return typed.where(col("id").isNotNull() & all_finite("vector"))


def _resize_vector(dimensions: int, element_type: str) -> Column:
    zeros = array_repeat(lit(0).cast(element_type), dimensions - size("vector"))
    return F.slice(concat("vector", zeros), 1, dimensions).alias("vector")


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))
