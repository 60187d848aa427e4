"""Connected components of the similarity graph, by randomised contraction.

Each pass merges every movie into the member of its neighbourhood with the lowest hash. That removes a
constant fraction of the graph, so even a long chain takes a logarithmic number of passes, and high-degree
nodes are handled by partial aggregation. See Bögeholz, Brand and Todor, "In-database connected component
analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from reelspark.operators.joins import lookup
from reelspark.operators.neighbours import explode_edges
from reelspark.operators.tiles import symmetrize_pairs
from reelspark.workspace import materialize, materialize_measured


def find_similarity_components(neighbours: DataFrame, movies: DataFrame) -> DataFrame:
    """Label every known movie with its component (``island``, the lowest movie id in it) and the component's size."""
    edges = explode_edges(neighbours).select("mid", "sim_mid")
    nodes = (
        movies.select("mid")
        .union(neighbours.select("mid"))
        .union(edges.select("sim_mid"))
        .distinct()
    )
    labels = nodes.withColumn("label", col("mid"))
    mapping = _compute_component_mapping(edges)
    labels = materialize(
        labels if mapping is None else _relabel(labels, "label", mapping)
    )
    components = labels.groupBy("label").agg(
        F.min("mid").alias("island"), count("*").alias("island_size")
    )
    return lookup(labels, components, "label").drop("label")


def _compute_component_mapping(edges: DataFrame, depth: int = 0) -> DataFrame | None:
    """Map each connected ``node`` to its component's representative (``into``). Return None if there are no edges."""
    distinct_edges = (
        edges.filter(col("mid") != col("sim_mid"))
        .select(
            least("mid", "sim_mid").alias("mid"),
            greatest("mid", "sim_mid").alias("sim_mid"),
        )
        .distinct()
    )
    edges, metrics = materialize_measured(distinct_edges, n=count("*"))
    if not metrics["n"]:
        return None
    src_key, dst_key = (
        struct(xxhash64(lit(depth), endpoint), col(endpoint).alias("node"))
        for endpoint in ("mid", "sim_mid")
    )
    representative = F.min(least(src_key, dst_key))["node"].alias("into")
    mapping = materialize(
        symmetrize_pairs(edges).groupBy(col("mid").alias("node")).agg(representative)
    )
    next_mapping = _compute_component_mapping(
        _relabel(_relabel(edges, "mid", mapping), "sim_mid", mapping), depth + 1
    )
    return mapping if next_mapping is None else _relabel(mapping, "into", next_mapping)


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup(df, mapping.toDF(column, "_into"), column, "left")
    return joined.withColumn(column, coalesce("_into", column)).drop("_into")
