"""Connected components over links that are given explicitly or found by pairwise comparison within groups."""

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelspark.functions.draws import bucket
from reelspark.llm.kernels.forests import (
    TILE_KEYS,
    Matcher,
    find_local_roots,
    spanning_links,
)
from reelspark.operators.joins import broadcast_if_small, lookup
from reelspark.workspace import materialize, materialize_measured

# Target number of links per graph contraction task.
TASK_LINKS = 500_000
# The first pass compares members within small subgroups ("hands"). A block's weight is split into
# HANDS_PER_BLOCK subgroups, or fewer if they would have fewer than about HAND_MEMBERS members each.
HANDS_PER_BLOCK = 32
HAND_MEMBERS = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Given links between ids ``low`` and ``high``, return each linked ``node`` and its ``component`` (lowest id)."""
    return materialize(_contract_graph(links, depth=0))


def components_to_links(components: DataFrame) -> DataFrame:
    """Convert component assignments to a minimal set of links that produces the same components."""
    return components.select(col("component").alias("low"), col("node").alias("high"))


def components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher_of: Callable[[pa.Table], Matcher],
    block_weight: int,
    known_links: DataFrame | None = None,
) -> DataFrame:
    """Compute connected components over ``known_links`` and the same-group pairs that the matcher accepts.

    ``members`` has ``group``, ``node`` and ``weight``; ``payloads`` has ``node`` and the columns the matcher
    reads. Both are read several times. Each task holds at most two blocks of about ``block_weight`` and
    emits a spanning forest rather than all pairs.

    Each group is first hash-partitioned into small subgroups in two independent ways, which connects most
    of a large cluster of near duplicates in linear time. Only the members left outside the group's heaviest
    component are then compared with all other members, so no link is missed.
    """
    members = members.withColumn("label", col("node"))
    n_subgroups = ceil(F.sum("weight") * HANDS_PER_BLOCK / block_weight)
    n_subgroups = (
        least(n_subgroups, ceil(count("*") / HAND_MEMBERS)).cast("int").alias("n_hands")
    )
    large_groups, metrics = materialize_measured(
        members.groupBy("group").agg(n_subgroups).filter("n_hands > 1"), n=count("*")
    )
    large_groups = broadcast_if_small(large_groups, metrics["n"])

    def find_links(tiled: DataFrame) -> DataFrame:
        with_payloads = lookup(
            tiled.select(*TILE_KEYS, "block", "label", "node"), payloads, "node"
        ).drop("node")
        tiles = with_payloads.repartition(*TILE_KEYS).sortWithinPartitions(
            *TILE_KEYS, "block", "label"
        )
        return tiles.mapInArrow(
            partial(spanning_links, matcher_of=matcher_of), "low long, high long"
        )

    initial_links = find_links(
        _assign_overlapping_tiles(lookup(members, large_groups, "group", "left"))
    )
    components = connected_components(
        initial_links if known_links is None else initial_links.union(known_links)
    )
    if not metrics["n"]:
        return components
    labelled = _relabel(lookup(members, large_groups, "group", "left_semi"), components)
    multi_label_groups, metrics = materialize_measured(
        _find_multi_label_groups(labelled, block_weight), n=count("*")
    )
    if not metrics["n"]:
        return components
    tiled = _assign_non_core_tiles(
        lookup(labelled, broadcast_if_small(multi_label_groups, metrics["n"]), "group")
    )
    return connected_components(
        components_to_links(components).union(find_links(tiled))
    )


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign each group to two overlapping sets of ``n_hands`` tiles, or to a single tile if ``n_hands`` is null."""
    n_subgroups = col("n_hands")
    block_ids = array(
        bucket(n_subgroups, "node", "group"),
        n_subgroups + bucket(n_subgroups, "node", "group", seed=1),
    )
    assigned = members.withColumn(
        "block", explode(when(n_subgroups.isNull(), array(lit(0))).otherwise(block_ids))
    )
    return assigned.withColumns({"low_block": col("block"), "high_block": col("block")})


def _find_multi_label_groups(labelled: DataFrame, block_weight: int) -> DataFrame:
    """Return groups with multiple labels, with the heaviest label as ``core`` and the core and non-core block counts.

    A few non-core members are cheap to replicate, so such groups get smaller blocks and are spread over more tasks.
    """
    core_weight = F.max("weight")
    non_core_weight = F.sum("weight") - F.max("weight")
    weight_per_block = least(
        greatest(non_core_weight, lit(block_weight / HANDS_PER_BLOCK)),
        lit(block_weight),
    )
    label_weights = labelled.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    groups = label_weights.groupBy("group").agg(
        F.max(struct("weight", "label"))["label"].alias("core"),
        ceil(core_weight / weight_per_block).cast("int").alias("core_blocks"),
        ceil(non_core_weight / weight_per_block).cast("int").alias("stray_blocks"),
    )
    return groups.filter("stray_blocks > 0")


def _assign_non_core_tiles(members: DataFrame) -> DataFrame:
    """Assign a tile to every block pair that includes a non-core block. Non-core blocks are numbered first."""
    in_core = col("label") == col("core")
    n_non_core = col("stray_blocks")
    n_core = col("core_blocks")
    block = when(in_core, n_non_core + bucket(n_core, "node", seed=2)).otherwise(
        bucket(n_non_core, "node", seed=2)
    )
    partner_blocks = sequence(
        lit(0), when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1
    )
    paired = members.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    return paired.withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": greatest("block", "partner"),
        }
    )


def _contract_graph(links: DataFrame, depth: int) -> DataFrame:
    """Contract each task's links to one root per component, then link roots that share a node and recurse.

    Roots are chosen by hash, so every round removes a constant fraction of the nodes, even on a sorted chain.
    """
    links, metrics = materialize_measured(
        links.filter(col("low") != col("high")).distinct(), n=count("*")
    )
    n_tasks = max(math.ceil(metrics["n"] / TASK_LINKS), 1)
    salt = 0 if n_tasks == 1 else depth + 1
    links_by_task = links.withColumn(
        "task", bucket(n_tasks, "low", "high", seed=depth)
    ).groupBy("task")
    local_roots = links_by_task.applyInArrow(
        lambda table: find_local_roots(table, salt), "node long, root long"
    )
    if n_tasks == 1:
        return local_roots.withColumnRenamed("root", "component")
    local_roots = materialize(local_roots)
    labels = materialize(
        local_roots.groupBy("node").agg(
            min_by("root", xxhash64("root", lit(salt))).alias("label")
        )
    )
    root_links = lookup(local_roots, labels, "node").select(
        least("root", "label"), greatest("root", "label")
    )
    labels = materialize(
        _relabel(labels, _contract_graph(root_links.toDF("low", "high"), depth + 1))
    )
    return lookup(
        labels, labels.groupBy("label").agg(F.min("node").alias("component")), "label"
    ).drop("label")


def _relabel(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``label`` with its component id, leaving unmatched labels unchanged."""
    joined = lookup(
        rows, components.withColumnRenamed("node", "label"), "label", "left"
    )
    return joined.withColumn("label", coalesce("component", "label")).drop("component")
