"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

1. Each source gets a token target: its weighted share of the budget, capped at ``max_epochs`` times its size.
2. The budget is split into equal-sized blocks, which are allocated one at a time to the source with the highest
   quotient target / (2 * blocks allocated + 1). Each shard takes the next contiguous range of that sequence,
   so every shard, and every prefix of the shards, matches the target mix in whole blocks.
3. Each source's documents form a circular sequence in a seeded order. Blocks are read consecutively from a
   seeded offset, so no token is repeated until all have been sampled, and few documents are split.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_repeat,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from reelspark.config import SEED
from reelspark.llm.columns import unpack_struct
from reelspark.llm.offsets import with_offsets
from reelspark.operators.joins import broadcast_if_small, lookup
from reelspark.operators.ordered import (
    running_row_number,
    running_sum,
    with_running_aggregates,
)
from reelspark.workspace import materialize, materialize_measured


@dataclass(frozen=True)
class MixSettings:
    """Token budget (as a fraction of all tokens), epoch limit and output layout of a mixture.

    Blocks hold ``block_tokens`` tokens, or fewer if the average source would get fewer than ``min_blocks`` blocks.
    """

    budget_share: float = 1.0
    max_epochs: int = 3
    n_shards: int = 40
    block_tokens: int = 2_048
    min_blocks: int = 1_000
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(self.max_epochs, self.n_shards, self.block_tokens, self.min_blocks) < 1
            or not self.budget_share >= 0
        ):
            raise ValueError(
                f"counts must be positive and budget_share at least 0: {self}"
            )


@dataclass(frozen=True)
class Mixture:
    """The result of :func:`mix_sources`.

    ``quotas`` holds ``n_blocks`` for each ``source`` and ``shard``, with block numbers starting at ``first_block``.
    """

    quotas: DataFrame
    block_tokens: int
    _placed: DataFrame

    def documents(self) -> DataFrame:
        """Return every input row with ``source_size``, ``target``, tokens ``taken`` and number of whole ``copies``."""
        taken = aggregate(
            "laps",
            lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["start"],
        )
        new_cols = {
            "source_size": col("source_size"),
            "target": col("target"),
            "taken": taken,
            "copies": _copy_count(),
        }
        return unpack_struct(self._placed, "row", **new_cols)

    def whole_documents(self) -> DataFrame:
        """Return each input row, unchanged, once for every time its middle token is sampled."""
        return self._placed.select(
            "row", explode(array_repeat(lit(0), _copy_count()))
        ).select("row.*")

    def spans(self) -> DataFrame:
        """Return one row per sampled span: the input row plus ``shard``, ``block``, ``first_token`` and ``n_tokens``."""
        size = self.block_tokens
        nonzero_quotas = self.quotas.filter("n_blocks > 0")
        block_ids = sequence("first_block", col("first_block") + col("n_blocks") - 1)
        blocks = nonzero_quotas.repartition("source_no", "shard").select(
            "source_no", "shard", explode(block_ids).alias("block")
        )
        ranges = self._placed.select("row", "source_no", inline("laps"))
        overlapping_blocks = sequence(
            expr(f"start div {size}"), expr(f"(stop - 1) div {size}")
        )
        block_spans = lookup(
            ranges.withColumn("block", explode(overlapping_blocks)),
            blocks,
            ["source_no", "block"],
        )
        start = greatest("start", col("block") * size)
        stop = least("stop", (col("block") + 1) * size)
        span_cols = {"first_token": start - col("origin"), "n_tokens": stop - start}
        return unpack_struct(
            block_spans, "row", shard=col("shard"), block=col("block"), **span_cols
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    doc_id: str = "doc_id",
    source: str = "source",
) -> Mixture:
    """Plan a mixture of ``docs`` that follows the ``weight`` of each ``source`` in ``weights``.

    ``size`` is each document's token count. Null is treated as a regular source. Sources without a positive
    weight are excluded, and multiple weights for one source are summed. A null or negative size counts as 0,
    and such rows are never sampled. Duplicate rows and rows with null ids count as separate documents. Ties
    between quotients are broken by source sort order. The plan depends only on the rows and the seed.
    ``docs`` is read three times; its columns are preserved unless overwritten by an added column of the
    same name. Empty input gives an empty mixture.
    """
    rows = docs.select(
        struct("*").alias("row"),
        col(doc_id).alias("doc_id"),
        col(source).alias("source"),
        greatest(size.cast("long"), lit(0)).alias("size"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, metrics = materialize_measured(
        compute_source_targets(sizes, weights, settings),
        n=count("*"),
        all=F.sum("target"),
    )
    n_sources = max(metrics["n"], 1)
    budget = round(metrics["all"] or 0)
    block_tokens = min(
        max(budget // (n_sources * settings.min_blocks), 1), settings.block_tokens
    )
    quotas = materialize(
        apportion_blocks(sources, round(budget / block_tokens), settings.n_shards)
    )

    allocated_tokens = quotas.groupBy("source_no").agg(
        (F.sum("n_blocks") * block_tokens).alias("granted")
    )
    allocations = broadcast_if_small(
        sources.join(allocated_tokens, "source_no", "left").fillna({"granted": 0}),
        n_sources,
    )
    numbered = lookup(
        rows,
        broadcast_if_small(sources.select("source", "source_no"), n_sources),
        "source",
    )
    positioned = with_offsets(
        numbered.drop("source"),
        "source_no",
        col("size"),
        ["doc_id", "size"],
        settings.seed,
    )
    return Mixture(
        quotas,
        block_tokens,
        lookup(positioned, allocations, "source_no").withColumn(
            "laps", _selected_ranges(settings)
        ),
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code-point order with nulls last."""
    sources = materialize(docs.select(col(source).alias("source")).distinct())
    ranked = with_running_aggregates(
        sources, [], [asc_nulls_last("source")], place=running_row_number()
    )
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add ``source_no`` and the token ``target`` to each row of ``source`` and ``source_size``.

    Budget above a source's cap is redistributed to the others by weight (water-filling). Sources reach their caps
    in order of cap / weight, so the final tokens per unit weight is the maximum over all prefixes of capped sources.
    """
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    with_caps = lookup(sizes, source_weights, "source", "left").withColumn(
        "cap", col("source_size") * settings.max_epochs
    )
    sources, metrics = materialize_measured(
        with_caps.fillna({"weight": 0}), size=F.sum("source_size")
    )
    budget = (metrics["size"] or 0) * settings.budget_share
    order = [col("cap") / col("weight"), col("source")]
    weighted = materialize(
        with_running_aggregates(
            sources.filter("weight > 0"), [], order, caps_so_far=running_sum("cap")
        )
    )
    weighted = with_running_aggregates(
        weighted, [], [key.desc() for key in order], weight_left=running_sum("weight")
    )
    candidate_rates = (budget - col("caps_so_far") + col("cap")) / col("weight_left")
    tokens_per_weight = weighted.agg(F.max(candidate_rates)).first()[0] or 0.0
    numbered = with_running_aggregates(
        sources, [], [asc_nulls_last("source")], source_no=running_row_number()
    )
    target = least("cap", col("weight") * tokens_per_weight)
    return numbered.select("source", "source_no", "source_size", target.alias("target"))


def apportion_blocks(sources: DataFrame, n_blocks: int, n_shards: int) -> DataFrame:
    """Allocate ``n_blocks`` to the sources by highest quotient and split the allocation sequence into equal shards.

    With n sources, one with fraction p of the total target gets between p * (h - n / 2) and
    p * (h + n / 2), rounded, of the first h blocks. Only the quotients between these bounds are ranked,
    so the cost scales with sources times shards rather than with the number of blocks.
    """
    active_sources = sources.filter("target > 0").select(
        "source", "source_no", "target"
    )
    n_sources, total_target = active_sources.agg(count("*"), F.sum("target")).first()
    source_shards = active_sources.withColumn(
        "shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    source_shards = source_shards.withColumn(
        "house", expr(f"{n_blocks}L * (shard + 1) div {n_shards}")
    )

    def rounded_share(margin: float) -> Column:
        return greatest(
            floor(col("target") / lit(total_target) * (col("house") + margin) + 0.5),
            lit(0),
        )

    def make_candidate(quotient: Column, blocks: Column) -> Column:
        return struct(quotient.alias("quotient"), blocks.cast("long").alias("blocks"))

    lower_bound = rounded_share(-n_sources / 2 - 1)
    upper_bound = rounded_share(n_sources / 2 + 1)
    marginal = transform(
        sequence(lower_bound, upper_bound),
        lambda n: make_candidate(col("target") / (2 * n + 1), lit(1)),
    )
    candidates = source_shards.select(
        "*",
        inline(array_prepend(marginal, make_candidate(lit(float("inf")), lower_bound))),
    )
    ranked = with_running_aggregates(
        candidates,
        ["shard"],
        [desc("quotient"), "source_no"],
        awarded=running_sum("blocks"),
    )
    cumulative = (
        ranked.filter("awarded <= house")
        .groupBy("source", "source_no", "shard")
        .agg(F.sum("blocks").alias("held"))
    )
    prior_blocks = lag("held", default=0).over(
        Window.partitionBy("source_no").orderBy("shard")
    )
    return cumulative.withColumns(
        {"first_block": prior_blocks, "n_blocks": col("held") - prior_blocks}
    ).drop("held")


def _selected_ranges(settings: MixSettings) -> Column:
    """Return the token ranges where the row overlaps its source's selected blocks, one per pass over the source.

    Positions are relative to the first selected block. ``origin`` is the position the row's first token would have.
    """
    source_size = col("source_size")
    seeded_start = pmod(
        xxhash64(lit(settings.seed), "source"), greatest(source_size, lit(1))
    )
    selected_tokens = least("granted", source_size * settings.max_epochs)

    def range_for_pass(pass_no: Column) -> Column:
        origin = col("offset") - seeded_start + pass_no * source_size
        start = greatest(origin, lit(0))
        stop = least(origin + col("size"), selected_tokens)
        return struct(origin.alias("origin"), start.alias("start"), stop.alias("stop"))

    ranges = transform(sequence(lit(0), lit(settings.max_epochs)), range_for_pass)
    return F.filter(ranges, lambda span: span["start"] < span["stop"])


def _copy_count() -> Column:
    def contains_midpoint(span: Column) -> Column:
        return (span["origin"] + shiftright("size", 1)).between(
            span["start"], span["stop"] - 1
        )

    return F.size(F.filter("laps", contains_midpoint))
