"""Detect near-duplicate documents with a multi-index Hamming join over b-bit MinHash signatures.

1. Every text is sketched in a single pass. Documents with identical shingle sets share one representative.
2. Signatures are split into chunks. By the pigeonhole principle, two signatures within the Hamming radius
   have a chunk with at most ``chunk_errors`` differing symbols. Each chunk is indexed once for every
   combination of that many ignored positions, so every such pair shares a bucket (after Norouzi, Punjani
   and Fleet, "Fast search in Hamming space with multi-index hashing", 2012).
3. Signatures that share a bucket and are within the radius are merged into candidate clusters.
4. Only the clustered documents are read again, and their links are verified on the full shingle sets.

Buckets and clusters of any size are handled by :func:`reelspark.llm.linking.components_within_groups`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    struct,
    substring,
    to_json,
    xxhash64,
)

from reelspark.config import SEED
from reelspark.llm.columns import (
    as_fraction,
    once,
    get_shuffle_partitions,
    whole_text,
    with_struct_fields,
)
from reelspark.llm.kernels.minhash import (
    JaccardMatcher,
    SignatureMatcher,
    compute_sketches,
    get_symbol_dtype,
)
from reelspark.llm.kernels.texts import iter_text_slices
from reelspark.llm.linking import components_within_groups
from reelspark.operators.joins import broadcast_if_small, lookup
from reelspark.operators.ranking import top_k
from reelspark.workspace import materialize, materialize_measured

# A comparison block holds BLOCK_DOCUMENTS documents, or fewer if they would exceed BLOCK_SHINGLES shingles.
BLOCK_DOCUMENTS = 1_000
BLOCK_SHINGLES = 1_000_000
# Settings are rejected if their false negative rate at the similarity threshold exceeds this.
MAX_MISS_PROBABILITY = 0.01


@dataclass(frozen=True)
class MinHashSettings:
    """Near-duplicate criteria and signature layout: ``n_chunks`` chunks of ``chunk_symbols`` symbols of ``bits`` bits."""

    shingle_words: int = 5
    similarity: float = 0.8
    bits: int = 16
    n_chunks: int = 24
    chunk_symbols: int = 5
    chunk_errors: int = 1
    seed: int = SEED

    def __post_init__(self) -> None:
        as_fraction(self.similarity)
        if min(self.shingle_words, self.n_chunks) < 1 or not 1 <= self.bits <= 32:
            raise ValueError(
                f"shingle_words and n_chunks must be positive, and bits from 1 to 32: {self}"
            )
        if not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError(
                f"chunk_errors must be from 0 to below chunk_symbols: {self}"
            )
        if self.miss_probability > MAX_MISS_PROBABILITY:
            raise ValueError(
                f"this similarity needs shorter chunks or more errors per chunk: {self}"
            )

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which a pair of signatures is guaranteed to be found."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the threshold falls outside the radius; 3 in 10 million by default."""
        n = self.n_symbols
        p_diff = (1 - self.similarity) * (1 - 2.0**-self.bits)
        return sum(
            math.comb(n, d) * p_diff**d * (1 - p_diff) ** (n - d)
            for d in range(self.radius + 1, n + 1)
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Words are split on ASCII whitespace, and only ASCII letters are case-folded. A text shorter than a
    shingle counts as one shingle. Two documents are linked if the Jaccard similarity of their full shingle
    sets, as 64-bit hashes, is at least ``similarity``. ``component_id`` is the lowest id in the connected
    component, and the document with that id is marked ``kept``.

    Null and blank texts are never linked. Rows that share an id are treated as one document with the links
    of all its texts. A row with a null id has no links and no component, and is kept. Other columns are
    ignored. Empty input gives empty output.
    """
    texts = docs.select(
        col(doc_id).cast("long").alias("node"), whole_text(text).alias("text")
    )
    sketches = materialize(_with_sketches(texts, settings))
    linkable = sketches.filter(col("node").isNotNull() & (col("n_shingles") > 0))
    distinct_sketches = materialize(
        linkable.groupBy("digest", "n_shingles", "signature").agg(
            F.min("node").alias("node"), count("*").alias("n")
        )
    )
    representatives = distinct_sketches.filter("n > 1").select(
        "digest", col("node").alias("low")
    )
    exact_links = lookup(linkable, representatives, "digest").select(
        "low", col("node").alias("high")
    )
    clusters = cluster_signatures(
        distinct_sketches.select("node", "signature", "digest"), settings
    )
    components = _verify_clusters(texts, clusters, exact_links, settings)
    component = coalesce("component", "node")
    return lookup(sketches, components, "node", "left").select(
        col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, unchanged and deduplicated by id and text."""
    groups = find_near_duplicate_groups(docs, settings, doc_id, text).filter(
        col("doc_id").isNotNull()
    )
    flagged_ids = (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
        .drop("count")
    )
    flagged_ids, metrics = materialize_measured(
        flagged_ids, n=count("*"), repeated=count_if("kept")
    )
    rows = docs.select(
        col(doc_id).cast("long").alias("doc_id"), struct("*").alias("doc")
    )
    unique_docs = lookup(
        rows, broadcast_if_small(flagged_ids, metrics["n"]), "doc_id", "left_anti"
    ).select("doc.*")
    if not metrics["repeated"]:
        return unique_docs
    repeated_id_rows = lookup(
        rows,
        broadcast_if_small(flagged_ids.filter("kept"), metrics["repeated"]),
        "doc_id",
        "left_semi",
    )
    hashed = repeated_id_rows.withColumns(
        {"text": col(f"doc.{text}"), "content": xxhash64(to_json("doc"))}
    )
    return unique_docs.union(
        top_k(hashed, ["doc_id", "text"], ["content"], 1).select("doc.*")
    )


def cluster_signatures(signatures: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Cluster signatures so that any two ``node`` values within the Hamming radius share a ``component``.

    Near duplicates collide in most of their buckets, so buckets with identical members are deduplicated and
    buckets with the same minimum row hash are searched as one group. A large cluster of near duplicates then
    produces a few groups instead of one per bucket. The rows of ``signatures`` must be distinct.
    """
    entries = _build_lsh_entries(signatures, settings)
    buckets = entries.groupBy("bucket").agg(
        F.min("draw").alias("group"), bit_xor("draw").alias("roster")
    )
    by_membership = buckets.filter(col("roster") != col("group")).groupBy(
        "group", "roster"
    )
    distinct_buckets = by_membership.agg(F.min("bucket").alias("bucket")).drop("roster")
    distinct_buckets, metrics = materialize_measured(distinct_buckets, n=count("*"))
    members = (
        lookup(entries, broadcast_if_small(distinct_buckets, metrics["n"]), "bucket")
        .select("group", "node")
        .distinct()
    )
    members = materialize(members).withColumn("weight", lit(1))
    matcher_factory = partial(
        SignatureMatcher, bits=settings.bits, radius=settings.radius
    )
    return components_within_groups(
        members,
        signatures.select("node", "signature"),
        matcher_factory,
        BLOCK_DOCUMENTS,
    )


def _build_lsh_entries(signatures: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Emit ``node``, the row hash (``draw``) and a ``bucket`` per chunk and combination of symbols that must match."""
    symbol_bytes = get_symbol_dtype(settings.bits).itemsize
    chunk_bytes = settings.chunk_symbols * symbol_bytes
    chunks = array(
        *[
            substring("signature", chunk * chunk_bytes + 1, chunk_bytes)
            for chunk in range(settings.n_chunks)
        ]
    )
    position_combos = combinations(
        range(settings.chunk_symbols), settings.chunk_symbols - settings.chunk_errors
    )
    buckets = [
        xxhash64(
            "number",
            lit(combo_no),
            *[
                substring("chunk", pos * symbol_bytes + 1, symbol_bytes)
                for pos in positions
            ],
        )
        for combo_no, positions in enumerate(position_combos)
    ]
    hashed = signatures.withColumn("draw", xxhash64(*signatures.columns))
    repartitioned = hashed.repartition(get_shuffle_partitions(signatures), "draw")
    chunked = repartitioned.select(
        "node", "draw", posexplode(chunks).alias("number", "chunk")
    )
    return chunked.select("node", "draw", explode(array(*buckets)).alias("bucket"))


def _verify_clusters(
    texts: DataFrame, clusters: DataFrame, copies: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compute components from the exact-duplicate links in ``copies`` and in-cluster links verified on the full sets."""
    candidates = lookup(texts, broadcast_if_small(clusters, clusters.count()), "node")
    shingle_sets = materialize(
        _with_sketches(
            candidates.withColumnRenamed("component", "group"), settings, with_sets=True
        )
    )
    weight = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)).alias(
        "weight"
    )
    similarity = as_fraction(settings.similarity)
    matcher_factory = partial(
        JaccardMatcher,
        bits=settings.bits,
        radius=settings.radius,
        similarity=similarity,
    )
    members = shingle_sets.select("group", "node", weight)
    payloads = shingle_sets.select("node", "signature", "shingles")
    return components_within_groups(
        members, payloads, matcher_factory, BLOCK_SHINGLES, copies
    )


def _with_sketches(
    texts: DataFrame, settings: MinHashSettings, with_sets: bool = False
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, ``digest`` and ``signature``, plus ``shingles`` if ``with_sets`` is true."""
    sketch_params = (
        settings.shingle_words,
        settings.n_symbols,
        settings.bits,
        settings.seed,
    )
    schema = "n_shingles long, digest binary, signature binary" + (
        ", shingles array<long>" if with_sets else ""
    )

    @arrow_udf(schema)
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            compute_sketches(text_slice, *sketch_params, with_sets)
            for text_slice in iter_text_slices(batches)
        )

    return with_struct_fields(texts, once(sketch)("text")).drop("text")
