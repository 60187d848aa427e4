"""Queries that run the corpus operators over whole tables, given a Spark session and a dataset directory.

A dataset contains ``documents`` (doc_id, text, lang, source), ``embeddings`` (vec_id, embedding) and
``benchmark`` (item_id, text). ``queries_sql`` provides DuckDB equivalents for testing, where possible.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    inline_outer,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from reelspark.llm import (
    decontamination,
    language,
    licenses,
    line_dedup,
    mixing,
    nearest,
    sharding,
)
from reelspark.llm.columns import word_count
from reelspark.llm.near_duplicates import MinHashSettings, find_near_duplicate_groups
from reelspark.llm.token_counts import count_tokens
from reelspark.workspace import materialize

# Vector search: quantisation scale, sampling interval for query ids, and neighbours per query.
QUANTISATION_STEPS = 256
QUERY_ID_STEP = 50
N_NEIGHBOURS = 5

# Token counts: the tokenizer file in TOKENIZER_DIR, and the model's context length.
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2_048

# Training set: shard count, framing bytes per record, and weights assigned round-robin to the sorted sources.
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license text or notice with its coverage and span, or one null row for a document with no match."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", inline_outer("licenses"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth id, return the five other quantised embeddings with the highest inner product."""
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        nearest.all_finite("embedding")
    )
    quantised = transform(
        "embedding",
        lambda component: floor(component.cast("double") * QUANTISATION_STEPS),
    )
    vectors = valid_embeddings.select("vec_id", quantised.alias("embedding"))
    query_vectors = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return nearest.search(
        nearest.build_index(vectors), query_vectors, N_NEIGHBOURS, skip_own_id=True
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = language.train_language_model(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model).drop("text", "lang")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflows. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = count_tokens(read_table(spark, data_dir, "documents"), path)
    over_limit = col("n_tokens") > CONTEXT_TOKENS
    return counted.select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's record size, checksum, shard and slot, plus its shard after adding one more shard."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (_text_byte_length() + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(
        materialize(records), N_SHARDS, tie_break=col("text_crc32")
    )
    return assigned.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", N_SHARDS + 1)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashSettings(shingle_words=2)
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, along with the removed line numbers."""
    cleaned = line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", size("removed_lines").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with the source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    weights = mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    settings = mixing.MixSettings(n_shards=N_SHARDS)
    mixed = mixing.mix_sources(doc_sizes, weights, col("size"), settings).documents()
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: overlapping word count, matched items and character spans."""
    windows = decontamination.extract_benchmark_windows(
        read_table(spark, data_dir, "benchmark")
    )
    marked = decontamination.mark_overlap(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), windows
    )
    ranges = transform("spans", lambda span: concat_ws("-", span["start"], span["end"]))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        array_join(ranges, ",").alias("hit_characters"),
    )


def _text_byte_length() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")
