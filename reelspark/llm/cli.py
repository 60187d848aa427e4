"""Command-line interface for the corpus operators. Each command reads a Parquet table and writes a new directory."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from reelspark.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    nearest,
    secret_scan,
    sharding,
)
from reelspark.llm.columns import word_count
from reelspark.llm.forest import Forest
from reelspark.llm.licenses import scan_licenses
from reelspark.llm.line_dedup import drop_repeated_lines
from reelspark.llm.token_counts import count_tokens
from reelspark.session import build_session
from reelspark.sources.filesystem import FileSystem
from reelspark.workspace import PARQUET_OPTIONS, scratch_scope

# A command returns the DataFrame to write, or None if it writes its own output.
Command = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its intermediate tables. Fail fast if the output path already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session(f"corpus {args.name}")
    if FileSystem(spark, args.output).exists(args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        result = args.command(spark.read.parquet(args.input), args)
        if result is not None:
            result.write.options(**PARQUET_OPTIONS).parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m reelspark.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, input_help: str = "documents with doc_id and text"
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(command=command)
        return subparser

    add_command("licenses", _run_licenses)
    add_command("count-tokens", _run_count_tokens).add_argument(
        "--tokenizer", required=True, help="a byte-level BPE in JSON"
    )
    add_command("train-languages", _run_train_languages, "documents with text and lang")
    add_command("languages", _run_languages).add_argument(
        "--model", required=True, help="the output of train-languages"
    )
    docs_parser = add_command("dedup-documents", _run_dedup_documents)
    lines_parser = add_command("dedup-lines", _run_dedup_lines)
    docs_parser.add_argument(
        "--shingle-words",
        type=int,
        default=near_duplicates.MinHashSettings.shingle_words,
    )
    for subparser in (docs_parser, lines_parser):
        subparser.add_argument(
            "--similarity",
            type=float,
            default=near_duplicates.MinHashSettings.similarity,
        )
    subparser = add_command("decontaminate", _run_decontaminate)
    subparser.add_argument(
        "--benchmark",
        required=True,
        help="items with item_id and the columns to protect",
    )
    subparser.add_argument(
        "--columns", nargs="+", default=["text"], help="such as question and answer"
    )
    subparser.add_argument("--window", type=int, default=decontamination.WINDOW_WORDS)
    candidates_parser = add_command("secret-candidates", _run_secret_candidates)
    add_command(
        "train-secret-filter",
        _run_train_secret_filter,
        "candidates labelled in a column is_secret",
    )
    mask_parser = add_command("mask-secrets", _run_mask_secrets)
    mask_parser.add_argument(
        "--model", required=True, help="the output of train-secret-filter"
    )
    for subparser in (candidates_parser, mask_parser):
        subparser.add_argument(
            "--path-column",
            default="source",
            help="the column that says where a text comes from",
        )
    subparser = add_command("mix", _run_mix, "documents with doc_id, source and text")
    subparser.add_argument(
        "--weights", required=True, help="a table of source and weight"
    )
    subparser.add_argument(
        "--budget-share", type=float, default=mixing.MixSettings.budget_share
    )
    subparser.add_argument(
        "--max-epochs", type=int, default=mixing.MixSettings.max_epochs
    )
    add_command("shard", _shard).add_argument("--shards", type=int, required=True)
    add_command("index", _run_index, "vectors with vec_id and embedding")
    subparser = add_command("search", _run_search, "queries with vec_id and embedding")
    subparser.add_argument("--index", required=True, help="the output of index")
    subparser.add_argument(
        "--metric", choices=["inner_product", "euclidean"], default="inner_product"
    )
    subparser.add_argument("-k", type=int, required=True)
    return parser


def _run_licenses(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Detect license texts and notices in each document."""
    return scan_licenses(docs)


def _run_count_tokens(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each document's token count."""
    return count_tokens(docs, args.tokenizer)


def _run_train_languages(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a language identification model on labelled documents."""
    language.train_language_model(docs).save(docs.sparkSession, args.output)


def _run_languages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add each document's predicted language, score and rejection flag."""
    return language.identify_languages(
        docs, language.LanguageModel.load(docs.sparkSession, args.model)
    )


def _run_dedup_documents(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    settings = near_duplicates.MinHashSettings(args.shingle_words, args.similarity)
    return near_duplicates.drop_near_duplicates(docs, settings)


def _run_dedup_lines(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line."""
    return drop_repeated_lines(docs, args.similarity)


def _run_decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop documents that have n-gram overlap with a benchmark."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return decontamination.drop_contaminated(
        docs,
        decontamination.extract_benchmark_windows(benchmark, args.window, args.columns),
    )


def _run_secret_candidates(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Extract candidate secrets and their context for labelling."""
    return secret_scan.extract_secret_candidates(docs, args.path_column)


def _run_train_secret_filter(candidates: DataFrame, args: argparse.Namespace) -> None:
    """Train a random forest to separate real secrets from false positives."""
    secret_scan.train_secret_filter(candidates).save(
        candidates.sparkSession, args.output
    )


def _run_mask_secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Mask the secrets in each document. Spans in the secrets column refer to the original text."""
    scanned = secret_scan.scan_secrets(
        docs, Forest.load(docs.sparkSession, args.model), args.path_column
    )
    return scanned.withColumn("text", col("masked_text")).drop("masked_text")


def _run_mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Downsample or upsample documents so that each source's share of words matches its weight."""
    weights = docs.sparkSession.read.parquet(args.weights)
    settings = mixing.MixSettings(args.budget_share, args.max_epochs)
    return mixing.mix_sources(
        docs, weights, word_count("text"), settings
    ).whole_documents()


def _shard(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the documents as shuffled shards."""
    sharding.write_shards(
        sharding.assign_shards(docs, args.shards, tie_break=xxhash64("text")),
        args.output,
    )


def _run_index(vectors: DataFrame, args: argparse.Namespace) -> None:
    """Build a KD-tree index over a table of vectors."""
    nearest.build_index(vectors).save(args.output)


def _run_search(queries: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Run an exact top-k vector search for each query."""
    return nearest.search(
        nearest.KdIndex.load(queries.sparkSession, args.index),
        queries,
        args.k,
        args.metric,
    )
