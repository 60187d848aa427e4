"""Five-stage pipeline that turns raw documents into a sharded training set.

Each stage reads the previous stage's output and is materialized as Parquet on shared storage, so
losing an executor recomputes at most part of one stage. All stages pass extra columns through and
return an empty DataFrame for empty input.

Usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT [--work-dir FOLDER]
"""

import argparse
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from reelspark.llm import decontamination, language, mixing, near_duplicates, sharding
from reelspark.llm.columns import word_count
from reelspark.llm.queries import N_SHARDS, SOURCE_WEIGHTS, read_table
from reelspark.session import build_session
from reelspark.sources.filesystem import FileSystem
from reelspark.workspace import PARQUET_OPTIONS, materialize, scratch_scope

# Arrow batches default to 64 MB, and both the executor and the Python worker hold buffers of that size.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language identification model on the labelled documents and drop the documents it rejects.

    Documents whose text is null or contains no letters are dropped. A missing label alone does not
    drop a document, and if there are no labels at all, every other document is kept.
    """
    _limit_arrow_batch_size(spark)
    return language.drop_rejected(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents with a five-word shingle similarity of at least 0.8, keeping each group's lowest id.

    Exact duplicate rows are kept once. Documents with no words or a null id never count as near-duplicates.
    """
    _limit_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an entire benchmark item or ten consecutive words of one.

    Documents with null or empty text are kept. Nothing is dropped if the benchmark is empty.
    """
    _limit_arrow_batch_size(spark)
    windows = decontamination.extract_benchmark_windows(
        read_table(spark, data_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, windows)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source to match its target weight.

    The total word count is roughly preserved. A null source is treated as its own source, duplicate
    rows count as separate documents, and documents with no words are dropped.
    """
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    settings = mixing.MixSettings(n_shards=N_SHARDS)
    return mixing.mix_sources(
        docs, weights, word_count("text"), settings
    ).whole_documents()


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Rows with the same id, including null, share a shard."""
    return sharding.assign_shards(docs, N_SHARDS, tie_break=xxhash64("text"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the result."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def run_resumably(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage in ``work_dir`` and resume from the first incomplete one.

    A stage is complete once its ``<stage>.json`` manifest records its input, output and document count.
    Each attempt writes to a new directory. Raises ``ValueError`` if ``work_dir`` was created for a
    different dataset directory; changes to the files within a dataset are not detected.
    """
    fs = FileSystem(spark, work_dir)
    input_path = FileSystem(spark, data_dir).absolute(data_dir)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        manifest_path = f"{work_dir}/{name}.json"
        if not fs.exists(manifest_path):
            output = fs.absolute(f"{work_dir}/{name}-{uuid.uuid4().hex}")
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.options(**PARQUET_OPTIONS).parquet(
                    output
                )
            manifest = {
                "input": input_path,
                "output": output,
                "n_documents": spark.read.parquet(output).count(),
            }
            fs.create_text(manifest_path, json.dumps(manifest))
        manifest = json.loads(fs.read_text(manifest_path))
        if manifest["input"] != input_path:
            raise ValueError(
                f"{manifest_path} was made from {manifest['input']}, not from {input_path}"
            )
        input_path = manifest["output"]
        docs = spark.read.parquet(input_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages, write the shards, and clean up intermediate tables outside ``--work-dir``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a sharded training set."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--work-dir",
        help="a folder that keeps the finished stages; a repeated run resumes there",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        docs = (
            run_resumably(spark, args.data_dir, args.work_dir)
            if args.work_dir
            else run(spark, args.data_dir)
        )
        sharding.write_shards(docs, args.output)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already configures it."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


if __name__ == "__main__":
    main()
