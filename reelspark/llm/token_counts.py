"""Exact token counts for a byte-level BPE tokenizer, in a single pass with no shuffle and no token ids."""

import json
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from reelspark.llm.columns import once, whole_text
from reelspark.llm.kernels.byte_pairs import TokenCounter
from reelspark.llm.kernels.texts import iter_text_slices

# Maximum tokenizer file size to broadcast to executors; several times larger than that of any public model.
MAX_DEFINITION_BYTES = 128 << 20


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, matching the ``tokenizers`` library's count for the full text without adding special tokens.

    ``tokenizer_path`` is a JSON file on the machine that submits the job. Each pre-token contributes its
    initial symbol count minus its number of merges, and a special token in the text counts as one.

    Null and empty texts have 0 tokens, and there is no limit on text or word length. Every row is counted
    independently, including duplicates. Other columns are preserved; an existing ``n_tokens`` is overwritten.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        _read_tokenizer_definition(Path(tokenizer_path))
    )

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from TokenCounter(definition.value).counts(iter_text_slices(batches))

    return docs.withColumn("n_tokens", once(count_tokens_udf)(whole_text(text_col)))


def _read_tokenizer_definition(path: Path) -> str:
    """Read the tokenizer JSON, rejecting options that would make counts differ from the ``tokenizers`` library."""
    if path.stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is larger than {MAX_DEFINITION_BYTES} bytes")
    definition = path.read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    pre_tokenizer_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    if model.get("type") != "BPE" or "ByteLevel" not in pre_tokenizer_types:
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    token_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    unsupported = [
        option
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(option)
    ]
    unsupported += [
        option
        for option in token_options
        if any(token[option] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(f"{path} uses unsupported options: {', '.join(unsupported)}")
    return definition
