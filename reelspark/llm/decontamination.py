"""Benchmark decontamination by word n-gram overlap.

Every n-gram of ``window`` words in a question or answer becomes a pattern in an Aho-Corasick automaton.
Each document is normalised the same way and scanned once, without shuffling the corpus.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from reelspark.functions.draws import bucket
from reelspark.llm.columns import once, unpack_struct, whole_text
from reelspark.llm.kernels.automaton import build_automaton, find_overlap
from reelspark.llm.kernels.texts import PLAIN_WORD_PATTERN
from reelspark.workspace import materialize, materialize_measured

WINDOW_WORDS = 10
# Pattern bytes per automaton. Each pattern byte uses up to 80 bytes of memory in every Python worker.
MAX_AUTOMATON_BYTES = 8 << 20

_SPAN_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "first_word", "n_words"], pa.int64())
)
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "items": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def extract_benchmark_windows(
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    texts: Sequence[str] = ("text",),
    id_col: str = "item_id",
) -> DataFrame:
    """Return distinct pairs of ``window`` (a word n-gram) and ``item`` (the benchmark item id as a string).

    ``texts`` names the columns to extract from, such as a question and an answer. Windows never span columns.
    A text shorter than ``window`` words yields one window, and a null text or one without words yields none.
    """
    if window < 1:
        raise ValueError(f"window must be positive, not {window}")
    word_arrays = array(
        *[
            regexp_extract_all(whole_text(text), lit(PLAIN_WORD_PATTERN), 0)
            for text in texts
        ]
    )
    items = benchmark.select(
        col(id_col).cast("string").alias("item"), explode(word_arrays).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    return (
        items.where(size("words") > 0)
        .select(explode(windows).alias("window"), "item")
        .distinct()
    )


def mark_overlap(
    docs: DataFrame,
    windows: DataFrame,
    text_col: str = "text",
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the output of :func:`extract_benchmark_windows`.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case. Adds
    ``n_words``; ``n_hit``, the number of words covered by a matching window; ``items``, the sorted ids of
    the matched items; and ``spans``, the maximal runs of matched words, with character offsets ``start``
    (zero-based) and ``end`` (exclusive) into the original text. Columns of the same name are replaced.

    Null and empty texts have no words. Rows are scanned independently, so duplicate rows and null ids
    do not affect the result. Items that share an id are listed once; items with a null id match but are
    not listed. An empty benchmark matches nothing. If the windows exceed ``automaton_bytes``, they are
    hash-partitioned across several automata, which gives the same result but costs one corpus pass each.
    """
    windows, metrics = materialize_measured(
        windows, size=F.sum(octet_length("window") + 2)
    )
    n_buckets = math.ceil((metrics["size"] or 1) / automaton_bytes)
    scanned = docs.select(
        struct("*").alias("row"),
        lit(None).cast(from_arrow_type(_OVERLAP_TYPE)).alias("overlap"),
    )
    for bucket_id in range(n_buckets):
        patterns = (
            windows.where(bucket(n_buckets, "window", "item") == bucket_id)
            .select("window", "item")
            .collect()
        )
        automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(patterns))
        scanned = materialize(scanned) if bucket_id else scanned
        scanned = scanned.withColumn(
            "overlap", _scan(automaton, whole_text(f"row.{text_col}"), col("overlap"))
        )
    return unpack_struct(
        scanned, "row", **{name: col("overlap")[name] for name in _OVERLAP_TYPE.names}
    )


def drop_contaminated(
    docs: DataFrame, windows: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Return the rows with no :func:`mark_overlap` match, unchanged. Null and empty texts are kept."""
    marked = mark_overlap(
        docs.select(struct("*").alias("doc")), windows, f"doc.{text_col}"
    )
    return marked.where(col("n_hit") == 0).select("doc.*")


def _scan(automaton: Broadcast, text: Column, previous_overlap: Column) -> Column:
    @arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def overlap(texts: pa.Array, previous: pa.Array) -> pa.Array:
        results = [
            find_overlap(doc.as_py(), automaton.value, prev.as_py())
            for doc, prev in zip(texts, previous)
        ]
        return pa.array(results, _OVERLAP_TYPE)

    return once(overlap)(text, previous_overlap)
